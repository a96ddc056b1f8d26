"""Sort, front-code and merge fixed-width byte strings stored as the rows of a matrix.

Merging uses the longest common prefix (LCP) loser tree from Bingmann, Eberle and Sanders, "Engineering
parallel string sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from clinicmart.llm.arrays import lengths_to_offsets


class FrontCodedStrings(NamedTuple):
    """Sorted strings stored as LCP lengths with the previous string (``shared``) and remaining suffixes (``tails``)."""

    shared: np.ndarray
    tails: bytes

    @classmethod
    def of(cls, strings: np.ndarray) -> FrontCodedStrings:
        """Front-code strings that are already sorted."""
        lcp_lengths = common_prefix_lengths(strings)
        return cls(
            lcp_lengths,
            strings[
                np.arange(strings.shape[1], dtype=np.int16) >= lcp_lengths[:, None]
            ].tobytes(),
        )

    def columns(self, start: int, width: int) -> np.ndarray:
        """Decode each string's bytes from position ``start`` onward."""
        suffixes = np.frombuffer(self.tails, np.uint8)
        base_offsets = lengths_to_offsets(width - self.shared)[1:] - width
        decoded = np.empty((width - start, len(base_offsets)), np.uint8)
        for position in range(start, width):
            decoded[position - start] = suffixes[position:][
                np.maximum.accumulate(base_offsets * (self.shared <= position))
            ]
        return decoded.T


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the strings."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each string's LCP length with the previous string, in bytes, or 0 for the first string."""
    num_strings, width = strings.shape
    mismatches = np.ones((num_strings, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :width])
    return mismatches.argmax(axis=1).astype(np.int16)


def merge_runs(
    runs: Sequence[FrontCodedStrings], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the indices that sort all their strings and the LCP lengths in that order.

    The runs are never decoded. Each tree node stores only the suffix by which the loser differs from the
    winner. A shorter suffix wins without a byte comparison. Equal-length suffixes are compared, and their
    common prefix is stripped from the loser, so bytes known to be equal are never compared again.
    """
    num_runs = len(runs)
    num_strings = sum(len(run.shared) for run in runs)
    run_readers = [
        chain(_iter_suffix_keys(run, width), [(width + 1, 0)]).__next__ for run in runs
    ]
    masks = [(1 << 8 * length) - 1 for length in range(width + 1)]
    # Initialize the tree with empty sentinel strings, which the first string of each run displaces in turn.
    lengths = [0] * num_runs
    suffixes = [0] * num_runs
    run_indices = [0] * num_runs
    winner_runs, winner_lengths = [], []

    run_idx = 0
    for step in range(num_runs - 1 + num_strings):
        if step < num_runs:
            run_idx = step
        length, suffix = run_readers[run_idx]()
        node = (run_idx + num_runs) >> 1
        while node:
            node_length = lengths[node]
            if node_length < length:
                lengths[node], length = length, node_length
                suffixes[node], suffix = suffix, suffixes[node]
                run_indices[node], run_idx = run_idx, run_indices[node]
            elif node_length == length:
                loser = suffixes[node]
                if loser < suffix:
                    loser, suffix = suffix, loser
                    run_indices[node], run_idx = run_idx, run_indices[node]
                lengths[node] = loser_length = ((loser ^ suffix).bit_length() + 7) >> 3
                suffixes[node] = loser & masks[loser_length]
            node >>= 1
        winner_runs.append(run_idx)
        winner_lengths.append(length)

    order = np.empty(num_strings, np.int64)
    order[np.argsort(winner_runs[num_runs - 1 :], kind="stable")] = np.arange(
        num_strings
    )
    return order, width - np.array(winner_lengths[num_runs - 1 :], np.int16)


def _iter_suffix_keys(run: FrontCodedStrings, width: int) -> Iterator[tuple[int, int]]:
    """Yield each suffix's length and its bytes as an order-preserving integer."""
    start = 0
    suffixes = run.tails
    from_bytes = int.from_bytes
    for length in (width - run.shared).tolist():
        yield length, from_bytes(suffixes[start : (start := start + length)])

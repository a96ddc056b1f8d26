"""Represent a host's pages as a single token stream and build a suffix array over it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicmart.llm import arrays
from clinicmart.llm.texts import Words


def suffix_classes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the suffix array and the offsets of its runs of equal prefixes. Suffixes within a run are in
    stream order.
    """
    ranks = np.unique(tokens, return_inverse=True)[1] + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        prefix_length += step
        order = np.argsort(keys, kind="stable" if prefix_length == depth else None)
        runs = arrays.run_offsets(keys[order])
        if prefix_length == depth:
            return order, runs
        ranks[order] = arrays.lengths_to_segment_ids(np.diff(runs)) + 1


def count_distinct_pages(
    classes: np.ndarray, pages: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count the distinct pages on which each class occurs, ignoring page -1."""
    pairs = np.sort((classes.astype(np.int64) << 32 | pages)[pages >= 0])
    return np.bincount(pairs[arrays.run_offsets(pairs)[:-1]] >> 32, minlength=n_classes)


@dataclass(frozen=True)
class HostStream:
    """The concatenated tokens of a host's text blocks.

    Block ``i`` has ``sizes[i]`` tokens. A *substring* is ``depth`` consecutive tokens within one block.
    """

    tokens: np.ndarray
    sizes: np.ndarray
    depth: int

    @classmethod
    def of(cls, blocks: Words, slots: np.ndarray, depth: int) -> HostStream:
        """Build a stream with each block's words between slot tokens, padding short blocks to one full substring."""
        sizes = np.maximum(blocks.counts + 2, depth)
        tokens = np.repeat(arrays.mix64(slots), sizes)
        tokens[
            arrays.ranges(arrays.lengths_to_offsets(sizes)[:-1] + 1, blocks.counts)
        ] = blocks.hashes
        return cls(tokens, sizes, depth)

    def frequent(
        self, pages: np.ndarray, more_than: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and page count of each substring whose distinct page count exceeds ``more_than``.

        ``pages`` holds the page of each block.
        """
        order, runs = suffix_classes(self.tokens, self.depth)
        token_pages = np.full(len(self.tokens), -1)
        is_start = np.zeros(len(self.tokens), bool)
        token_pages[self._starts], is_start[self._starts] = (
            self._per_substring(pages),
            True,
        )
        page_counts = count_distinct_pages(
            arrays.lengths_to_segment_ids(np.diff(runs)),
            token_pages[order],
            len(runs) - 1,
        )
        frequent_classes = np.flatnonzero(
            (page_counts > more_than)
            & arrays.reduce_segments(np.logical_or, is_start[order], runs, bool)
        )
        return (
            self._hashes[order[runs[frequent_classes]]],
            page_counts[frequent_classes],
        )

    def count(self, substrings: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each of the given substrings."""
        indices = self._places_in(substrings)
        return count_distinct_pages(
            indices[indices >= 0],
            self._per_substring(pages)[indices >= 0],
            len(substrings),
        )

    def covered(self, substrings: np.ndarray) -> np.ndarray:
        """Count the tokens in each block that are covered by any of the given substrings."""
        ends = np.zeros(len(self.tokens), np.int64)
        match_starts = self._starts[self._places_in(substrings) >= 0]
        ends[match_starts] = match_starts + self.depth
        is_covered = np.maximum.accumulate(ends) > np.arange(len(ends))
        return arrays.reduce_segments(
            np.add, is_covered, arrays.lengths_to_offsets(self.sizes)
        )

    @cached_property
    def substrings(self) -> np.ndarray:
        """The hash of every substring, in stream order."""
        return self._hashes[self._starts]

    @cached_property
    def _starts(self) -> np.ndarray:
        return arrays.ranges(
            arrays.lengths_to_offsets(self.sizes)[:-1], self.sizes - self.depth + 1
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return arrays.ngram_hashes(self.tokens, self.depth).view(np.int64)

    def _per_substring(self, block_values: np.ndarray) -> np.ndarray:
        return np.repeat(block_values, self.sizes - self.depth + 1)

    def _places_in(self, substrings: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(self.substrings, pa.array(substrings, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )

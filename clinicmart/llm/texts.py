"""Vectorized text operations and word tokenization over contiguous UTF-8 byte buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicmart.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)

CHUNK_BYTES = 2**19

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``max_bytes``, to bound per-task working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def to_limbs(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 (limb) starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mask_to_prefix(limbs: np.ndarray, prefix_lengths: np.ndarray | int) -> np.ndarray:
    """Zero all but the first ``prefix_lengths`` bytes of each limb."""
    return limbs & _PREFIX_MASKS[np.minimum(prefix_lengths, 8)]


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """Length of each text in bytes."""
        return np.diff(self.offsets)

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def take(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Extract the given byte ranges as separate texts."""
        return Texts(self.data[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask > continues_run[:-1]),
            np.flatnonzero(mask > continues_run[1:]) + 1,
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert to an Arrow string array."""
        return self.to_binary().view(pa.string())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    A word is a run of ASCII letters, digits and non-ASCII characters. ``starts`` and ``lengths`` are in
    bytes. Text ``i`` contains the words at indices ``offsets[i]:offsets[i + 1]``.
    """

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        """Split the texts into words."""
        starts, ends = texts.runs(translate(texts.data, _IS_WORD_BYTE).view(bool))
        return cls(
            texts.lower(), starts, ends - starts, np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        limbs = to_limbs(self.texts.data)
        hashes = mix64(mask_to_prefix(limbs[self.starts], self.lengths))
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_limb_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_limb_counts)
        byte_offsets = 8 * ranges(1, extra_limb_counts)
        extra_limbs = mask_to_prefix(
            limbs[self.starts[word_indices] + byte_offsets],
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(extra_limbs + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
        )
        return hashes

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        return self.texts.take(
            self.starts[selection], self.lengths[selection]
        ).to_strings()

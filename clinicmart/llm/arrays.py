"""NumPy utilities for ragged arrays, stored as variable-length segments of one flat array."""

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)
HIGH_32_MASK = ~LOW_32_MASK


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, returning 0 for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    results = np.zeros(len(non_empty), dtype)
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return results


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        ngrams *= HASH_MULTIPLIER
        ngrams += hashes[shift : shift + num_ngrams]
    return mix64(ngrams)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = (hashes & HIGH_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & LOW_32_MASK).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

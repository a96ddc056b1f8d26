"""Banded alignment of two sequences."""

from collections.abc import Hashable, Sequence

_STRIPE_ROWS = 1024
_NARROW_DRIFT = 256


def has_common_subsequence(
    first: Sequence[Hashable], second: Sequence[Hashable], min_length: int
) -> bool:
    """Return whether the longest common subsequence (LCS) has at least ``min_length`` elements.

    Such an alignment skips at most ``len - min_length`` elements of either sequence, so it stays in a band
    around the diagonal. Near-duplicates rarely need the full band, so a narrow one is tried first.
    """
    max_drift = min(len(first), len(second)) - min_length
    if max_drift > _NARROW_DRIFT and _aligns_within_band(
        first, second, min_length, _NARROW_DRIFT
    ):
        return True
    return max_drift >= 0 and _aligns_within_band(first, second, min_length, max_drift)


def _aligns_within_band(
    first: Sequence[Hashable],
    second: Sequence[Hashable],
    min_length: int,
    max_drift: int,
) -> bool:
    """Return whether the banded LCS reaches ``min_length``, computing the DP table in stripes of rows.

    The band covers cells within ``max_drift`` of the diagonals through the table's corners.
    Each row is a bit vector with a zero wherever the LCS length increases (Hyyrö, "Bit-parallel
    LCS-length computation revisited", 2004).
    """
    lower_width = max(len(first) - len(second), 0) + max_drift
    upper_width = max(len(second) - len(first), 0) + max_drift
    prefix_score = delta_bits = col_start = 0
    for row_start in range(0, len(first), _STRIPE_ROWS):
        shift = max(row_start - lower_width, 0) - col_start
        prefix_score += (delta_bits & ((1 << shift) - 1)).bit_count()
        col_start += shift
        stripe = first[row_start : row_start + _STRIPE_ROWS]
        columns = second[col_start : row_start + _STRIPE_ROWS + upper_width]

        match_masks = dict.fromkeys(stripe, 0)
        for position, element in enumerate(columns):
            if element in match_masks:
                match_masks[element] |= 1 << position
        band_mask = (1 << len(columns)) - 1
        row_bits = band_mask ^ (delta_bits >> shift)
        for element in stripe:
            match_bits = row_bits & match_masks[element]
            row_bits = (row_bits + match_bits) | (row_bits - match_bits)
        delta_bits = band_mask & ~row_bits
        if (
            row_start + len(stripe) - prefix_score - delta_bits.bit_count()
            > len(first) - min_length
        ):
            return False
    return True

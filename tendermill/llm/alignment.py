"""Edit distance between two sequences, computed only in a band around the diagonal."""

from collections.abc import Hashable, Sequence


def _banded_edit_distance(
    rows: Sequence[Hashable], columns: Sequence[Hashable], band: int
) -> int:
    """Return the minimum alignment cost within a diagonal band of ``band`` edits. ``rows`` is the longer sequence.

    Each column of the dynamic programming matrix is stored as two bit vectors, ``vp`` and ``vn``, which mark its
    positive and negative vertical deltas (Myers, 1999). They shift down one row per column (Hyyrö, 2003).
    The result is exact if it is at most ``band``, and an upper bound otherwise.
    """
    upper_band = (band - len(rows) + len(columns)) // 2
    band_mask, high_bit = (2 << band) - 1, 1 << band
    vp = band_mask
    vn = 0
    top_row = 0
    cost = 0
    next_row = 0
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    for column, symbol in enumerate(columns):
        if column > upper_band:
            cost += (vp & 1) - (vn & 1)
            vp = vp >> 1 | high_bit
            vn = vn >> 1
            top_row = top_row + 1
        while next_row <= top_row + band and next_row < len(rows):
            offset, mask = symbol_masks.get(rows[next_row], (next_row, 0))
            if offset < top_row:
                offset, mask = top_row, mask >> top_row - offset
            symbol_masks[rows[next_row]] = offset, mask | 1 << next_row - offset
            next_row += 1

        offset, mask = symbol_masks.get(symbol, (top_row, 0))
        matches = (
            mask << offset - top_row if offset >= top_row else mask >> top_row - offset
        )
        diagonal_zero = ((matches & vp) + vp ^ vp) | matches | vn
        hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
        hn = (vp & diagonal_zero) << 1
        vp = (hn | ~(diagonal_zero | hp)) & band_mask
        vn = hp & diagonal_zero & band_mask
        cost += 1
    remaining_mask = (1 << len(rows) - top_row) - 1
    return cost + (vp & remaining_mask).bit_count() - (vn & remaining_mask).bit_count()


def is_within_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], limit: int, guess: int = 32
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    The band starts at width ``guess`` and grows only as needed, so a long text with few edits takes linear time.
    """
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > limit:
        return False
    band = min(max(guess, len(longer) - len(shorter), 1), limit)
    while _banded_edit_distance(longer, shorter, band) > limit:
        if band == limit:
            return False
        band = min(4 * band, limit)
    return True

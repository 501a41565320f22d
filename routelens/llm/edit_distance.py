"""Banded bit-parallel edit distance (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein Distance")."""

from __future__ import annotations

from os.path import commonprefix


def banded_distance(source: str, target: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or `limit + 1` if it exceeds `limit`.

    Only diagonals within `limit` of the main diagonal are tracked, one per bit, so each column of the distance
    matrix takes a few operations regardless of string length.
    """
    length_diff = len(source) - len(target)
    if abs(length_diff) > limit:
        return limit + 1
    for _ in range(2):
        prefix_length = len(commonprefix([source, target]))
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]

    lowest_diagonal_bit = 1 << 2 * limit
    band_mask = 2 * lowest_diagonal_bit - 1
    final_diagonal_bit = 1 << limit + length_diff
    # For each character of `source`: the column where it last entered the band, and its match mask at that column.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = match_masks.get(char, (column, 0))
        return mask >> column - last_column

    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    distance = abs(length_diff)
    for column in range(-limit, len(target)):
        if next_char := source[column + limit : column + limit + 1]:
            match_masks[next_char] = (
                column,
                get_match_mask(next_char, column) | lowest_diagonal_bit,
            )
        if column < 0:
            continue
        matches = get_match_mask(target[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal_bit
        if distance > limit:
            break
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance

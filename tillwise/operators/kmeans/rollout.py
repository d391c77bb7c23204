"""Map a new model's segments to the IDs of the old segments they replace."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence


def match_segment_ids(
    overlap_counts: Mapping[tuple[int, int], int],
    new_ids: Sequence[int],
    old_ids: Sequence[int],
) -> dict[int, int]:
    """Match new segments to old ones one-to-one, maximising the number of rows that keep their segment ID.

    Both ID sequences must be in ascending order. ``overlap_counts`` holds the row count of each (new, old) pair.
    Ties go to the matching whose sorted list of pairs is lexicographically smallest. Unmatched new segments get
    sequential IDs after the highest old ID.
    """
    size = max(len(new_ids), len(old_ids))
    base = len(old_ids) + 1
    weights = [[0] * size for _ in range(size)]
    for (row, new_id), (column, old_id) in itertools.product(
        enumerate(new_ids), enumerate(old_ids)
    ):
        # A weight's low-order digits, one per new segment, break ties in favour of lower old IDs.
        tie_breaker = (len(old_ids) - column) * base ** (len(new_ids) - 1 - row)
        weights[row][column] = (
            overlap_counts.get((new_id, old_id), 0) * base ** len(new_ids) + tie_breaker
        )
    unused_ids = itertools.count(old_ids[-1] + 1)
    return {
        new_id: old_ids[i] if i < len(old_ids) else next(unused_ids)
        for new_id, i in zip(new_ids, _solve_assignment(weights))
    }


def _solve_assignment(weights: list[list[int]]) -> list[int]:
    """Return each row's column in the maximum-weight assignment of a square matrix, using the Hungarian algorithm."""
    size = len(weights)
    row_potentials = [max(row) for row in weights]
    column_potentials = [0] * size
    column_by_row: dict[int, int] = {}
    for root_row in range(size):
        row_by_column = {column: row for row, column in column_by_row.items()}
        frontier, visited, row, distance = {}, {}, root_row, 0
        while row is not None:
            for column in set(range(size)) - visited.keys():
                candidate = (
                    distance
                    + row_potentials[row]
                    + column_potentials[column]
                    - weights[row][column],
                    row,
                )
                frontier[column] = min(candidate, frontier.get(column, candidate))
            column = min(frontier, key=frontier.get)
            distance, _ = visited[column] = frontier.pop(column)
            row = row_by_column.get(column)
        row_potentials[root_row] -= distance
        for matched_column in visited.keys() & row_by_column.keys():
            column_potentials[matched_column] += distance - visited[matched_column][0]
            row_potentials[row_by_column[matched_column]] -= (
                distance - visited[matched_column][0]
            )
        while column is not None:
            row = visited[column][1]
            column_by_row[row], column = column, column_by_row.get(row)
    return [column_by_row[row] for row in range(size)]

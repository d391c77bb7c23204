"""Column expressions that Spark lacks as built-ins, composed from its higher-order functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 256
# The probability that a value is never swapped is 2^-48, negligible for the block count of any corpus.
_SWAP_ROUNDS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where doubles would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def prefix_sums(values: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, from 0 to the total.

    Appending copies the array, so long arrays are summed in chunks and each chunk is appended once.
    """

    def append_chunk(totals: Column, chunk: Column) -> Column:
        initial = F.array(F.element_at(totals, -1))
        chunk_sums = F.aggregate(
            chunk,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(totals, F.slice(chunk_sums, 2, _CHUNK))

    def split_into_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_CHUNK))
        return F.transform(starts, lambda start: F.slice(array, start, _CHUNK))

    return F.aggregate(
        let(values, split_into_chunks), F.array(F.lit(0).cast("bigint")), append_chunk
    )


def bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(list(bounds))), "array<bigint>")
    steps = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, count + step) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). It supports any domain size and maps each
    index independently, so nothing is sorted or materialised.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        pivot = F.xxhash64(round_number, *key)
        partner = F.pmod(F.shiftrightunsigned(pivot, 1) - position, size)
        return F.when(
            F.xxhash64(pivot, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )

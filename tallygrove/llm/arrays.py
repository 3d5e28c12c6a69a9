"""Array expressions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

type Combiner = Callable[[Column, Column], Column]

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array. Unlike with ``sequence``, the result may be empty."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def sort_array_by(
    items: Column, key_func: Callable[[Column], Sequence[Column]]
) -> Column:
    return sort_array(
        transform(items, lambda item: struct(*key_func(item), item.alias("item")))
    )["item"]


def prefix_scan(numbers: Column, combine: Combiner) -> Column:
    """Return the running sum or maximum of non-negative integers: element ``i`` combines the first ``i + 1`` values.

    Appending to an array copies it, so long arrays are scanned in blocks. Each block is then offset by the
    combined result of the preceding blocks.
    """

    def scan_blocks(values: Column) -> Column:
        starts = indices(size(values), _SCAN_BLOCK_SIZE)
        return transform(
            starts,
            lambda start: _scan(F.slice(values, start + 1, _SCAN_BLOCK_SIZE), combine),
        )

    def apply_offset(block: Column, offset: Column) -> Column:
        return transform(
            F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(offset, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = _scan(transform(blocks, lambda block: element_at(block, -1)), combine)
        return flatten(
            zip_with(blocks, F.slice(offsets, 1, size(blocks)), apply_offset)
        )

    return let(let(numbers, scan_blocks), merge_blocks)


def _scan(numbers: Column, combine: Combiner) -> Column:
    """Return the cumulative results of ``combine``, with a leading zero."""
    return aggregate(
        numbers,
        array(lit(0)),
        lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
    )

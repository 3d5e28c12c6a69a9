"""Row numbers and running totals over groups of any size.

A plain window sends a whole group to one task. Here the rows are first range-partitioned into ordered *slices*
of about equal size, so a large group spans many tasks. Each slice is processed independently and then offset
by the totals of the preceding slices.

Ties are broken by source partition ID. This is stable across retries, and it allows even a large run of
exact duplicates to be split across slices.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tallygrove.cluster import materialize, get_shuffle_partitions
from tallygrove.functions.literals import lookup_by_index
from tallygrove.operators.joins import attach, natural_join

type Ordering = Sequence[Column | str]

SLICE = "_slice"
ROWS_PER_CHUNK = 50_000

_SOURCE_PARTITION = "_origin"
# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def descending_order(measure: Column | str, tiebreak_col: str) -> Ordering:
    """Return a ranking order: ``measure`` descending, then ``tiebreak_col`` by code point, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreak_col)]


def ascending_order(measure: Column | str, tiebreak_col: str) -> Ordering:
    """Return a chart axis order: ``measure`` ascending, then ``tiebreak_col`` by code point, nulls last."""
    return [asc_nulls_last(measure), asc_nulls_last(tiebreak_col)]


def _with_source_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(_SOURCE_PARTITION, spark_partition_id())


def number_rows(
    df: DataFrame, order_by: Ordering, output_col: str = "rank", start: int = 1
) -> DataFrame:
    """Number all rows in the given order, without gaps, using one range shuffle."""
    sorted_df = (
        _with_source_partition(df)
        .orderBy(*order_by, _SOURCE_PARTITION)
        .drop(_SOURCE_PARTITION)
    )
    with_ids = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS)
    num_partitions = with_ids.rdd.getNumPartitions()
    # Only one count per partition is collected to the driver.
    partition_sizes = (
        dict(with_ids.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=start
        )
    )
    return with_ids.withColumn(
        output_col,
        lookup_by_index(offsets, partition_id, "bigint")
        + col(output_col) % 2**_ROW_OFFSET_BITS,
    )


def number_rows_within(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    output_col: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. ``size`` names an extra column for the group's row count."""
    return _as_row_numbers(
        running_totals(df.withColumn("_row", lit(1)), by, order_by, ["_row"]),
        output_col,
        size,
    )


def slice_of_hash(spark: SparkSession, hash_col: str) -> Column:
    """Return slice IDs for rows ordered by hash. Hashes are uniformly distributed, so the leading bits suffice."""
    return shiftright(hash_col, 64 - (4 * get_shuffle_partitions(spark)).bit_length())


def number_rows_at_random(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    seed: int,
    output_col: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Number the rows of each group in an order that depends only on ``seed`` and their unique ``key``."""
    hashed = df.withColumn("_draw", xxhash64(lit(seed), key))
    sliced = hashed.withColumns(
        {SLICE: slice_of_hash(df.sparkSession, "_draw"), "_row": lit(1)}
    )
    return _as_row_numbers(
        running_totals_of_slices(sliced, by, ["_draw", key], ["_row"]), output_col, size
    ).drop("_draw")


def _as_row_numbers(
    with_totals: DataFrame, output_col: str, size: str | None
) -> DataFrame:
    columns = {output_col: col("_row_before") + 1} | (
        {size: col("_row_total")} if size else {}
    )
    return with_totals.withColumns(columns).drop("_row", "_row_before", "_row_total")


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Ordering, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total`` for each weight."""
    partitioned = (
        _with_source_partition(df)
        .repartitionByRange(*by, *order_by, _SOURCE_PARTITION)
        .drop(_SOURCE_PARTITION)
    )
    sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
    local_totals = _totals_within_slices(sliced, by, order_by, weights)
    if sliced.rdd.getNumPartitions() <= 1:
        return local_totals.drop(SLICE)
    # Safe to broadcast: only a slice's first and last groups can span slices, so each has at most two offset rows.
    offsets = broadcast(_compute_slice_offsets(sliced, by, weights))
    return _apply_slice_offsets(
        natural_join(local_totals, offsets, "left", [SLICE, *by]), weights
    )


def running_totals_of_slices(
    sliced: DataFrame, by: Sequence[str], order_by: Ordering, weights: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` using an existing ``SLICE`` column, which must be non-decreasing in ``order_by``."""
    local_totals = _totals_within_slices(sliced, by, order_by, weights)
    return _apply_slice_offsets(
        attach(local_totals, _compute_slice_offsets(sliced, by, weights), [SLICE, *by]),
        weights,
    )


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For each slice of a multi-slice group, sum the weights of the preceding slices and of all other slices."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_slice = sliced.groupBy(SLICE, *by).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offsets = per_slice.select(
        SLICE,
        *by,
        F.count("*").over(group_window).alias("_slices"),
        *[
            F.sum(weight).over(preceding_window).alias(f"{weight}_before_shift")
            for weight in weights
        ],
        *[
            (F.sum(weight).over(group_window) - col(weight)).alias(
                f"{weight}_total_shift"
            )
            for weight in weights
        ],
    )
    return offsets.filter(col("_slices") > 1).drop("_slices")


def _apply_slice_offsets(local_totals: DataFrame, weights: Sequence[str]) -> DataFrame:
    sum_cols = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("before", "total")
    ]
    adjusted = local_totals.withColumns(
        {name: col(name) + coalesce(f"{name}_shift", lit(0)) for name in sum_cols}
    )
    return adjusted.drop(SLICE, *[f"{name}_shift" for name in sum_cols])


def _totals_within_slices(
    sliced: DataFrame, by: Sequence[str], order_by: Ordering, weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(SLICE, *by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sliced.withColumns(
        {
            f"{weight}_before": F.sum(weight).over(running_window) - col(weight)
            for weight in weights
        }
        | {f"{weight}_total": F.sum(weight).over(full_window) for weight in weights}
    )


def repeat_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    output_col: str,
    chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``output_col``. Large counts are split across tasks."""
    count = col(count_col).cast("long")
    chunk_start = col("_first")
    chunks = df.filter(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, lit(chunk)))
    )
    row_numbers = explode(
        sequence(chunk_start, least(chunk_start + (chunk - 1), count))
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *key_cols, chunk_start
        )
        .withColumn(output_col, row_numbers)
        .drop("_first")
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies a row-number limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    ranked = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(output_col) <= k).withColumn(
        output_col, col(output_col).cast("long")
    )


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_col``."""
    return top_per_group(df, [key], [desc(version_col)], 1, "_newest").drop("_newest")

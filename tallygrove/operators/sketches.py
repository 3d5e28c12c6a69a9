"""Approximate aggregates using fixed-size sketches. The data is scanned once and only the sketches are shuffled."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallygrove.functions.literals import array_literal
from tallygrove.operators.columns import columns_of_type, named
from tallygrove.operators.ranking import descending_order, top_per_group

# With 2**14 registers, distinct counts have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Counters per sketch. Keeps each value's count error below 0.35% of the sketch's total occurrences.
TRACKED_VALUES = 500
# Minimum number of frequent-items sketches. Spark falls back to sort-based aggregation at 128 or more.
VALUE_SHARDS = 120
# Pre-merge each group's per-task sketches in this many shards, so no single task receives them all.
MERGE_SHARDS = 512


class TwoPhaseAggregate(NamedTuple):
    """A partial aggregate over one shard of a group, and the function that merges the partial results."""

    partial: Column
    merge: Callable[[Column], Column]


def summarize(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, TwoPhaseAggregate]
) -> DataFrame:
    """Compute the named two-phase aggregates for each group."""
    shards = df.groupBy(*by, (spark_partition_id() % MERGE_SHARDS).alias("_share"))
    partials = shards.agg(
        *[agg.partial.alias(name) for name, agg in aggregates.items()]
    )
    return partials.groupBy(*by).agg(
        *[agg.merge(col(name)).alias(name) for name, agg in aggregates.items()]
    )


def exact_count(condition: Column | None = None) -> TwoPhaseAggregate:
    """Count all rows, or only those matching ``condition``."""
    partial_count = count("*") if condition is None else count_if(condition)
    return TwoPhaseAggregate(
        partial_count, lambda counts: coalesce(F.sum(counts), lit(0))
    )


def distinct_estimate(value: Column) -> TwoPhaseAggregate:
    """Estimate the number of distinct non-null values with a HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )
    return TwoPhaseAggregate(
        sketch, lambda sketches: hll_sketch_estimate(hll_union_agg(sketches))
    )


def quantile_estimates(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> TwoPhaseAggregate:
    """Estimate quantiles with a KLL sketch, returning observed values within ``rank_error`` of the target ranks."""
    # A sketch of size k has a rank error below 3.5 / k with 99% confidence, so this leaves a wide margin.
    sketch = kll_sketch_agg_double(value.cast("double"), round(16 / rank_error))
    ranks = array_literal(probabilities, "double")
    return TwoPhaseAggregate(
        sketch,
        lambda sketches: kll_sketch_get_quantile_double(
            kll_merge_agg_double(sketches), ranks
        ),
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return ``(column_name, missing, distinct_estimate)`` for every string column."""
    aggregates, column_profiles = {}, []
    for index, column in enumerate(columns_of_type(df, StringType)):
        metrics = {
            "missing": exact_count(named(column).isNull()),
            "distinct_estimate": distinct_estimate(named(column)),
        }
        aggregates |= {f"{name}_{index}": agg for name, agg in metrics.items()}
        metric_cols = [col(f"{name}_{index}").alias(name) for name in metrics]
        column_profiles.append(struct(lit(column).alias("column_name"), *metric_cols))
    return summarize(df, [], aggregates).select(inline(array(*column_profiles)))


def most_frequent_values(
    df: DataFrame, column: str, k: int, tracked: int = TRACKED_VALUES
) -> DataFrame:
    """Return ``(rank, column, estimate)`` for the top ``k`` non-null values, using frequent-items sketches.

    Values are hash-sharded across at least ``k`` sketches. A sketch reports only values whose counts exceed its
    error bound. If it reports none, the shard's minimum value is used with an estimate of 1, which is also within
    that bound. This fills the result even when all values are equally rare, without an exact count per value.
    """
    num_counters = lit(max(tracked, k))

    def merge_top_k(sketches: Column) -> Column:
        merged = call_function("approx_top_k_combine", sketches, num_counters)
        return call_function("approx_top_k_estimate", merged, lit(k))

    sharded = df.select(
        column, pmod(xxhash64(column), max(k, VALUE_SHARDS)).alias("_shard")
    ).dropna()
    aggregates = {
        "_top": TwoPhaseAggregate(
            call_function("approx_top_k_accumulate", col(column), num_counters),
            merge_top_k,
        ),
        "_least": TwoPhaseAggregate(F.min(column), F.min),
    }
    shard_stats = summarize(sharded, ["_shard"], aggregates)
    candidates = shard_stats.select(
        "_least", inline_outer("_top").alias("_value", "_count")
    ).select(
        coalesce("_value", "_least").alias(column),
        coalesce("_count", lit(1)).alias("estimate"),
    )
    return top_per_group(
        candidates, [], descending_order("estimate", column), k
    ).select("rank", column, "estimate")

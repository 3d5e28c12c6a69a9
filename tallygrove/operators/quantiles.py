"""Exact quantiles and box-plot statistics.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. These operators
count the values and derive the quantiles from a distributed running total instead. Null, NaN and infinite
values are skipped, and groups with no finite values are omitted from the output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, when

from tallygrove.functions.numbers import is_finite
from tallygrove.operators.joins import attach
from tallygrove.operators.ranking import running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
WHISKER_TOLERANCE = 1e-9


def interpolated_quantile(
    p: float, value: Column, max_rank: Column, n: Column
) -> Column:
    """Build an aggregate that interpolates the value at position ``1 + (n - 1) p`` of ``n`` sorted values.

    ``max_rank`` is the position of a row's value, or of its last occurrence if the row represents several.
    """
    position = (n - 1) * p + 1
    lower = F.min(when(max_rank >= floor(position), value))
    upper = F.min(when(max_rank >= position, value))
    return lower + (upper - lower) * F.max(position % 1)


def quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per named probability."""
    return _quantiles_from_counts(_cumulative_counts(df, value, by), probabilities, by)


def medians(
    df: DataFrame, value: Column, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return quantiles(df, value, {output_col: 0.5}, by).drop("n")


def box_statistics(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``n``, quartiles, whiskers (extremes within 1.5 IQR of the box) and outlier count."""
    counts = _cumulative_counts(df, value, by)
    with_quartiles = attach(
        counts.select(*by, "_value", "_n"),
        _quantiles_from_counts(counts, QUARTILES, by),
        by,
    )
    fence_distance = (
        col("q3") - col("q1")
    ) * WHISKER_IQR_MULTIPLIER + WHISKER_TOLERANCE
    is_inlier = col("_value").between(
        col("q1") - fence_distance, col("q3") + fence_distance
    )
    return with_quartiles.groupBy(*by, "n", *QUARTILES).agg(
        F.min(when(is_inlier, col("_value"))).alias("whisker_low"),
        F.max(when(is_inlier, col("_value"))).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("_n"))).alias("outliers"),
    )


def _cumulative_counts(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    # Skip non-finite values inside the aggregate rather than filtering first, so ``value`` is evaluated only once.
    values = df.select(*by, value.cast("double").alias("_value"))
    counts = values.groupBy(*by, "_value").agg(
        count_if(is_finite(col("_value"))).alias("_n")
    )
    return running_totals(counts.filter(col("_n") > 0), by, ["_value"], ["_n"])


def _quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    value = col("_value")
    max_rank = col("_n_before") + col("_n")
    n = col("n")
    return (
        counts.withColumnRenamed("_n_total", "n")
        .groupBy(*by, "n")
        .agg(
            *[
                interpolated_quantile(p, value, max_rank, n).alias(name)
                for name, p in probabilities.items()
            ]
        )
    )

"""Detect near-zero-variance predictors: those with few distinct values, one of which covers nearly all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when

# Drop a predictor if its most frequent value occurs over 19 times as often as the next (95:5) and there
# are at least 10 rows per distinct value.
FREQUENCY_RATIO = 19
ROWS_PER_VALUE = 10


def near_zero_variance(
    frequencies: DataFrame, predictor_keys: Sequence[str], total_rows: Column
) -> DataFrame:
    """Return ``distinct_values``, ``top_count``, ``second_count`` and a ``dropped`` flag for each predictor.

    ``frequencies`` holds the number of ``rows`` for each non-zero value of each predictor. Zero counts are
    inferred from ``total_rows``, so sparse predictors never need to be densified. If a ``values`` column is
    present, each row represents that many equally frequent values.
    """
    num_values = col("values") if "values" in frequencies.columns else lit(1)
    cumulative_values = F.sum(num_values).over(
        Window.partitionBy(*predictor_keys).orderBy(desc("rows"))
    )
    nonzero_stats = (
        frequencies.withColumn("_place", cumulative_values)
        .groupBy(*predictor_keys)
        .agg(
            F.sum(num_values).alias("_values"),
            F.sum(num_values * col("rows")).alias("_rows"),
            F.max("rows").alias("_first"),
            F.max(when(col("_place") >= 2, col("rows")).otherwise(0)).alias("_second"),
        )
    )
    zero_count = total_rows - col("_rows")
    stats = nonzero_stats.select(
        *predictor_keys,
        (col("_values") + (zero_count > 0).cast("int")).alias("distinct_values"),
        greatest("_first", zero_count).alias("top_count"),
        greatest("_second", least("_first", zero_count)).alias("second_count"),
    )
    is_imbalanced = col("top_count") > FREQUENCY_RATIO * col("second_count")
    is_low_cardinality = ROWS_PER_VALUE * col("distinct_values") <= total_rows
    return stats.withColumn(
        "dropped", (col("distinct_values") == 1) | (is_imbalanced & is_low_cardinality)
    )

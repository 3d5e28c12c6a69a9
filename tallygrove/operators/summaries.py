"""Grouped aggregations with null handling or ordering that a plain ``groupBy`` does not provide."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tallygrove.functions.numbers import finite_or_null
from tallygrove.operators.joins import natural_join
from tallygrove.operators.quantiles import medians
from tallygrove.operators.ranking import descending_order, number_rows, ascending_order

# Round to this many decimals when ranking, so floating-point summation order cannot break a tie.
ORDER_DECIMALS = 6


def strict(agg_fn: Callable[[Column], Column], value: Column) -> Column:
    """Apply ``agg_fn``, returning null if any input is null. By default Spark silently skips nulls."""
    return when(count(value) == count("*"), agg_fn(value))


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count each non-null value and rank by descending frequency."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return number_rows(counts, descending_order("occurrences", column))


def rank_levels(
    df: DataFrame,
    level_col: str,
    value_col: str,
    by: Literal["mean", "median"] = "mean",
) -> DataFrame:
    """Return the ``total`` and ``mean`` of each level's finite values, ranked ascending with nulls last.

    With ``by="median"``, rank by the exact median and include it as a ``median`` column.
    """
    finite_values = finite_or_null(col(value_col))
    level_stats = df.groupBy(level_col).agg(
        F.sum(finite_values).alias("total"), avg(finite_values).alias("mean")
    )
    if by == "median":
        level_stats = natural_join(
            level_stats, medians(df, col(value_col), "median", [level_col]), "left"
        )
    return number_rows(
        level_stats, ascending_order(F.round(by, ORDER_DECIMALS), level_col)
    )

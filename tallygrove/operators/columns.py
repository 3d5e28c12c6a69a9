"""Helpers to select, rename and reshape columns where Spark's built-ins are too lenient or too low-level."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when
from pyspark.sql.types import DataType, NumericType, StructType


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*map(named, columns_of_type(df, NumericType)))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise ValueError(f"cannot drop {missing_cols}: the columns are {df.columns}")
    return df.drop(*columns)


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply one function to several columns in a single projection."""
    return df.withColumns({name: transform(named(name)) for name in columns})


def align_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align ``df`` to the target's columns, order and types. Missing columns default to 0 if numeric, else null."""

    def align_column(name: str, data_type: DataType) -> Column:
        default = lit(0 if isinstance(data_type, NumericType) else None)
        return (
            (named(name) if name in df.columns else default).cast(data_type).alias(name)
        )

    return df.select(
        *[align_column(field.name, field.dataType) for field in target_schema]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union all tables, adding a leading column ``name`` that identifies each row's source table."""
    return union_all(
        df.select(lit(label).alias(name), "*") for label, df in tables.items()
    )


def pivot_wide(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
    other_col: str | None = None,
    fill: int | None = 0,
) -> DataFrame:
    """Pivot on ``pivot_col``, summing ``value_col`` into one column for each of ``pivot_values``.

    Unlisted or null pivot values are summed into ``other_col``, or fail the query if it is not set. Listing the
    values fixes the schema and avoids both the distinct-values job and the second shuffle of ``pivot``.
    """
    fallback = (
        lit(other_col)
        if other_col
        else raise_error(concat_ws(" ", lit(f"no column for {pivot_col}"), pivot_col))
    )
    mapped_df = df.withColumn(
        pivot_col,
        when(col(pivot_col).isin(*pivot_values), col(pivot_col)).otherwise(fallback),
    )
    agg_exprs = [
        coalesce(
            F.sum(when(col(pivot_col) == column, col(value_col))), lit(fill)
        ).alias(column)
        for column in ([*pivot_values, other_col] if other_col else pivot_values)
    ]
    return mapped_df.groupBy(*group_cols).agg(*agg_exprs)

"""Ordinal and one-hot encoding of categorical columns, with no limit on cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, posexplode, sort_array

from tallygrove.functions.literals import lookup_by_index
from tallygrove.functions.vectors import indicator_vector
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import number_rows, number_rows_within


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = df.select(posexplode(array(*columns)).alias("_column", "level"))
    levels_df = values_df.filter(col("level").isNotNull()).distinct()
    return levels_df.select(
        lookup_by_index(columns, col("_column")).alias("column_name"),
        "level",
        "_column",
    )


def level_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level, code)``, numbering each column's non-null values from 1 in code-point order."""
    numbered_df = number_rows_within(
        _distinct_levels(df, columns), ["_column"], ["level"], "code"
    )
    return numbered_df.select("column_name", "level", col("code").cast("int"))


def indicator_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level, indicator)``, with a global zero-based index ordered by column, then level."""
    numbered_df = number_rows(
        _distinct_levels(df, columns), ["_column", "level"], "indicator", start=0
    )
    return numbered_df.select("column_name", "level", col("indicator").cast("int"))


def encode_levels(
    df: DataFrame,
    levels_df: DataFrame,
    output_cols: Mapping[str, str],
    code_col: str = "code",
) -> DataFrame:
    """Look up each input column in the materialized ``levels_df`` and add the matching ``code_col`` value.

    ``output_cols`` maps input columns to output names. Null and unseen values are encoded as null.
    """
    lookup = Lookup(levels_df, ["column_name", "level"])
    for input_col, output_col in output_cols.items():
        df = lookup.fetch(
            df,
            {"column_name": lit(input_col), "level": col(input_col)},
            code_col,
            output_col,
        )
    return df


def one_hot(
    df: DataFrame, indicators_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with a sparse one-hot encoding, stored as ``width`` and ascending ``hot_indices``."""
    index_cols = {column: f"_hot_{column}" for column in columns}
    encoded_df = encode_levels(df, indicators_df, index_cols, "indicator")
    vector_cols = {
        "width": lit(indicators_df.count()).cast("int"),
        "hot_indices": sort_array(array_compact(array(*index_cols.values()))),
    }
    return encoded_df.withColumns(vector_cols).drop(*columns, *index_cols.values())


def one_hot_vectors(
    df: DataFrame,
    indicators_df: DataFrame,
    columns: Sequence[str],
    output_col: str = "features",
) -> DataFrame:
    """Apply ``one_hot`` and store the result as a single sparse MLlib vector column."""
    vector = indicator_vector(col("width"), col("hot_indices"))
    return (
        one_hot(df, indicators_df, columns)
        .withColumn(output_col, vector)
        .drop("width", "hot_indices")
    )

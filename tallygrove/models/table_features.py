"""Build predictors from a table's columns: numeric columns pass through and categorical ones are one-hot encoded.

String columns are categorical. Booleans become 0 or 1, dates become epoch days and timestamps become epoch seconds.
Missing numeric values become NaN, which the models treat as larger than any other value.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    posexplode,
    timestamp_diff,
    unix_date,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallygrove.cluster import collect_bounded
from tallygrove.functions.literals import lookup_by_index
from tallygrove.functions.vectors import get_feature_names, with_feature_names
from tallygrove.models.features import MAX_MODEL_ROWS
from tallygrove.operators.columns import columns_of_type, named
from tallygrove.operators.variance import near_zero_variance


class Predictor(NamedTuple):
    """A numeric or vector column, or the indicator for one ``level`` of a categorical column."""

    column: str
    level: str | None = None


def variance_report(df: DataFrame) -> DataFrame:
    """Return ``near_zero_variance`` results by ``(column_name, level)`` for every numeric column and category level.

    Null is not a level, but a missing numeric value counts like any other value. Only counts are shuffled, and a
    column with billions of distinct values is reduced to how many of them occur once, twice and so on.
    """

    def count_values(
        columns: dict[str, Column], data_type: str, level: Column
    ) -> DataFrame:
        # Spark groups by a non-null (position, value) key several times faster than by column name.
        values_df = df.select(
            posexplode(array(*columns.values()).cast(f"array<{data_type}>"))
        ).filter(isnotnull("col"))
        counts_df = values_df.groupBy("pos", "col").agg(count("*").alias("rows"))
        return counts_df.select(
            lookup_by_index(list(columns), col("pos")).alias("column_name"),
            level.alias("level"),
            "rows",
        )

    string_cols = {
        field.name: named(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    numeric_cols = {
        field.name: _as_number(field)
        for field in df.schema
        if field.name not in string_cols
    }
    level_counts_df = count_values(string_cols, "string", col("col"))
    predictor_keys = ["column_name", "level"]
    frequencies_df = level_counts_df.union(
        count_values(numeric_cols, "double", lit(None).cast("string"))
    )
    frequency_counts_df = frequencies_df.groupBy(*predictor_keys, "rows").agg(
        count("*").alias("values")
    )
    return near_zero_variance(frequency_counts_df, predictor_keys, lit(df.count()))


def select_predictors(df: DataFrame) -> list[Predictor]:
    """Return the numeric columns and levels with enough variance, in code-point order, then existing vector columns.

    A level must cover about 5% of the rows, so the list does not grow with the row count.
    """
    vector_cols = columns_of_type(df, VectorUDT)
    selected_df = (
        variance_report(df.drop(*vector_cols))
        .filter(~col("dropped"))
        .select("column_name", "level")
    )
    predictors = sorted(
        Predictor(*row)
        for row in collect_bounded(selected_df, MAX_MODEL_ROWS, "predictors")
    )
    return predictors + list(map(Predictor, vector_cols))


def assemble_features(
    df: DataFrame, predictors: Sequence[Predictor], output_col: str
) -> DataFrame:
    """Assemble the predictors into one vector column with feature names, dropping the input vector columns."""
    arrays = [array().cast("array<double>")]
    feature_names = []
    cols_to_drop = [output_col]
    for column, level in predictors:
        field = df.schema[column]
        if isinstance(field.dataType, VectorUDT):
            arrays.append(vector_to_array(named(column)))
            feature_names += get_feature_names(field)
            cols_to_drop.append(column)
        elif level is None:
            arrays.append(array(_as_number(field)))
            feature_names.append(column)
        else:
            arrays.append(array(named(column).eqNullSafe(level).cast("double")))
            feature_names.append(f"{column}={level}")
    vector = with_feature_names(
        array_to_vector(concat(*arrays)), output_col, feature_names
    )
    return df.select(*map(named, df.drop(*cols_to_drop).columns), vector)


def get_source_column(feature_name: str) -> str:
    """Return the source column of a feature, or ``term`` for a keyword feature."""
    return feature_name.partition("=")[0]


def _as_number(field: StructField) -> Column:
    value = named(field.name)
    match field.dataType:
        case DateType():
            numeric_value = unix_date(value)
        case TimestampNTZType():
            numeric_value = timestamp_diff(
                "second", lit("1970-01-01").cast(field.dataType), value
            )
        case NumericType() | BooleanType() | TimestampType():
            numeric_value = value
        case other:
            raise ValueError(
                f"{field.name} is {other.simpleString()}, which is neither a number nor a category"
            )
    return coalesce(numeric_value.cast("double"), lit(math.nan))

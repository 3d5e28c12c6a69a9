"""Data profiling: null counts, string and numeric column statistics, and type inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tallygrove.cluster import spread
from tallygrove.functions.dates import parse_iso_date
from tallygrove.functions.literals import lookup_by_index
from tallygrove.functions.numbers import DECIMAL_PATTERN, finite_or_null
from tallygrove.operators.columns import columns_of_type, named, stack_tables, union_all
from tallygrove.operators.quantiles import quantiles

FIVE_QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}

_ISO_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?Z?)?\z"
)
# A value that starts with any other character must be a string, so it skips the regex checks.
_TYPED_VALUE_FIRST_CHARS = "0123456789+-.tTfF"


def _cells(
    tables: Mapping[str, DataFrame], source_type: type[DataType], target_type: str
) -> tuple[DataFrame, DataFrame]:
    """Unpivot the columns of ``source_type``. Return an index of their names and the ``(_column, value)`` rows."""
    table_columns: list[tuple[str, str]] = []
    cells = []
    for table, df in tables.items():
        columns = columns_of_type(df, source_type)
        values = array(*[named(column).cast(target_type) for column in columns]).cast(
            f"array<{target_type}>"
        )
        exploded = df.select(posexplode(values).alias("_column", "value"))
        cells.append(
            exploded.withColumn("_column", col("_column") + len(table_columns))
        )
        table_columns += [(table, column) for column in columns]
    column_index = (
        cells[0]
        .sparkSession.range(len(table_columns), numPartitions=1)
        .select(
            col("id").cast("int").alias("_column"),
            lookup_by_index([table for table, _ in table_columns], col("id")).alias(
                "table_name"
            ),
            lookup_by_index([column for _, column in table_columns], col("id")).alias(
                "column_name"
            ),
        )
    )
    return column_index, union_all(cells)


def profile_missing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, column_name, table_rows, missing)`` for every column.

    Unlike a full profile, this needs only a scan.
    """

    def count_nulls(df: DataFrame) -> DataFrame:
        counts = array(*[count_if(named(column).isNull()) for column in df.columns])
        totals = df.agg(count("*").alias("table_rows"), counts.alias("counts"))
        return totals.select("table_rows", posexplode("counts")).select(
            lookup_by_index(df.columns, col("pos")).alias("column_name"),
            "table_rows",
            col("col").alias("missing"),
        )

    return stack_tables(
        {table: count_nulls(df) for table, df in tables.items()}, "table_name"
    )


def profile_strings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per string column, including an exact distinct count."""
    column_index, cells = _cells(
        {table: spread(df) for table, df in tables.items()}, StringType, "string"
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    stats = (
        cells.groupBy("_column", "value")
        .count()
        .groupBy("_column")
        .agg(
            count_rows_where(value.isNull()).alias("missing"),
            (count_rows_where(value.isNotNull()) / F.sum("count")).alias(
                "complete_rate"
            ),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            count_rows_where(value == "").alias("empty"),
            count_rows_where(value.rlike(r"\A\s++\z")).alias("whitespace"),
            count(value).alias("distinct_values"),
        )
    )
    profile = column_index.join(stats, "_column", "left").drop("_column")
    return profile.fillna(0, ["missing", "empty", "whitespace", "distinct_values"])


def profile_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per numeric column. NaN and infinite values count as missing."""
    column_index, cells = _cells(tables, NumericType, "double")
    value = finite_or_null(col("value"))
    moments = cells.groupBy("_column").agg(
        count_if(value.isNull()).alias("missing"),
        (count(value) / count("*")).alias("complete_rate"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("sd"),
    )
    five_number_summary = quantiles(
        cells, col("value"), FIVE_QUANTILES, ["_column"]
    ).drop("n")
    profile = column_index.join(moments, "_column", "left").join(
        five_number_summary, "_column", "left"
    )
    return profile.drop("_column").fillna(0, ["missing"])


def profile_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's 1-based ``position``, type, null count, and mean (doubles) or total length (strings)."""

    def build_column_stats(position: int, name: str, dtype: str) -> Column:
        value = named(name)
        total_length = coalesce(F.sum(length(value)), lit(0))
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(dtype.removesuffix("_ntz")).alias("inferred_type"),
            count(value).alias("filled"),
            count_if(value.isNull()).alias("missing"),
            (avg(value) if dtype == "double" else lit(None))
            .cast("double")
            .alias("mean"),
            (total_length if dtype == "string" else lit(None))
            .cast("long")
            .alias("characters"),
        )

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = [
            build_column_stats(position, *column)
            for position, column in enumerate(df.dtypes, 1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return stack_tables(
        {table: profile_table(df) for table, df in tables.items()}, "table_name"
    )


def infer_types(
    cells: DataFrame,
    by: Sequence[str],
    text: Column,
    *figures: Column,
    with_times: bool = False,
) -> DataFrame:
    """Infer the type that fits all non-null ``text`` values in each group.

    Returns the non-null count ``filled``, any extra aggregates in ``figures``, and ``inferred_type``. Candidate
    types are ``boolean``, ``double``, ``date`` and, if ``with_times`` is set, ``timestamp_ntz``; the fallback is
    ``string``. A leading zero indicates a code such as a ZIP code, which stays a string to preserve the zero.
    """
    is_timestamp = text.rlike(_ISO_TIME) & text.try_cast("timestamp_ntz").isNotNull()
    type_index = (
        when(~F.ascii(text).isin(*map(ord, _TYPED_VALUE_FIRST_CHARS)), 4)
        .when(text.rlike(r"\A(?i:true|false)\z"), 0)
        .when(text.rlike(rf"\A(?!0[0-9]){DECIMAL_PATTERN}\z"), 1)
        .when(parse_iso_date(text).isNotNull(), 2)
        .when(is_timestamp & with_times, 3)
        .when(text.isNotNull(), 4)
    )
    common_type = lookup_by_index(
        ["boolean", "double", "date", "timestamp_ntz", "string"],
        coalesce(F.min(type_index), lit(0)),
    )
    inferred_type = when(F.min(type_index) != F.max(type_index), "string").otherwise(
        common_type
    )
    return cells.groupBy(*by).agg(
        count(text).alias("filled"), *figures, inferred_type.alias("inferred_type")
    )

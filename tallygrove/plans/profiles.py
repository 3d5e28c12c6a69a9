"""Plans that profile the source tables and delivered files before analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallygrove.cluster import spread
from tallygrove.operators import profiling
from tallygrove.plans import sql_parts as sql
from tallygrove.sources import deliveries
from tallygrove.sources.tables import read_table

TEXT_TABLES = ("complaints", "training_complaints", "scoring_complaints")
NUMBER_TABLES = ("scoring_complaints", "restaurant_sales", "menu_items")


def _build_unpivot_sql(
    tables: tuple[str, ...], column_pattern: str, sql_type: str
) -> str:
    """Build SQL that unpivots matching columns to ``(table_name, column_name, is_row, v)``.

    A placeholder row ensures that empty tables still appear in the result.
    """
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, * FROM (
                SELECT true AS is_row, COLUMNS('{column_pattern}')::{sql_type} FROM {table}
                UNION ALL BY NAME SELECT false AS is_row)
            UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))"""
        for table in tables
    )


def profile_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths, blanks and distinct counts for each string column in the complaint tables."""
    return profiling.profile_strings(
        {table: read_table(spark, data_dir, table) for table in TEXT_TABLES}
    )


PROFILE_STRINGS_SQL = f"""
    SELECT table_name, column_name, count(*) FILTER (is_row AND v IS NULL) AS missing,
           count(v) / nullif(count(*) FILTER (is_row), 0) AS complete_rate,
           min(length(v))::INT AS min_length, max(length(v))::INT AS max_length, count(*) FILTER (v = '') AS "empty",
           count(*) FILTER (regexp_full_match(v, '[{sql.WHITE_SPACE}]+')) AS whitespace,
           count(DISTINCT v) AS distinct_values
    FROM ({_build_unpivot_sql(TEXT_TABLES, "date|product|issue|narrative|company|state|zip|via", "VARCHAR")})
    GROUP BY table_name, column_name"""


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the scoring and restaurant tables.

    Includes missing value counts, mean, standard deviation and five quantiles.
    """
    return profiling.profile_numbers(
        {table: read_table(spark, data_dir, table) for table in NUMBER_TABLES}
    )


PROFILE_NUMERIC_SQL = f"""
    SELECT table_name, column_name, count(*) FILTER (is_row AND x IS NULL) AS missing,
           count(x) / nullif(count(*) FILTER (is_row), 0) AS complete_rate, avg(x) AS mean, stddev(x) AS sd,
           min(x) AS p0, quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS p100
    FROM (SELECT *, {sql.finite("v")} AS x
          FROM ({_build_unpivot_sql(NUMBER_TABLES, "_id|_sales|_count|_stores|calories|sodium|sugar", "DOUBLE")}))
    GROUP BY table_name, column_name"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each CSV header name from its values across all delivered files."""
    files_df = spread(
        read_table(spark, data_dir, "complaint_files").select("file_id", "csv_text")
    )
    missing_count = count_if(col("is_data") & col("value").isNull()).alias("missing")
    return profiling.infer_types(
        deliveries.cells(files_df), ["header"], col("value"), missing_count
    )


CSV_COLUMN_TYPES_SQL = f"""WITH {sql.CSV_RECORDS_CTE},
    cells AS (SELECT number, unnest(header) AS header, unnest(fields) AS v FROM csv_records
              WHERE len(fields) = len(csv_records.header)),
    typed AS (SELECT *, number > 1 AND v NOT IN ('', 'NA') AS is_filled FROM cells)
    SELECT header, count(*) FILTER (is_filled) AS filled, count(*) FILTER (number > 1 AND NOT is_filled) AS missing,
           CASE WHEN bool_and(NOT is_filled OR lower(v) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(NOT is_filled OR regexp_full_match(v, '{sql.NUMBER_PATTERN}')
                              AND NOT regexp_matches(v, '^0[0-9]')) THEN 'double'
                WHEN bool_and(NOT is_filled OR regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND try_cast(v AS DATE) IS NOT NULL) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM typed GROUP BY header"""


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each delivered file's header fields to valid, unique column names."""
    return deliveries.get_header_names(read_table(spark, data_dir, "complaint_files"))


CLEAN_COLUMN_NAMES_SQL = rf"""WITH {sql.CSV_RECORDS_CTE},
    named AS (SELECT *, regexp_replace(if(regexp_matches(raw_name, '^\pL'), '', 'X') || raw_name,
                                       '[^\pL\p{{Nd}}_]', '_', 'g') AS base
              FROM (SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name
                    FROM csv_records WHERE number = 1))
    SELECT file_id, position, raw_name,
           ([base] || [base || '_' || k FOR k IN range(1, len(taken) + 1)
                       IF NOT list_contains(taken, base || '_' || k)])[turn] AS clean_name
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, base ORDER BY position) AS turn,
                 list(base) OVER (PARTITION BY file_id) AS taken FROM named)"""

"""Helpers to compare results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path
from statistics import fmean

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from tallygrove.cluster import run_concurrently
from tallygrove.plans import sql_parts
from tallygrove.sources.tables import PRODUCTS, SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point noise cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def collect_plans_concurrently(
    spark: SparkSession, data_dir: str, *plans: Callable
) -> dict[Callable, list[Row]]:
    """Collect slow plans concurrently, since each one leaves most cores idle on small tables."""
    return dict(
        zip(
            plans,
            run_concurrently(
                spark,
                *[lambda plan=plan: plan(spark, data_dir).collect() for plan in plans],
            ),
        )
    )


def assert_rows(actual: DataFrame | list[Row], expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        map(tuple, actual if isinstance(actual, list) else actual.collect()),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, as (found, wanted): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.sql(sql)
        return [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}, wanted {expected_dtypes}"
    assert_rows(result_df, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_unambiguous_accuracy(predictions, data_dir: str) -> float:
    """Return the accuracy on scoring narratives that mention exactly one product, and do so at least twice."""
    product_by_stem = dict(
        zip(["card", "mortgag", "student", "car"], PRODUCTS.values())
    )
    unambiguous_sql = f"""WITH {sql_parts.STEMS_CTE} SELECT id, min(stem) FROM stems
                  WHERE dataset = 'scoring' AND stem IN {tuple(product_by_stem)}
                  GROUP BY id HAVING count(DISTINCT stem) = 1 AND count(*) >= 2"""
    prediction_by_id = {row.problem_id: row.predicted for row in predictions}
    assert sorted(prediction_by_id) == sorted(
        row[0] for row in run_sql("FROM scoring_complaints", data_dir)[1]
    )
    return fmean(
        prediction_by_id[problem_id] == product_by_stem[stem]
        for problem_id, stem in run_sql(unambiguous_sql, data_dir)[1]
    )

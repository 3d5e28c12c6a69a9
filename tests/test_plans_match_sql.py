"""Every plan with a ``*_SQL`` constant returns the same columns and rows as that SQL query."""

import importlib
import pkgutil
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallygrove import plans
from tallygrove.cluster import run_concurrently
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF

MODULES = [
    importlib.import_module(f"{plans.__name__}.{info.name}")
    for info in pkgutil.iter_modules(plans.__path__)
]
PLANS = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def as_if_large_session(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize(("plan", "sql"), PLANS)
def test_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, as_if_large_session, small_dir, awkward_dir, empty_dir, plan, sql
):
    def check_plan(session: SparkSession, data_dir: str) -> None:
        result = plan(session, data_dir)
        assert_matches_sql(result, sql, data_dir)
        executed_plan = result._jdf.queryExecution().executedPlan().toString()
        assert [
            operator for operator in UNSCALABLE_OPERATORS if operator in executed_plan
        ] == []

    cases = [
        (spark, small_dir),
        (spark, awkward_dir),
        (as_if_large_session, awkward_dir),
        (spark, empty_dir),
    ]
    run_concurrently(spark, *[partial(check_plan, *case) for case in cases])

"""Test preprocessing, cross-validation and jobs for all-column table workflows against brute-force trees."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, getbit, lit, when
from tallygrove.models import tree as trees
from tallygrove.models.rules import MAX_COMPILED_LEAVES, Rule, TreeRules
from tallygrove.models.table_features import variance_report
from tests.comparing import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def accounts(spark):
    """Return accounts with noisy labels derived from balance and channel.

    One class has a single row, so it is missing from one fold's training set.
    """
    rng, rows = random.Random(2), []
    for key in range(600):
        balance = rng.randint(-6, 6) / 2
        channel = rng.choice("abc")
        label = (
            "low"
            if balance < -1
            else "high" if channel == "a" or balance > 2 else "mid"
        )
        rows.append(
            (
                key,
                balance,
                channel,
                rng.choice(["low", "mid"]) if rng.random() < 0.1 else label,
            )
        )
    rows += [(600, 0.0, "a", "alone"), (601, 0.0, "a", None)]
    return spark.createDataFrame(
        rows, "id long, balance double, channel string, label string"
    ).checkpoint()


def test_tree_too_large_to_compile_is_traversed_in_jvm(spark):
    depth = MAX_COMPILED_LEAVES.bit_length() + 3
    rules = [
        Rule(node, node.bit_length() - 1, 0.5, 1.0, [1, 1])
        for node in range(2, 2**depth)
        if bin(node)[3] == "0"
    ]
    rules += [
        Rule(node, -1, 0.0, 0.0, [node % 3, 1])
        for node in [3, *range(2**depth, 3 * 2 ** (depth - 1))]
    ]
    bits = array(
        *[
            getbit("id", lit(position)).cast("double")
            for position in reversed(range(depth))
        ]
    )
    df = spark.range(-1, 2**depth).select(
        "id", when(col("id") >= 0, bits).alias("features")
    )
    scored_df = (
        TreeRules(["a", "b"], [*rules, Rule(1, 0, 0.5, 1.0, [1, 1])])
        .apply(df, "features")
        .drop("scores")
    )
    leaves = {
        n: 2**depth + n if 0 <= n < 2 ** (depth - 1) else 3 for n in range(-1, 2**depth)
    }
    assert_rows(
        scored_df, [(n, leaf, "a" if leaf % 3 else "b") for n, leaf in leaves.items()]
    )
    assert "Python" not in get_executed_plan(scored_df)


def test_variance_report_counts_values_by_position_without_per_cell_structs(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", -0.0), (None, None), ("b", math.nan)],
        "kind string, size double",
    )
    report_df = variance_report(df).select(
        "column_name", "level", "distinct_values", "top_count", "second_count"
    )
    assert "inline(" not in get_executed_plan(report_df)
    assert_rows(
        report_df,
        [("kind", "a", 2, 2, 2), ("kind", "b", 2, 3, 1), ("size", None, 2, 2, 2)],
    )
    assert [
        variance_report(df.select(*columns)).count()
        for columns in (["kind"], ["size"], [])
    ] == [2, 1, 0]

"""Salted, semi/anti and bucketed joins match plain joins and have the expected shuffle and partitioning."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, lit, nullif, spark_partition_id

from tallygrove.cluster import BROADCAST_CONFIG_KEY
from tallygrove.operators.joins import natural_join, salted_join
from tallygrove.operators.membership import KeySet, anti_join, semi_join
from tallygrove.sources.bucketed import join_bucketed, read_bucketed, write_bucketed
from tallygrove.sources.versioned import VersionedTable
from tests.comparing import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def repeated_keys(spark) -> list:
    """Return two DataFrames with keys skewed on one or both sides, unmatched keys and exact duplicate rows."""
    key_counts = {
        "both": (60, 40),
        None: (30, 25),
        "left": (200, 1),
        "right": (2, 90),
        "alone": (80, 0),
        "lone": (0, 70),
    }
    key_counts |= {"rare": (1, 2), "single": (1, 0), "": (0, 1)}
    return [
        spark.createDataFrame(
            [
                (key, n % 2 or None, n)
                for key, counts in key_counts.items()
                for n in range(counts[side])
            ]
            + [("copies", 1, 0)] * 50,
            f"name string, shelf {data_type}, n int",
        )
        for side, data_type in enumerate(["int", "long"])
    ]


@pytest.mark.parametrize(
    ("how", "keys"),
    [("inner", ["name"]), ("left", ["shelf", "name"]), ("full", ["name"])],
)
def test_salted_join_matches_plain_join(repeated_keys, either_size, how, keys):
    plain = natural_join(*repeated_keys, how, keys)
    salted = salted_join(*repeated_keys, how, keys, rows_per_tile=16)
    assert salted.columns == plain.columns
    assert_rows(salted, plain.collect())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(1000).selectExpr("id DIV 1000 AS key", f"id AS {name}")
        for name in "ab"
    )

    def count_rows_per_partition(df):
        return [
            num_rows
            for _, num_rows in df.groupBy(spark_partition_id()).count().collect()
        ]

    assert count_rows_per_partition(natural_join(left, right, "full")) == [1_000_000]
    partition_sizes = count_rows_per_partition(
        salted_join(left, right, "full", rows_per_tile=10_000)
    )
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 100_000


@pytest.mark.parametrize(
    "budget", [0, 20_000, 10**8], ids=["full_filter", "filter", "whole_list"]
)
@pytest.mark.parametrize("listed_null", [True, False])
def test_semi_and_anti_joins_are_exact_for_any_broadcast_budget(
    spark, configured, budget, listed_null
):
    lookup_keys = [f"w{n}" for n in range(0, 9000, 3)] * 2 + [None] * listed_null
    rows = [(n, f"w{n % 5000}" if n % 100 else None) for n in range(8000)]
    tables = spark.createDataFrame(rows, "n int, word string"), spark.createDataFrame(
        zip(lookup_keys), "word string"
    )
    distinct_keys = set(lookup_keys)
    with configured({BROADCAST_CONFIG_KEY: str(budget)}):
        assert_rows(
            semi_join(*tables, "word"), [row for row in rows if row[1] in distinct_keys]
        )
        assert_rows(
            anti_join(*tables, "word"),
            [row for row in rows if row[1] not in distinct_keys],
        )


def test_bloom_filter_has_few_false_positives_and_avoids_shuffle(spark):
    key_set = KeySet(spark.range(50_000), "id")
    assert 0 < key_set.impostors(spark.range(150_000)).count() < 1000
    flagged_df = key_set.mark(spark.range(150_000), "is_listed")
    assert flagged_df.filter("is_listed != (id < 50000)").isEmpty()
    assert "partitioning" not in get_executed_plan(flagged_df)
    assert KeySet(spark.range(0), "id").mark(spark.range(2), "is_listed").collect() == [
        (0, False),
        (1, False),
    ]
    with pytest.raises(ValueError, match="but the list holds bigint"):
        key_set.mark(spark.range(1).select(col("id").cast("int")), "is_listed")


def test_bloom_filter_reduces_shuffle_bytes(tmp_path):
    command = [sys.executable, "-m", "tests.shuffle_bytes", str(tmp_path)]
    stdout = subprocess.run(
        command, cwd=Path(__file__).parent.parent, capture_output=True, check=True
    ).stdout
    metrics = json.loads(stdout.splitlines()[-1])
    assert metrics["filtered"]["result"] == metrics["plain"]["result"]
    assert 0 < metrics["filtered"]["bytes"] < metrics["plain"]["bytes"] / 5


def test_bucketed_join_avoids_shuffle_in_new_session(spark, tmp_path):
    documents = spark.range(3000).select(
        nullif(col("id") % 2000, lit(7)).alias("id"), col("id").alias("n")
    )
    counts = spark.range(0, 4000, 3).select("id", array("id").alias("counts"))
    paths = [str(tmp_path / name) for name in ("100% documents", "counts")]
    write_bucketed(paths[0], documents.limit(5), "id", 3)
    for path, df in zip(paths, (documents, counts)):
        assert len(write_bucketed(path, df, "id", 5).inputFiles()) == 5

    new_session = spark.newSession()
    joined_df = join_bucketed(
        *(read_bucketed(new_session, path) for path in paths), "id"
    )
    assert_rows(joined_df, documents.join(counts, "id", "left").collect())
    assert "Exchange" not in get_executed_plan(joined_df)
    assert (
        VersionedTable(spark, paths[0]).read().count() == 3000
        and new_session.catalog.listTables() == []
    )
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, str(tmp_path / "absent"))

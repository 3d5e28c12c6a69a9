import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from tallygrove.cluster import BROADCAST_CONFIG_KEY, collect_bounded, fits_broadcast
from tallygrove.operators import columns, ranking
from tallygrove.operators.correlation import correlation_matrix
from tallygrove.operators.joins import Lookup, natural_join
from tallygrove.operators.pivots import pivot_counts
from tallygrove.operators.quantiles import box_statistics, quantiles
from tallygrove.operators.summaries import rank_levels
from tallygrove.operators.terms import count_cleaned_words
from tallygrove.operators.variance import near_zero_variance
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed ``(group, id, value)`` rows, about half of which share one hot key."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, "", "a", "b", "c"]
    return [
        (rng.choice([*groups, f"alone {n}"]), n, float(rng.randint(0, 300)))
        for n in range(2000)
    ]


def group_rows(rows: list[tuple]) -> dict:
    return {
        group: [row for row in rows if row[0] == group]
        for group in {row[0] for row in rows}
    }


def test_row_numbers_are_consecutive(spark, lopsided, either_size):
    df = spark.createDataFrame(lopsided, "group string, id long, value double")
    sorted_rows = sorted(lopsided, key=lambda row: (-row[2], row[1]))
    assert_rows(
        ranking.number_rows(df, ranking.descending_order("value", "id")),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


def test_row_numbers_within_groups_spanning_partitions(spark, lopsided, either_size):
    df = spark.createDataFrame(lopsided, "group string, id long, value double")
    expected = [
        (*row, n, len(members))
        for members in group_rows(lopsided).values()
        for n, row in enumerate(sorted(members, key=lambda row: (row[2], row[1])), 1)
    ]
    assert_rows(
        ranking.number_rows_within(df, ["group"], ["value", "id"], size="size"),
        expected,
    )


def test_number_rows_distributes_duplicates_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 4000, 1, 8).select(lit("same").alias("key"))
    numbered = (
        ranking.number_rows(duplicates_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.rank for row in numbered) == list(range(1, 4001))
    assert max(Counter(row.task for row in numbered).values()) <= 1500


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    runs_df = spark.createDataFrame(
        [("none", 0), ("one", 1), ("full", 10), ("long", 95)], "run string, n long"
    )
    repeated_df = ranking.repeat_rows(runs_df, ["run"], "n", "copy", chunk=10)
    rows = repeated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.n, row.copy) for row in rows) == [
        (n, copy) for n in (1, 10, 95) for copy in range(1, n + 1)
    ]
    assert len({row.task for row in rows if row.run == "long"}) > 1


def test_top_per_group_applies_limit_before_shuffle(spark):
    counts_df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, "c", 3)], "group int, word string, n int"
    )
    top_df = ranking.top_per_group(
        counts_df, ["group"], ranking.descending_order("n", "word"), 2
    )
    assert_rows(top_df, [(1, "c", 3, 1), (1, "a", 2, 2)])
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quantiles_interpolate_like_numpy(spark, lopsided, either_size):
    df = spark.createDataFrame(
        [*lopsided, ("hot", -1, math.nan), ("void", -2, None)],
        "group string, id long, value double",
    )
    probabilities = {
        "low": 0.0,
        "tenth": 0.1,
        "third": 1 / 3,
        "middle": 0.5,
        "high": 1.0,
    }
    expected = [
        (
            group,
            len(members),
            *np.quantile(
                [row[2] for row in members], list(probabilities.values())
            ).tolist(),
        )
        for group, members in group_rows(lopsided).items()
    ]
    assert_rows(quantiles(df, col("value"), probabilities, ["group"]), expected)


def test_box_statistics_without_grouping(spark, either_size):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (100,), (None,)], "x int")
    assert_rows(box_statistics(df, col("x")), [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)])


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1, 5), ("a", 2, 5), (None, 4, 6)]),
        ("left", [("a", 1, 5), ("a", 2, 5), (None, 4, 6), ("b", 3, None)]),
        (
            "full",
            [("a", 1, 5), ("a", 2, 5), (None, 4, 6), ("b", 3, None), ("c", None, 7)],
        ),
        ("semi", [("a", 1), ("a", 2), (None, 4)]),
        ("anti", [("b", 3)]),
    ],
)
def test_null_keys_match_in_natural_joins(spark, how, expected):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int"
    )
    right_df = spark.createDataFrame(
        [("a", 5), (None, 6), ("c", 7)], "key string, y int"
    )
    assert_rows(natural_join(left_df, right_df, how), expected)


def test_natural_join_suffixes_duplicate_columns_and_requires_join_key(spark):
    df = spark.createDataFrame([("a", 1)], "key string, x int")
    assert natural_join(df, df, on=["key"]).columns == ["key", "x_x", "x_y"]
    with pytest.raises(ValueError, match="share no column"):
        natural_join(df, df.toDF("other", "y"))


def test_lookup_salts_hot_keys_when_too_large_to_broadcast(spark, as_if_large):
    df = spark.range(0, 3000, 1, 12).select(
        when(col("id") % 2 == 0, col("id") % 100).alias("key")
    )
    dim_df = spark.createDataFrame(
        [(None, "hot"), *[(key, f"v{key}") for key in range(50)]],
        "key long, value string",
    )
    joined = (
        Lookup(dim_df, ["key"], rows_per_salt=200)
        .attach(df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = {(None, "hot"): 1500} | {
        (key, f"v{key}" if key < 50 else None): 30 for key in range(0, 100, 2)
    }
    assert Counter((row.key, row.value) for row in joined) == expected
    assert max(Counter(row.task for row in joined if row.key is None).values()) <= 750


def test_broadcast_check_includes_string_and_array_sizes(spark, configured):
    with configured({BROADCAST_CONFIG_KEY: "1000"}):
        assert fits_broadcast(
            spark.createDataFrame(
                [("x" * 500, None)], "text string, words array<string>"
            )
        )
        assert not fits_broadcast(
            spark.createDataFrame(
                [("x" * 500, ["y" * 500])], "text string, words array<string>"
            )
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_align_schema_fills_missing_columns_and_preserves_existing_values(spark):
    df = spark.createDataFrame([(3, "extra", 9)], "`term.a` int, other string, id int")
    aligned_df = columns.align_schema(
        df, StructType.fromDDL("id long, term_b long, `term.a` long, label string")
    )
    assert aligned_df.dtypes == [
        ("id", "bigint"),
        ("term_b", "bigint"),
        ("term.a", "bigint"),
        ("label", "string"),
    ]
    assert_rows(aligned_df, [(9, 0, 3, None)])


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="cannot drop"):
        columns.drop_columns(spark.range(1), "di")


def test_correlation_handles_constants_missing_values_and_large_offsets(spark):
    rows = [
        (1.0, 6.0, 0.1, 5e12 + 1),
        (2.0, 4.0, 0.1, 5e12 + 3),
        (3.0, 2.0, 0.1, 5e12 + 2),
        (None, math.inf, 0.1, None),
    ]
    df = spark.createDataFrame(rows, "a double, b double, flat double, far double")
    matrix = {
        (row.x, row.y): row.r
        for row in correlation_matrix(
            df, {name: col(name) for name in df.columns}
        ).collect()
    }
    assert [matrix["a", name] for name in df.columns] == [
        1.0,
        -1.0,
        None,
        pytest.approx(0.5),
    ]
    assert matrix["flat", "flat"] is None
    assert all(matrix[x, y] == matrix[y, x] for x, y in matrix)


def test_near_zero_variance_flags_indicator_at_four_percent_but_not_five(spark):
    frequencies = [("four", 1, 4), ("five", 1, 5), ("all", 1, 100), ("half", 1, 50)]
    frequencies += [("varied", value, 1) for value in range(1, 11)]
    frequencies_df = spark.createDataFrame(
        frequencies, "predictor string, value int, rows long"
    )
    assert_rows(
        near_zero_variance(frequencies_df, ["predictor"], lit(100)),
        [
            ("four", 2, 96, 4, True),
            ("five", 2, 95, 5, False),
            ("all", 1, 100, 0, True),
            ("half", 2, 50, 50, False),
            ("varied", 11, 90, 1, False),
        ],
    )


def test_removes_multi_word_stop_phrases(spark):
    texts_df = spark.createDataFrame(
        [("As well as cards, as is well known",)], "text string"
    )
    counts_df = count_cleaned_words(texts_df, "text", ["as well as", "is"])
    assert_rows(counts_df, [("cards", 1), ("as", 1), ("well", 1), ("known", 1)])


def test_rank_levels_by_mean_or_median(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 90.0),
        (None, 5.0),
        (None, math.nan),
        ("c", None),
    ]
    df = spark.createDataFrame(rows, "level string, value double")
    assert_rows(
        rank_levels(df, "level", "value").drop("total"),
        [(None, 5.0, 1), ("a", 31.0, 2), ("c", None, 3)],
    )
    by_median_df = rank_levels(df, "level", "value", "median").drop("total", "mean")
    assert_rows(by_median_df, [("a", 2.0, 1), (None, 5.0, 2), ("c", None, 3)])


def test_pivot_preserves_all_values_or_raises(spark):
    values = ["CA", "ca", "CA ", "CA_", "", "null", None, "CA"]
    df = spark.createDataFrame(
        [("x", value) for value in values], "s_ string, s string"
    )
    pivot = pivot_counts(df, ["s_"], "s")
    assert pivot.wide.columns == [
        "s_",
        "s__1",
        "s_CA",
        "s_CA_",
        "s_CA__1",
        "s_ca_1",
        "s_null",
        "s_null_1",
    ]
    assert_rows(pivot.wide, [("x", 1, 2, 1, 1, 1, 1, 1)])
    assert_rows(
        pivot.legend,
        zip(
            range(7),
            pivot.wide.columns[1:],
            ["", "CA", "CA ", "CA_", "ca", "null", None],
        ),
    )
    with pytest.raises(ValueError, match="more than 6 values"):
        pivot_counts(df, [], "s", max_columns=6)
    with pytest.raises(PySparkException, match="no column for s"):
        columns.pivot_wide(df.withColumn("n", lit(1)), [], "s", "n", ["CA"]).collect()

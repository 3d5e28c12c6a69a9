"""Check that each estimate is within its documented error bound of the exact value."""

from bisect import bisect_left, bisect_right
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, when

from tallygrove.operators import sketches
from tallygrove.plans import estimates, profiles
from tallygrove.plans import sql_parts as sql
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    sorted_values: list, estimate: float, p: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= p * len(sorted_values) <= max_rank + tolerance
    )


def test_distinct_counts_within_error_bound(spark, data_dir):
    exact_sql = f"""SELECT column_name, missing, distinct_values FROM ({profiles.PROFILE_STRINGS_SQL})
                WHERE table_name = 'complaints'"""
    expected = {
        name: (missing, pytest.approx(distinct, rel=0.05))
        for name, missing, distinct in run_sql(exact_sql, data_dir)[1]
    }
    assert {
        row[0]: row[1:]
        for row in estimates.approx_distinct_profile(spark, data_dir).collect()
    } == expected


def test_vocabulary_size_within_error_bound(spark, data_dir):
    exact_sql = f"""SELECT product, count(*), count(DISTINCT word)
                FROM (SELECT product, unnest({sql.TOKENS_EXPR}) AS word FROM complaints) WHERE {sql.TOKEN_FILTER} GROUP BY 1"""
    expected = {
        name: (tokens, pytest.approx(distinct, rel=0.05))
        for name, tokens, distinct in run_sql(exact_sql, data_dir)[1]
    }
    assert {
        row[0]: row[1:]
        for row in estimates.approx_vocabulary_size(spark, data_dir).collect()
    } == expected


def test_top_words_within_error_bound(spark, data_dir):
    exact_sql = f"""WITH {sql.cleaned("complaints")} SELECT word, count(*)
                FROM (SELECT unnest(words) AS word FROM cleaned WHERE NOT contains(narrative, 'XX')) GROUP BY 1"""
    counts = dict(run_sql(exact_sql, data_dir)[1])
    error_bound = 0.0005 * sum(counts.values())
    top_rows = sorted(estimates.approx_top_words(spark, data_dir).collect())
    assert [row.rank for row in top_rows] == list(range(1, min(100, len(counts)) + 1))
    assert top_rows == sorted(top_rows, key=lambda row: (-row.estimate, row.word))
    assert all(abs(row.estimate - counts[row.word]) <= error_bound for row in top_rows)
    top_counts = [counts.pop(row.word) for row in top_rows]
    assert (
        max(counts.values(), default=0) <= min(top_counts, default=0) + 2 * error_bound
    )


def test_most_frequent_values_fills_top_k_with_few_heavy_hitters(spark):
    values_df = spark.range(0, 200_000, 1, 2).select(
        when(col("id") % 2 == 0, "common")
        .otherwise(col("id").cast("string"))
        .alias("word")
    )
    top_rows = sorted(
        sketches.most_frequent_values(values_df, "word", 100, tracked=100).collect()
    )
    assert len({row.word for row in top_rows}) == 100
    assert top_rows[0][1:] == ("common", pytest.approx(100_000, abs=100))
    assert all(int(row.word) % 2 and row.estimate <= 100 for row in top_rows[1:])


def test_length_quartiles_within_error_bound(spark, data_dir):
    exact_sql = "SELECT company, list_sort(list(length(narrative))) FROM complaints WHERE narrative IS NOT NULL GROUP BY 1"
    lengths = dict(run_sql(exact_sql, data_dir)[1])
    summaries = estimates.approx_length_quartiles(spark, data_dir).collect()
    assert len(summaries) == len(lengths)
    for company, narrative_count, min_length, *quartiles, max_length in summaries:
        sorted_lengths = lengths[company]
        assert (narrative_count, min_length, max_length, quartiles) == (
            len(sorted_lengths),
            sorted_lengths[0],
            sorted_lengths[-1],
            sorted(quartiles),
        )
        for estimate, p in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(sorted_lengths, estimate, p, 0.01)


def test_qq_percentiles_within_error_bound(spark, data_dir):
    exact_sql = "SELECT experiment, list_sort(list(draw_value)) FROM sample_draws WHERE isfinite(draw_value) GROUP BY 1"
    values = dict(run_sql(exact_sql, data_dir)[1])
    points = sorted(estimates.approx_qq_points(spark, data_dir).collect())
    assert [row[:3] for row in points] == [
        (name, n, len(values[name])) for name in sorted(values) for n in range(1, 100)
    ]
    assert points == sorted(points, key=lambda row: (row.experiment, row.estimate))
    for row in points:
        assert row.z == pytest.approx(NormalDist().inv_cdf(row.percentile / 100))
        assert_near_rank(
            values[row.experiment], row.estimate, row.percentile / 100, 0.001
        )

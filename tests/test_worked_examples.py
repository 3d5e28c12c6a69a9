"""Test plans against hand-calculated results on small tables. All test data is synthetic."""

import math

import pytest

from tallygrove.plans import (
    combinations,
    evaluation,
    experiments,
    features,
    profiles,
    text,
)
from tallygrove.sources.tables import CARD, MORTGAGE, SCHEMAS
from tests.comparing import assert_rows
from tests.made_up_tables import BASE_TIMESTAMP, write_tables

CHANNELS = [("A", "Web"), ("A", "Web"), ("A", "web"), ("A", None), (None, "Fax")]
TABLES = {
    "complaints": [
        (n, *[None] * 5, company, via, None, via, BASE_TIMESTAMP)
        for n, (company, via) in enumerate(CHANNELS)
    ],
    "stop_words": [("the", "short")],
    "training_complaints": [
        (10, CARD, "Cards, the card XXXX fees", "b", "NY", None),
        (20, CARD, "fee 12 banks", "B", "NY", "01"),
        (30, None, "zebra", "a", "", "02"),
        (40, MORTGAGE, None, None, "TX", "01"),
    ],
    "scoring_complaints": [
        (1, "loans loan fee", "b", "ZZ", "01"),
        (5, "the", "a", None, None),
    ],
    "menu_items": [
        ("r", "i", calories) for calories in (1.0, 2.0, 3.0, 10.0, math.nan)
    ],
    "experiments": [("e", "uniform", None, 0.0, 12.0)],
    "sample_draws": [
        (40 * n + k, "e", n, mean, BASE_TIMESTAMP)
        for n, mean in enumerate((1.0, 3.0, 8.0))
        for k in range(40)
    ],
    "holdout_scores": [
        (1, "biased", 1, CARD, 0.9, 0.1, 0.0, 0.0),
        (2, "biased", 1, MORTGAGE, 0.6, 0.4, 0.0, 0.0),
        (1, "blind", 1, CARD, 0.5, 0.5, 0.0, 0.0),
        (2, "blind", 1, MORTGAGE, 0.5, 0.5, 0.0, 0.0),
        (3, "blind", 1, CARD, 0.5, 0.5, 0.0, 0.0),
    ],
}
ALL_CARD_KEYWORDS = [("card", 2, 1), ("fee", 2, 2), ("bank", 1, 3)]
KEYWORDS_WITHOUT = {
    1: [("bank", 1, 1), ("fee", 1, 2)],
    2: [("card", 2, 1), ("fee", 1, 2)],
}
EXPECTED_RESULTS = {
    features.factor_encode: [
        (10, 1, 3, 2, None),
        (20, 1, 1, 2, 1),
        (30, None, 2, 1, 2),
        (40, 2, None, 3, 1),
    ],
    features.one_hot_encode: [
        ("training", 10, 5, [1, 2]),
        ("training", 20, 5, [0, 2, 4]),
        ("training", 40, 5, [3, 4]),
        ("scoring", 1, 5, [1, 4]),
        ("scoring", 5, 5, []),
    ],
    text.sparse_term_matrix: [
        (10, 4, [1, 2], [2, 1]),
        (20, 4, [0, 2], [1, 1]),
        (30, 4, [3], [1]),
        (40, 4, [], []),
    ],
    text.term_matrix_tidy: [(1, "fee", 0, 1), (1, "loan", 1, 2)],
    text.fold_keywords: [
        (fold, CARD, *keyword)
        for fold in range(1, 11)
        for keyword in KEYWORDS_WITHOUT.get(fold, ALL_CARD_KEYWORDS)
    ],
    text.vocabulary_coverage: [
        ("bank", 1, 0, True),
        ("card", 2, 0, True),
        ("fee", 2, 1, True),
        ("loan", 0, 2, False),
        ("zebra", 1, 0, False),
    ],
    experiments.moment_convergence: [
        ("e", 2, 2.0, 2.0, 6.0, 0.3),
        ("e", 3, 4.0, 13.0, 6.0, 0.3),
    ],
    evaluation.best_configs: [
        ("accuracy", 1, "blind", 2 / 3, False),
        ("accuracy", 2, "biased", 0.5, False),
        ("roc_auc", 1, "biased", 1.0, True),
        ("roc_auc", 2, "blind", 0.5, False),
    ],
    combinations.channels_by_company: [
        ("A", 2, 0, 0, 0, 0, 0, 2),
        (None, 0, 0, 0, 0, 1, 0, 0),
    ],
    combinations.channel_totals: [(2, 0, 0, 0, 1, 0, 2)],
    combinations.states_by_company: [
        ("A", ["Fax", "Web", "web", None], [0, 2, 1, 1]),
        (None, ["Fax", "Web", "web", None], [1, 0, 0, 0]),
    ],
    combinations.keyword_term_counts: [
        (10, "card", 2),
        (10, "fee", 1),
        (20, "bank", 1),
        (20, "fee", 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"), dict.fromkeys(SCHEMAS, ()) | TABLES
    )


@pytest.mark.parametrize("plan", EXPECTED_RESULTS, ids=lambda plan: plan.__name__)
def test_plan_returns_expected_rows(spark, worked_dir, plan):
    assert_rows(plan(spark, worked_dir), EXPECTED_RESULTS[plan])


def test_numeric_profile(spark, worked_dir):
    assert_rows(
        profiles.profile_numeric(spark, worked_dir).filter(
            "column_name IN ('calories', 'sugar', 'us_sales')"
        ),
        [
            (
                "menu_items",
                "calories",
                1,
                0.8,
                4.0,
                math.sqrt(50 / 3),
                1.0,
                1.75,
                2.5,
                4.75,
                10.0,
            ),
            ("menu_items", "sugar", 5, 0.0, *[None] * 7),
            ("restaurant_sales", "us_sales", 0, *[None] * 8),
        ],
    )


@pytest.mark.parametrize(
    "pivot", [combinations.channels_by_company, combinations.channel_totals]
)
def test_pivot_counts_sum_to_source_row_count(spark, medium_dir, pivot):
    count_rows = pivot(spark, medium_dir).drop("company").collect()
    assert (
        sum(map(sum, count_rows))
        == spark.read.parquet(f"{medium_dir}/complaints.parquet").count()
    )


def test_keyword_counts_are_partially_aggregated_before_shuffle(spark, worked_dir):
    plan = (
        combinations.keyword_term_counts(spark, worked_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    _, pre_shuffle_plan = plan.split("partitioning(")
    assert "partial_count" in pre_shuffle_plan.splitlines()[1]

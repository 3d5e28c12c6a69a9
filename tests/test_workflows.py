"""Test preprocessing and training pipelines, continuous predictors and JVM scoring against brute-force trees."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col

from tallygrove import cli
from tallygrove.jobs import audit
from tallygrove.jobs.sodium import predict_high_sodium
from tallygrove.models.classifier import Classifier
from tallygrove.models.features import ALL_CATEGORIES
from tallygrove.models.rules import Rule, TreeRules
from tallygrove.plans import features, models, sql_parts
from tallygrove.sources.tables import table_path
from tallygrove.sources.versioned import read_output
from tests import brute_force
from tests.comparing import assert_rows, get_executed_plan, run_sql


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plain_classifier(data_dir):
    """Return a reference classifier, trained without Spark, that maps a predictor dict to (leaf, product, scores)."""
    predictors, records, tree = brute_force.build_complaint_tree(data_dir)
    leaves = brute_force.get_pruned_leaves(tree, 30, -2)
    leaf_counts = defaultdict(Counter)
    for values, product in records.values():
        leaf_counts[brute_force.find_leaf(tree, values, leaves)][product] += 1
    products = sorted({product for _, product in records.values()})

    def classify(values: dict) -> tuple:
        leaf = brute_force.find_leaf(
            tree, [values.get(name, 0) for name in predictors], leaves
        )
        return (
            leaf,
            tree[leaf][3],
            [
                leaf_counts[leaf][product] / leaf_counts[leaf].total()
                for product in products
            ],
        )

    return classify


def test_saved_tree_predictions_match_reference_classifier(
    spark, data_dir, plain_classifier
):
    features_by_id = defaultdict(dict)
    for problem_id, predictor, value in run_sql(
        features.FEATURE_RECIPE_REPLAY_SQL, data_dir
    )[1]:
        features_by_id[problem_id][predictor] = value
    expected = {
        problem_id: plain_classifier(values)
        for problem_id, values in features_by_id.items()
    }
    assert_rows(
        models.tree_workflow_scoring(spark, data_dir),
        [(key, *pred, pred[1]) for key, pred in expected.items()],
    )


def test_feed_audit_scores_stored_tables_in_single_stage(
    spark, data_dir, plain_classifier, tmp_path
):
    (training, _, stop_words), feed_path = features.get_input_paths(
        data_dir
    ), table_path(data_dir, "complaints")
    vocabulary = {
        row[0]
        for row in run_sql(f"WITH {sql_parts.KEYWORDS_CTE} FROM vocabulary", data_dir)[
            1
        ]
    }
    latest_sql = f"""WITH {sql_parts.FEED_STEMS_CTE} SELECT complaint_id, newest.product, company, state, zip_code, list(stem)
                 FROM newest LEFT JOIN stems ON complaint_id = id AND dataset = 'feed' GROUP BY ALL"""
    expected = []
    for complaint_id, product, *levels, stems in run_sql(latest_sql, data_dir)[1]:
        term_counts = Counter(f"term={stem}" for stem in stems if stem in vocabulary)
        indicators = {
            f"{name}={level}": 1
            for name, level in zip(ALL_CATEGORIES, levels)
            if level is not None
        }
        predicted = (
            plain_classifier(term_counts | Counter(indicators))[1]
            if term_counts
            else None
        )
        is_correct = None if None in (product, predicted) else product == predicted
        expected.append(
            (
                complaint_id,
                product,
                levels[0],
                term_counts.total(),
                predicted,
                is_correct,
            )
        )

    output = str(tmp_path / "it's here")
    assert_rows(
        audit.audit_feed(spark, feed_path, training, stop_words, output), expected
    )
    assert read_output(spark, output, "accuracy").first().correct == sum(
        row[-1] is True for row in expected
    )

    new_session = spark.newSession()
    rescored_df = audit.predict_stored_feed(
        new_session, Classifier.load(new_session, f"{output}/model"), output
    )
    assert_rows(rescored_df, expected)
    assert [
        name
        for name in ("Exchange", "Python", "Arrow", "narrative")
        if name in get_executed_plan(rescored_df)
    ] == []
    assert len(rescored_df.inputFiles()) <= 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    audit.store_current_feed(spark, feed_path, output)
    with pytest.raises(ValueError, match="was not counted from these complaints"):
        audit.audit_stored_feed(spark, f"{output}/model", output)


def test_cli_trains_and_applies_tree(spark, awkward_dir, tmp_path):
    (training, scoring, stop_words), model = features.get_input_paths(awkward_dir), str(
        tmp_path / "model"
    )
    cli.main(
        [
            "train-tree",
            "--training",
            training,
            "--stop-words",
            stop_words,
            "--model",
            model,
            "--max-depth",
            "1",
        ]
    )
    cli.main(
        ["score", "--model", model, "--scoring", scoring, "--output", str(tmp_path)]
    )
    assert {
        row.leaf for row in read_output(spark, str(tmp_path), "predictions").collect()
    } == {2, 3}


def test_max_depth_tree_is_scored_with_whole_stage_codegen(spark, configured):
    rules = [
        Rule(2**depth - 1, 0, -30.0 + depth, 1.0, [1, 1]) for depth in range(1, 31)
    ]
    rules += [Rule(2**depth - 2, -1, 0.0, 0.0, [1, 1]) for depth in range(2, 32)] + [
        Rule(2**31 - 1, -1, 0, 0, [1, 3])
    ]
    df = spark.range(-29, 2).select(
        "id", array(col("id").cast("double")).alias("features")
    )
    expected = [(n, 2 ** (n + 31) - 2, "a", [0.5, 0.5]) for n in range(-29, 1)] + [
        (1, 2**31 - 1, "b", [0.25, 0.75])
    ]
    with configured({"spark.sql.codegen.fallback": "false"}):
        scored_df = TreeRules(["a", "b"], rules).apply(df, "features")
        assert_rows(scored_df, expected)
        assert all("*(1)" in line for line in get_executed_plan(scored_df).splitlines())


def test_sodium_predictions_match_leaf_majority_class(spark, data_dir, tmp_path):
    rows = predict_high_sodium(
        spark, table_path(data_dir, "menu_items"), str(tmp_path)
    ).collect()
    menu_items_sql = "SELECT * EXCLUDE (sodium), if(isfinite(sodium), sodium > 2300, NULL) FROM menu_items"
    assert_rows([row[:5] for row in rows], run_sql(menu_items_sql, data_dir)[1])
    rules = {
        rule.node: rule for rule in read_output(spark, str(tmp_path), "rules").collect()
    }
    counts = Counter((row.leaf, row.high_sodium) for row in rows)
    for row in rows:
        rule = rules[1]
        while rule.predictor:
            goes_left = (
                row[rule.predictor] is not None
                and row[rule.predictor] <= rule.threshold
            )
            rule = rules[2 * rule.node + (not goes_left)]
        assert (row.leaf, counts[row.leaf, not row.predicted]) == (
            rule.node,
            rule.errors,
        )
        assert (
            counts[row.leaf, row.predicted]
            == rule.node_rows - rule.errors
            >= rule.errors
        )
    if len(rows) >= 2000:
        error_count = sum(row.high_sodium == (not row.predicted) for row in rows)
        assert error_count <= 0.85 * sum(row.high_sodium is True for row in rows)

"""Validate forests with vote recounts, save/load round trips and accuracy on held-out rows."""

import random
from collections import Counter, defaultdict
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id

from tallygrove.jobs.classification import tune_and_classify
from tallygrove.jobs.comparison import compare_models
from tallygrove.models.classifier import Classifier
from tallygrove.models.features import ColumnRoles, TrainingSet
from tallygrove.models.forest import ForestPlan, Forests, ForestSettings, plan_forest
from tallygrove.models.nodes import Block
from tallygrove.plans import models
from tallygrove.plans.features import get_input_paths, load_training_set
from tallygrove.sources.tables import PRODUCTS, read_table
from tallygrove.sources.versioned import VersionedTable, read_output
from tests import brute_force
from tests.comparing import (
    assert_rows,
    collect_plans_concurrently,
    compute_unambiguous_accuracy,
)

SMALL_FOREST = ForestSettings(trees=6)
TEXT_ONLY_ROLES = ColumnRoles(key="id", label="label", text="text", categories=())


def compute_accuracy(rows) -> float:
    return fmean(
        row.predicted == row.product for row in rows if row.predicted is not None
    )


def to_heap_indexed_trees(forest: Forests) -> dict[int, dict]:
    """Return each tree as ``{heap index: (feature, threshold, choice)}``."""
    nodes = {(row.tree, row.node): row for row in forest.nodes().collect()}
    trees = defaultdict(dict)
    queue = [(tree_id, 1, 1) for tree_id in range(forest.settings.trees)]
    for tree_id, node_id, heap_index in queue:
        row = nodes[tree_id, node_id]
        trees[tree_id][heap_index] = (
            row.feature if row.feature >= 0 else None,
            row.threshold,
            row.choice,
        )
        queue += [
            (tree_id, row.left_child + side, 2 * heap_index + side)
            for side in (0, 1)
            if row.feature >= 0
        ]
    return trees


def make_stub_training_set(
    spark, num_rows: int, label: str, features: list[str]
) -> SimpleNamespace:
    """Build a ``TrainingSet`` stub whose label and features are SQL expressions over ``id``."""
    feature_array = array(*[expr(feature).cast("int") for feature in features])
    examples = (
        spark.range(num_rows)
        .select("id", lit(1), expr(label).cast("int"), feature_array)
        .toDF(*Block._fields)
    )
    return SimpleNamespace(
        spark=spark,
        labels=["a", "b"],
        predictors=features,
        examples=examples,
        class_rows=lambda: Counter(a=num_rows),
    )


@pytest.fixture(scope="module")
def awkward_training(spark, awkward_dir) -> TrainingSet:
    return load_training_set(spark, awkward_dir)


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict:
    return collect_plans_concurrently(
        spark,
        medium_dir,
        models.random_forest,
        models.out_of_bag_votes,
        models.out_of_bag_confusion,
        models.cross_validated_predictions,
        models.feature_importance,
        models.feature_ablation,
        models.tune_forest,
        models.saved_model_scoring,
        models.product_mix_error,
    )


@pytest.mark.parametrize(
    "branch_rows",
    [0, 60, 10_000],
    ids=["all_by_histograms", "both_phases", "root_only"],
)
def test_votes_match_recount_and_oob_votes_exclude_in_bag_rows(
    awkward_training, branch_rows
):
    plan = plan_forest(awkward_training, 5)
    examples = awkward_training.examples.collect()
    forest = Forests.fit(
        awkward_training, [plan], SMALL_FOREST, branch_rows=branch_rows
    )
    trees = to_heap_indexed_trees(forest)

    block = Block(*map(np.array, zip(*examples)))
    votes = defaultdict(Counter)
    oob_votes = defaultdict(Counter)
    for tree_id, tree in trees.items():
        leaf_counts = defaultdict(Counter)
        for row, weight in zip(
            examples, plan.tree(tree_id, SMALL_FOREST.seed).weights(block).tolist()
        ):
            leaf = brute_force.find_leaf(tree, row.features)
            leaf_counts[leaf][row.label] += weight
            votes[row.key][tree[leaf][2]] += 1
            oob_votes[row.key][tree[leaf][2]] += weight == 0
        assert all(
            counts.total() >= 4 and counts[tree[leaf][2]] == max(counts.values())
            for leaf, counts in leaf_counts.items()
        )

    def get_majority_label(vote_counts: Counter) -> str | None:
        return (
            awkward_training.labels[max(sorted(vote_counts), key=vote_counts.get)]
            if vote_counts.total()
            else None
        )

    columns = [
        "key",
        "predicted",
        "scores",
        "oob_trees",
        "oob_predicted",
        "oob_winning_votes",
    ]
    assert_rows(
        forest.predictions(awkward_training.examples).select(*columns),
        [
            (
                key,
                get_majority_label(votes[key]),
                [
                    votes[key][label] / 6
                    for label in range(len(awkward_training.labels))
                ],
                oob_counts.total(),
                get_majority_label(oob_counts),
                max(oob_counts.values()),
            )
            for key, oob_counts in oob_votes.items()
        ],
    )


def test_fit_collects_only_top_nodes_and_distributes_subtrees(spark, monkeypatch):
    training = make_stub_training_set(
        spark, 20_000, "hash(id) > 0", [f"id % {prime}" for prime in (7, 11, 13)]
    )
    collected = []
    df_class = type(training.examples)
    for method_name in ("collect", "toArrow", "toPandas"):

        def collect_spy(df, original_method=getattr(df_class, method_name)):
            collected.append((df.columns, original_method(df)))
            return collected[-1][1]

        monkeypatch.setattr(df_class, method_name, collect_spy)
    (nodes,) = Forests.fit(training, [ForestPlan((0, 1, 2), 2)], SMALL_FOREST).waves
    assert [("features" in columns, len(rows)) for columns, rows in collected] == [
        (False, 3 * SMALL_FOREST.trees)
    ]
    num_partitions = (
        nodes.where("node > 3").select(spark_partition_id()).distinct().count()
    )
    assert num_partitions == min(
        2 * SMALL_FOREST.trees, spark.sparkContext.defaultParallelism
    )


def test_one_wave_is_broadcast_at_a_time(awkward_training, monkeypatch):
    forest = Forests.fit(
        awkward_training,
        [plan_forest(awkward_training, 3)],
        SMALL_FOREST,
        wave_nodes=300,
    )
    events = []
    broadcast = Forests._broadcast_routers
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        Forests,
        "_broadcast_routers",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: events.append("freed") or destroy(self)
    )
    forest.predictions(awkward_training.examples)
    assert events == ["sent", "freed"] * 3


def test_min_leaf_size_is_four_on_large_table(spark):
    training = make_stub_training_set(
        spark, 300_000, "id < 60 AND id % 10 < 5", ["least(id, 60)"]
    )
    plan = ForestPlan((0,), 1)
    (tree,) = to_heap_indexed_trees(
        Forests.fit(training, [plan], ForestSettings(trees=1))
    ).values()
    keys, leaf_sizes = np.arange(100), Counter()
    for key, weight in zip(
        keys,
        plan.tree(0, SMALL_FOREST.seed).weights(Block(keys, np.ones(100), None, None)),
    ):
        leaf_sizes[brute_force.find_leaf(tree, [min(key, 60)])] += int(weight)
    assert min(leaf_sizes.values()) == 4


def test_forest_tree_depth_is_not_capped(spark):
    training = make_stub_training_set(
        spark, 4000, "id < 1400", [f"id DIV 20 = {step}" for step in range(70)]
    )
    forest = Forests.fit(
        training, [ForestPlan(tuple(range(70)), 70)], ForestSettings(trees=1)
    )
    assert max(to_heap_indexed_trees(forest)[0]).bit_length() == 71
    assert forest.predictions(training.examples).where("truth != predicted").isEmpty()


def test_rows_beyond_max_rows_are_scored_and_always_out_of_bag(spark):
    training = make_stub_training_set(spark, 5000, "id % 2", ["id % 2"])
    forest = Forests.fit(
        training, [ForestPlan((0,), 1)], ForestSettings(trees=20, max_rows=1000)
    )
    predictions = forest.predictions(training.examples).collect()
    assert len(predictions) == 5000 and all(
        row.truth == row.predicted for row in predictions
    )
    assert sum(row.oob_trees < 20 for row in predictions) == pytest.approx(
        1000, rel=0.1
    )


def test_random_labels_overfit_with_chance_level_oob_accuracy(spark):
    rng = random.Random(4)
    words = "alpha bravo delta echo golf hotel kilo lima".split()
    rows = [
        (n, rng.choice("ab"), " ".join(rng.choices(words, k=30))) for n in range(600)
    ]
    training = TrainingSet(
        spark.createDataFrame(rows, "id long, label string, text string"),
        [],
        TEXT_ONLY_ROLES,
    )
    forest = Forests.fit(training, [plan_forest(training, 4)], ForestSettings(trees=30))
    predictions = forest.predictions(training.examples).collect()
    assert fmean(row.truth == row.predicted for row in predictions) > 0.8
    assert 0.4 < fmean(row.truth == row.oob_predicted for row in predictions) < 0.6


def test_reloaded_classifier_predictions_match_regardless_of_batch(
    spark, awkward_dir, awkward_training, tmp_path
):
    classifier = Classifier.fit(awkward_training, SMALL_FOREST, ["company"])
    classifier.save(str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    documents = read_table(spark, awkward_dir, "training_complaints")
    forest = Forests.fit(
        awkward_training,
        [plan_forest(awkward_training, SMALL_FOREST.mtry, ["company"])],
        SMALL_FOREST,
    )
    expected = (
        forest.predictions(awkward_training.examples)
        .select("key", "predicted", "scores")
        .collect()
    )
    assert loaded.recipe == classifier.recipe
    assert_rows(
        loaded.predict(documents.where("product IS NOT NULL"), "record_id"), expected
    )
    assert_rows(
        loaded.predict(
            documents.where(col("record_id") == expected[0].key), "record_id"
        ),
        expected[:1],
    )


def test_predicts_majority_class_without_predictors(spark):
    rows = [(n, "rare" if n < 3 else "usual", None) for n in range(30)]
    documents = spark.createDataFrame(rows, "id long, label string, text string")
    predictions = Classifier.fit(
        TrainingSet(documents, [], TEXT_ONLY_ROLES), SMALL_FOREST
    ).predict(documents, "id")
    assert_rows(
        predictions.select("id", "predicted"), [(n, "usual") for n in range(30)]
    )


def test_plans_return_no_rows_without_labels(spark, empty_dir):
    plans = [
        models.decision_tree,
        models.decision_tree_nodes,
        models.cross_validated_predictions,
    ]
    assert collect_plans_concurrently(spark, empty_dir, *plans) == {
        plan: [] for plan in plans
    }


def test_fit_raises_without_labels(spark, empty_dir):
    with pytest.raises(ValueError, match="no row has a product"):
        Classifier.fit(load_training_set(spark, empty_dir), SMALL_FOREST)


def test_forest_fits_training_data(results):
    rows = results[models.random_forest]
    labels = sorted(PRODUCTS.values())
    assert compute_accuracy(rows) >= 0.82
    assert {row.predicted for row in rows} == set(labels)
    assert all(
        sum(row.scores) == pytest.approx(1)
        and row.scores[labels.index(row.predicted)] == max(row.scores)
        for row in rows
    )


def test_rows_are_out_of_bag_for_about_a_third_of_trees(results):
    rows = results[models.out_of_bag_votes]
    assert 0.34 <= fmean(row.oob_trees / row.trees for row in rows) <= 0.40
    assert 0.7 <= compute_accuracy(rows) <= 0.9
    expected_confusion = Counter(
        (row.product, row.predicted) for row in rows if row.predicted is not None
    )
    assert (
        Counter({row[:2]: row.cases for row in results[models.out_of_bag_confusion]})
        == expected_confusion
    )


def test_cross_validated_predictions(results):
    rows = results[models.cross_validated_predictions]
    fold_sizes = Counter(row.fold for row in rows)
    assert len({row.record_id for row in rows}) == len(rows)
    assert (
        len(fold_sizes) == 10
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    assert 0.72 <= compute_accuracy(rows) <= 0.9


def test_text_features_are_more_important_than_location_features(results):
    ranked = sorted(results[models.feature_importance])
    for model in ("tree", "forest", "reduced_forest"):
        model_rows = [row for row in ranked if row.model == model]
        top_predictors = {row.predictor for row in model_rows[:5]}
        assert [row.rank for row in model_rows] == list(range(1, len(model_rows) + 1))
        assert 0.95 < sum(row.importance for row in model_rows) < 1 + 1e-9
        assert {"term=card", "term=mortgag"} <= top_predictors
        assert not any(
            predictor.startswith(("state=", "zip_code="))
            for predictor in top_predictors
        )

    full, reduced = sorted(results[models.feature_ablation])
    assert full.predictors > reduced.predictors
    assert min(full.accuracy, reduced.accuracy) >= 0.82
    assert abs(full.accuracy - reduced.accuracy) <= 0.04


def test_forest_tuning_selects_highest_auc(results):
    candidates = sorted(results[models.tune_forest])
    (best,) = (row for row in candidates if row.is_best)
    assert [row.candidate for row in candidates] == [1, 2, 3]
    assert best.roc_auc == max(row.roc_auc for row in candidates) >= 0.85
    assert 0.72 <= best.accuracy <= 0.92


def test_saved_model_scoring(results, medium_dir):
    rows = results[models.saved_model_scoring]
    assert all(row.predicted == row.predicted_before_save is not None for row in rows)
    assert compute_unambiguous_accuracy(rows, medium_dir) >= 0.85


def test_class_errors_are_weighted_by_training_and_predicted_distributions(
    spark, results, medium_dir
):
    rows = {row.product: row for row in results[models.product_mix_error]}
    errors = [row.class_error for row in rows.values()]
    scoring_df = read_table(spark, medium_dir, "scoring_complaints")
    assert sum(row.predicted_rows for row in rows.values()) == scoring_df.count()
    assert rows[PRODUCTS["vehicle"]].class_error > rows[PRODUCTS["card"]].class_error
    for share_col, error_col in (
        ("training_share", "training_mix_error"),
        ("predicted_share", "scoring_mix_error"),
    ):
        (actual,) = {row[error_col] for row in rows.values()}
        assert (
            0.1
            < actual
            == pytest.approx(np.dot(errors, [row[share_col] for row in rows.values()]))
            and actual < 0.3
        )


def get_table_versions(spark, output_dir) -> dict[str, int]:
    return {
        table.name: VersionedTable(spark, str(table)).commit().version
        for table in output_dir.iterdir()
    }


def test_classification_resumes_after_failure(spark, medium_dir, tmp_path, monkeypatch):
    def run_job():
        return tune_and_classify(
            spark,
            *get_input_paths(medium_dir),
            str(tmp_path),
            models.SMALL_FOREST_SETTINGS,
        ).collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Classifier, "fit", lambda *_: 1 / 0)
        run_job()
    assert set(get_table_versions(spark, tmp_path)) == {
        "input_profile",
        "fold_metrics",
        "tuning",
    }
    rows = run_job()
    assert get_table_versions(spark, tmp_path) == dict.fromkeys(
        ["input_profile", "fold_metrics", "tuning", "model", "predictions"], 1
    )
    assert len({row[2:] for row in rows}) == 1 and rows[0].cv_accuracy >= 0.72
    assert compute_unambiguous_accuracy(rows, medium_dir) >= 0.85


def test_model_comparison_is_consistent_and_not_recomputed_on_rerun(
    spark, medium_dir, tmp_path
):
    training_path, _, stop_words_path = get_input_paths(medium_dir)
    rows = compare_models(
        spark,
        training_path,
        stop_words_path,
        str(tmp_path),
        models.SMALL_FOREST_SETTINGS,
    ).collect()
    for model in ("tree", "forest", "reduced_forest", "tuned_forest"):
        _, products, actual, predicted, correct, accuracy, oob_error = zip(
            *(row for row in rows if row.model == model)
        )
        assert sorted(products) == sorted(PRODUCTS.values())
        assert sum(actual) == sum(predicted) and set(accuracy) == {
            sum(correct) / sum(actual)
        }
        if model == "tree":
            assert accuracy[0] >= 0.7 and oob_error[0] is None
        else:
            assert accuracy[0] >= 0.8 and 1 - accuracy[0] <= oob_error[0] <= 0.3
    tuning = read_output(spark, str(tmp_path), "tuning").orderBy("rank").collect()
    assert tuning[0].accuracy >= tuning[1].accuracy >= tuning[2].accuracy
    assert read_output(spark, str(tmp_path), "oob_confusion").count() == 3 * 16

    assert_rows(
        compare_models(
            spark,
            training_path,
            stop_words_path,
            str(tmp_path),
            models.SMALL_FOREST_SETTINGS,
        ),
        rows,
    )
    assert set(get_table_versions(spark, tmp_path).values()) == {1}

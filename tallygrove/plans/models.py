"""Plans for models that predict a complaint's product from its text and a menu item's sodium from other nutrients."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.cluster import new_scratch_path
from tallygrove.jobs import assessment
from tallygrove.jobs.audit import audit_feed
from tallygrove.jobs.classification import (
    REDUCED_ROLES,
    estimate_scoring_error,
    score_complaints,
    train_classifier,
    train_tree,
    tune_and_classify,
)
from tallygrove.jobs.comparison import CandidateModels, compare_models
from tallygrove.jobs.full_vocabulary import classify_by_full_vocabulary
from tallygrove.jobs.sodium import predict_high_sodium
from tallygrove.models.classifier import Classifier
from tallygrove.models.features import ALL_CATEGORIES, COMPANY_ONLY, FOLDS
from tallygrove.models.forest import ForestSettings
from tallygrove.models.pruning import Pruning, pruning_path
from tallygrove.models.tree import (
    DEFAULT_PRUNING,
    PrunedTree,
    describe_nodes,
    grow_full_tree,
    root_errors,
)
from tallygrove.models.tuning import (
    LOG10_COMPLEXITIES,
    TREE_DEPTHS,
    held_out_predictions,
)
from tallygrove.plans.features import get_input_paths, load_training_set
from tallygrove.sources.tables import read_table, table_path
from tallygrove.sources.versioned import read_output

# Use a small forest so these plans run quickly. The underlying jobs default to 500 trees.
SMALL_FOREST_SETTINGS = ForestSettings(trees=20)


def _select_prediction_columns(predictions: DataFrame, *columns: str) -> DataFrame:
    return predictions.select(
        col("key").alias("record_id"), col("truth").alias("product"), *columns
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned tree's leaf and predicted product for each labelled complaint."""
    predictions = assessment.assess_tree(
        load_training_set(spark, data_dir), new_scratch_path(spark, "tree")
    )
    return _select_prediction_columns(predictions, "leaf", "predicted")


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rule, row count and error count for each node of the unpruned tree."""
    training_set = load_training_set(spark, data_dir)
    return describe_nodes(
        grow_full_tree(training_set), training_set.predictors, training_set.labels
    )


def pruned_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rules that explain the pruned tree's predictions."""
    training_set = load_training_set(spark, data_dir)
    return describe_nodes(
        PrunedTree.fit(training_set).nodes(),
        training_set.predictors,
        training_set.labels,
    )


def tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tree size and training error for each combination of maximum depth and cost complexity."""
    training_set = load_training_set(spark, data_dir)
    pruning_grid = [
        Pruning(depth, complexity)
        for depth in (*TREE_DEPTHS, DEFAULT_PRUNING.max_depth)
        for complexity in (*LOG10_COMPLEXITIES, DEFAULT_PRUNING.log10_complexity)
    ]
    path_df = pruning_path(
        grow_full_tree(training_set), root_errors(training_set), pruning_grid
    )
    return path_df.withColumn(
        "accuracy", 1 - col("errors") / training_set.class_rows().total()
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's predicted product and per-product vote shares for each labelled complaint."""
    predictions = assessment.assess_forest(
        load_training_set(spark, data_dir),
        new_scratch_path(spark, "forest"),
        SMALL_FOREST_SETTINGS,
    )
    return _select_prediction_columns(predictions, "predicted", "scores", "trees")


def out_of_bag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag prediction and vote counts for each labelled complaint."""
    votes = assessment.assess_out_of_bag(
        load_training_set(spark, data_dir),
        new_scratch_path(spark, "out-of-bag"),
        SMALL_FOREST_SETTINGS,
    )
    predictions = _select_prediction_columns(
        votes, "trees", "oob_trees", "oob_predicted", "oob_winning_votes"
    )
    return predictions.withColumnsRenamed(
        {"oob_predicted": "predicted", "oob_winning_votes": "winning_votes"}
    )


def out_of_bag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's out-of-bag confusion matrix with the error rate per product."""
    output_dir = new_scratch_path(spark, "out-of-bag")
    assessment.assess_out_of_bag(
        load_training_set(spark, data_dir), output_dir, SMALL_FOREST_SETTINGS
    )
    return read_output(spark, output_dir, "oob_confusion")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 features for the tree, the forest and the forest without state and ZIP code."""
    return CandidateModels(
        load_training_set(spark, data_dir), SMALL_FOREST_SETTINGS
    ).importance()


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's training accuracy with and without the state and ZIP code features."""
    feature_sets = {"all": ALL_CATEGORIES, "without_state_zip": COMPANY_ONLY}
    return assessment.compare_feature_sets(
        load_training_set(spark, data_dir), feature_sets, SMALL_FOREST_SETTINGS
    )


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree's 10-fold cross-validated accuracy and AUC for five depths and five cost complexities."""
    return assessment.tune_trees(
        load_training_set(spark, data_dir, folds=FOLDS),
        new_scratch_path(spark, "tree-tuning"),
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduced forest's 10-fold cross-validated accuracy and AUC for three ``mtry`` values."""
    training_set = load_training_set(spark, data_dir, roles=REDUCED_ROLES, folds=FOLDS)
    return assessment.tune_forests(
        training_set, new_scratch_path(spark, "forest-tuning"), SMALL_FOREST_SETTINGS
    )


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for labelled complaints, fitting both forest and vocabulary on the other folds."""
    training_set = load_training_set(spark, data_dir, roles=REDUCED_ROLES, folds=FOLDS)
    return _select_prediction_columns(
        held_out_predictions(
            training_set, SMALL_FOREST_SETTINGS, [SMALL_FOREST_SETTINGS.mtry]
        ),
        "fold",
        "predicted",
    )


def classify_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled complaint's product using the best of three cross-validated forests."""
    return tune_and_classify(
        spark,
        *get_input_paths(data_dir),
        new_scratch_path(spark, "classification"),
        SMALL_FOREST_SETTINGS,
    )


def product_mix_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-bag error per product and its means weighted by the training and predicted class distributions."""
    return estimate_scoring_error(
        spark,
        *get_input_paths(data_dir),
        new_scratch_path(spark, "expected-error"),
        SMALL_FOREST_SETTINGS,
    )


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, training accuracy and out-of-bag error for the tree and the three forests."""
    training_path, _, stop_words_path = get_input_paths(data_dir)
    return compare_models(
        spark,
        training_path,
        stop_words_path,
        new_scratch_path(spark, "model-report"),
        SMALL_FOREST_SETTINGS,
    )


def _score_before_and_after_save(
    spark: SparkSession, data_dir: str, train_fn: Callable[..., Classifier]
) -> DataFrame:
    training_path, scoring_path, stop_words_path = get_input_paths(data_dir)
    output_dir = new_scratch_path(spark, "saved-model")
    original_model = train_fn(
        spark, training_path, stop_words_path, f"{output_dir}/model"
    )
    before_df = original_model.predict(
        read_table(spark, data_dir, "scoring_complaints"), "problem_id"
    )
    after_df = score_complaints(spark, f"{output_dir}/model", scoring_path, output_dir)
    return after_df.join(
        before_df.select("problem_id", col("predicted").alias("predicted_before_save")),
        "problem_id",
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled complaint's product with both the reloaded and the original forest."""
    train_fn = partial(train_classifier, settings=SMALL_FOREST_SETTINGS)
    return _score_before_and_after_save(spark, data_dir, train_fn).drop("scores")


def tree_workflow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reloaded tree's leaf, prediction and scores per unlabelled complaint, plus the pre-save prediction."""
    predictions = _score_before_and_after_save(spark, data_dir, train_tree)
    return predictions.select(
        "problem_id", "leaf", "predicted", "scores", "predicted_before_save"
    )


def feed_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product label of each current feed complaint with the pruned tree's prediction."""
    training_path, _, stop_words_path = get_input_paths(data_dir)
    return audit_feed(
        spark,
        table_path(data_dir, "complaints"),
        training_path,
        stop_words_path,
        new_scratch_path(spark, "audit"),
    )


def full_vocabulary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold product predictions from naive Bayes trained on all stems and categorical levels."""
    return classify_by_full_vocabulary(
        spark, *get_input_paths(data_dir), new_scratch_path(spark, "full-vocabulary")
    )


def high_sodium_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag menu items over the daily sodium limit, alongside predictions from a tree trained on calories and sugar."""
    return predict_high_sodium(
        spark, table_path(data_dir, "menu_items"), new_scratch_path(spark, "sodium")
    )

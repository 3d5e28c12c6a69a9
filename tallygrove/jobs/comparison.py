"""Compare a decision tree with three random forests."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallygrove.cluster import collect_bounded
from tallygrove.functions.literals import lookup_by_index
from tallygrove.jobs.features import read_training_set
from tallygrove.jobs.output import ResumableStages
from tallygrove.models.features import COMPANY_ONLY, FOLDS, MAX_MODEL_ROWS, TrainingSet
from tallygrove.models.forest import Forests, ForestSettings, out_of_bag, plan_forest
from tallygrove.models.importance import rank_predictors
from tallygrove.models.tree import PrunedTree
from tallygrove.models.tuning import compare_candidates, forest_fold_metrics
from tallygrove.operators import metrics
from tallygrove.operators.profiling import profile_strings
from tallygrove.operators.ranking import descending_order, number_rows
from tallygrove.sources.tables import read_parquet

TUNED_MODEL_NAME = "tuned_forest"


class CandidateModels:
    """A pruned tree, a full forest, a reduced forest (no state or ZIP code) and an optional tuned reduced forest.

    Models are fitted lazily, with all forests fitted in one batch.
    """

    def __init__(
        self,
        training: TrainingSet,
        settings: ForestSettings,
        tuned_mtry: int | None = None,
    ):
        self._training = training
        self._settings = settings
        self._forests = {
            "forest": (settings.mtry, None),
            "reduced_forest": (settings.mtry, COMPANY_ONLY),
        }
        if tuned_mtry is not None:
            self._forests[TUNED_MODEL_NAME] = (tuned_mtry, COMPANY_ONLY)

    @cached_property
    def _tree(self) -> PrunedTree:
        return PrunedTree.fit(self._training)

    @cached_property
    def _fitted(self) -> Forests:
        plans = [
            plan_forest(self._training, mtry, categories)
            for mtry, categories in self._forests.values()
        ]
        return Forests.fit(self._training, plans, self._settings)

    def importance(self) -> DataFrame:
        """Return the most important predictors of each untuned model."""
        models = {"tree": (self._tree.nodes(), self._training.usable())}
        for forest_index, (name, plan) in enumerate(
            zip(self._forests, self._fitted.plans)
        ):
            if name != TUNED_MODEL_NAME:
                models[name] = self._fitted.nodes(forest_index), plan.predictors
        return rank_predictors(models, self._training.predictors)

    def outcomes(self) -> DataFrame:
        """Count training rows (as ``weight``) by model, true label, prediction and out-of-bag prediction."""
        forest_predictions_df = self._fitted.predictions(self._training.examples)
        predictions_df = forest_predictions_df.withColumn(
            "model", lookup_by_index(list(self._forests), col("forest"))
        ).unionByName(
            self._tree.predictions().withColumn("model", lit("tree")),
            allowMissingColumns=True,
        )
        return predictions_df.groupBy(
            "model", "truth", "predicted", "oob_predicted"
        ).agg(count("*").alias("weight"))


def compare_models(
    spark: SparkSession,
    training: str,
    stop_words: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the four models and write the comparison tables. Reruns skip finished stages.

    Writes ``input_profile``, ``keyword_correlations``, ``fold_metrics``, ``tuning``, ``importance``,
    ``outcomes``, ``oob_confusion`` and ``comparison``, and returns ``comparison``.
    """
    stages = ResumableStages(spark, output, [training, stop_words], settings)
    training_df = read_parquet(spark, training, "training_complaints")
    training_set = read_training_set(
        spark, training, stop_words, folds=FOLDS, seed=settings.seed
    )
    fold_metrics_df = stages.tables(
        input_profile=lambda: profile_strings({"training_complaints": training_df}),
        keyword_correlations=training_set.keyword_correlations,
        fold_metrics=lambda: forest_fold_metrics(training_set, settings, COMPANY_ONLY),
    )["fold_metrics"]
    tuning_df = stages.table(
        "tuning",
        lambda: number_rows(
            compare_candidates(fold_metrics_df),
            descending_order("accuracy", "candidate"),
        ),
    )
    candidates = CandidateModels(
        training_set, settings, tuning_df.filter("is_best").first().mtry
    )
    outcomes_df = stages.tables(
        importance=candidates.importance, outcomes=candidates.outcomes
    )["outcomes"]
    label_rows = collect_bounded(
        outcomes_df.select("truth").distinct(), MAX_MODEL_ROWS, "classes"
    )
    labels = sorted(row.truth for row in label_rows)
    return stages.tables(
        oob_confusion=lambda: metrics.confusion_matrix(
            out_of_bag(outcomes_df), labels, ["model"]
        ),
        comparison=lambda: _build_comparison_table(outcomes_df, labels),
    )["comparison"]


def _build_comparison_table(outcomes_df: DataFrame, labels: list[str]) -> DataFrame:
    training_accuracy_df = metrics.accuracy(outcomes_df, ["model"]).select(
        "model", "accuracy"
    )
    oob_error_df = metrics.accuracy(out_of_bag(outcomes_df), ["model"]).select(
        "model", (1 - col("accuracy")).alias("oob_error")
    )
    class_counts_df = metrics.class_counts(
        outcomes_df, labels, ["model"]
    ).withColumnRenamed("label", "product")
    return class_counts_df.join(training_accuracy_df, "model").join(
        oob_error_df, "model"
    )

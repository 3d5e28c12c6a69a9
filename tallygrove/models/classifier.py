"""A classifier combining a feature recipe with a tree or forest, with one API to fit, save, load and predict."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnotnull, lit

from tallygrove.functions.literals import array_literal
from tallygrove.models.features import FeatureRecipe, TrainingSet
from tallygrove.models.forest import out_of_bag
from tallygrove.models.stages import (
    FeatureRecipeModel,
    ForestModel,
    ModelSettings,
    TreeModel,
    learner_for,
)
from tallygrove.models.workflow import load_workflow, save_workflow


@dataclass(frozen=True)
class Classifier:
    recipe: FeatureRecipe
    model: TreeModel | ForestModel

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        settings: ModelSettings,
        categories: Sequence[str] | None = None,
    ) -> "Classifier":
        """Fit the model specified by ``settings`` on the keywords and the given categorical columns.

        A ``Pipeline`` of the same stages gives the same result, but rescans the text for its second stage.
        """
        learner = learner_for(settings).using(
            keyCol=training_set.roles.key, labelCol=training_set.roles.label
        )
        return cls(
            training_set.recipe(categories),
            learner.fit(training_set.features(categories)),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Classifier":
        """Load a saved classifier, defaulting to the latest version. No training data is needed."""
        recipe_model, model = load_workflow(spark, path, version).stages
        return cls(recipe_model.recipe(), model)

    def save(self, path: str, **metadata: str) -> None:
        """Save the stop words, vocabulary, predictors, labels and trees as a new version under ``path``."""
        save_workflow(self.pipeline(), path, **metadata)

    def pipeline(self, key_col: str = "id") -> PipelineModel:
        """Build a pipeline of the recipe and model for documents uniquely identified by ``key_col``."""
        return PipelineModel(
            [FeatureRecipeModel.of(self.recipe).using(keyCol=key_col), self.model]
        )

    def predict(self, documents_df: DataFrame, key_col: str) -> DataFrame:
        """Return ``(key_col, predicted, scores)`` for every document, even those with no text or unseen values.

        Tree models also return a ``leaf`` column.
        """
        input_df = documents_df.select(
            key_col, self.recipe.text, *self.recipe.categories
        )
        return self.pipeline(key_col).transform(input_df).drop(*self.recipe.categories)

    def predict_out_of_bag(
        self, labelled_df: DataFrame, key_col: str, label_col: str
    ) -> DataFrame:
        """Return out-of-bag ``(key_col, truth, predicted)`` for a forest's training rows.

        Each row is scored only by the trees that were not trained on it.
        """
        forest = self.model.forest
        examples_df = self.recipe.apply(
            labelled_df.filter(isnotnull(label_col)), key_col, label_col
        ).select(
            col(key_col).cast("long").alias("key"),
            lit(1).alias("fold"),
            (array_position(array_literal(forest.labels), col(label_col)) - 1)
            .cast("int")
            .alias("label"),
            "features",
        )
        return out_of_bag(forest.predictions(examples_df)).select(
            col("key").alias(key_col), "truth", "predicted"
        )

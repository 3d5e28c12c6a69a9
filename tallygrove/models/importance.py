"""Gini feature importance for decision trees and random forests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tallygrove.functions.literals import lookup_by_index
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.ranking import descending_order, top_per_group

TOP_K_PREDICTORS = 30


def rank_predictors(
    models: Mapping[str, tuple[DataFrame, Sequence[int]]],
    predictors: Sequence[str],
    k: int = TOP_K_PREDICTORS,
) -> DataFrame:
    """Return ``(model, rank, predictor, importance)`` for the top ``k`` predictors of each named model.

    Each model is a pair of its nodes and the indices of its candidate predictors. Importance is a
    predictor's share of the model's total decrease in Gini impurity, or 0 if it is never used.
    """

    def get_impurity_decreases(
        nodes: DataFrame, feature_indices: Sequence[int]
    ) -> DataFrame:
        defaults_df = nodes.sparkSession.range(
            len(feature_indices), numPartitions=1
        ).select(
            lookup_by_index(feature_indices, col("id"), "int").alias("feature"),
            lit(0.0).alias("decrease"),
        )
        return (
            nodes.filter(col("feature") >= 0)
            .select("feature", "decrease")
            .unionByName(defaults_df)
        )

    decreases_df = stack_tables(
        {name: get_impurity_decreases(*model) for name, model in models.items()},
        "model",
    )
    totals_df = decreases_df.groupBy("model", "feature").agg(
        F.sum("decrease").alias("decrease")
    )
    importance = try_divide(
        "decrease", F.sum("decrease").over(Window.partitionBy("model"))
    )
    importance_df = totals_df.select(
        "model",
        lookup_by_index(predictors, col("feature")).alias("predictor"),
        coalesce(importance, lit(0.0)).alias("importance"),
    )
    ranked_df = top_per_group(
        importance_df, ["model"], descending_order("importance", "predictor"), k
    )
    return ranked_df.select("model", "rank", "predictor", "importance")

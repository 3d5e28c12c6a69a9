"""Job that predicts from other nutrients whether a menu item exceeds the daily sodium limit, even if sodium is missing."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.analyses.restaurants import DAILY_SODIUM_MG
from tallygrove.functions.numbers import finite_or_null
from tallygrove.jobs.output import write_table, write_tables
from tallygrove.models.stages import learner_for
from tallygrove.models.tree import TreeSettings, describe_nodes
from tallygrove.operators import metrics
from tallygrove.sources.tables import read_parquet

NUTRIENTS = ("calories", "sugar")


def predict_high_sodium(
    spark: SparkSession, menu: str, output: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a pruned decision tree on the calories and sugar of menu items with known sodium, and score all items.

    Missing nutrient values sort above all other values. Writes ``predictions`` and the tree's ``rules``,
    training ``accuracy`` and ``class_counts``. Returns the predictions.
    """
    is_high_sodium = (finite_or_null(col("sodium")) > DAILY_SODIUM_MG).alias(
        "high_sodium"
    )
    menu_df = read_parquet(spark, menu, "menu_items").select(
        "restaurant", "item", *NUTRIENTS, is_high_sodium
    )
    assembler = VectorAssembler(
        inputCols=list(NUTRIENTS), outputCol="features", handleInvalid="keep"
    )
    model = Pipeline(
        stages=[assembler, learner_for(settings).using(labelCol="high_sodium")]
    ).fit(menu_df)
    predictions_df = write_table(
        output, "predictions", model.transform(menu_df).drop("scores")
    )

    tree = model.stages[-1].tree()
    evaluation_df = predictions_df.selectExpr(
        "string(high_sodium) AS truth", "string(predicted) AS predicted"
    )
    write_tables(
        output,
        rules=describe_nodes(tree.nodes(spark), NUTRIENTS, tree.labels),
        accuracy=metrics.accuracy(evaluation_df),
        class_counts=metrics.class_counts(evaluation_df, tree.labels),
    )
    return predictions_df

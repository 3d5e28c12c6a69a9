"""Audit the product labels of the complaint feed with a saved classifier.

Counting keywords is the expensive step, so the counts are written once to a separate table. Both the counts and
the complaints are bucketed by ``complaint_id``, so every audit joins them without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, count, lit, when

from tallygrove.cluster import run_concurrently
from tallygrove.jobs.classification import train_tree
from tallygrove.jobs.output import write_table, write_tables
from tallygrove.models.classifier import Classifier
from tallygrove.models.features import FeatureRecipe
from tallygrove.models.pruning import node_row_count
from tallygrove.operators.metrics import accuracy
from tallygrove.operators.ranking import latest_per_key
from tallygrove.sources.bucketed import join_bucketed, read_bucketed, write_bucketed
from tallygrove.sources.tables import read_parquet
from tallygrove.sources.versioned import VersionedTable

KEY_COLUMN = "complaint_id"


def store_current_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write the latest version of each complaint to ``feed_complaints``, with one bucket per shuffle partition.

    This lets the bucketed write reuse the deduplication shuffle.
    """
    latest_df = latest_per_key(
        read_parquet(spark, feed, "complaints"), KEY_COLUMN, "exported_at"
    )
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(
        f"{output}/feed_complaints", latest_df, KEY_COLUMN, num_buckets, shuffle=False
    )


def store_feed_keywords(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Write ``feed_keywords``: a saved classifier's keyword counts for the ``feed_complaints`` that have a narrative."""
    recipe = Classifier.load(spark, model).recipe
    path = f"{output}/feed_complaints"
    counts_df = recipe.count_keywords(
        read_bucketed(spark, path).select(KEY_COLUMN, recipe.text).dropna(), KEY_COLUMN
    )
    num_buckets = VersionedTable(spark, path).commit().notes["buckets"]
    lineage = _get_counts_lineage(spark, recipe, output)
    return write_bucketed(
        f"{output}/feed_keywords",
        counts_df,
        KEY_COLUMN,
        num_buckets,
        shuffle=False,
        counted_from=lineage,
    )


def predict_stored_feed(
    spark: SparkSession, classifier: Classifier, output: str
) -> DataFrame:
    """Return ``(complaint_id, product, company, keyword_tokens, predicted, agrees)`` from the two bucketed tables.

    Reads no text and needs no shuffle with a tree model. Complaints with no keywords get a null prediction.
    """
    recipe = classifier.recipe
    keywords_path = f"{output}/feed_keywords"
    if VersionedTable(spark, keywords_path).commit().notes.get(
        "counted_from"
    ) != _get_counts_lineage(spark, recipe, output):
        raise ValueError(
            f"{keywords_path} was not counted from these complaints with this classifier's keywords"
        )
    joined_df = join_bucketed(
        read_bucketed(spark, f"{output}/feed_complaints"),
        read_bucketed(spark, keywords_path),
        KEY_COLUMN,
    )
    counts = coalesce(
        "keyword_counts", array_repeat(lit(0).cast("long"), len(recipe.vocabulary))
    )
    features_df = joined_df.withColumn("keyword_counts", counts).select(
        KEY_COLUMN,
        "product",
        "company",
        node_row_count(col("keyword_counts")).alias("keyword_tokens"),
        recipe.features().alias("features"),
    )
    predicted = when(col("keyword_tokens") > 0, col("predicted"))
    audit_columns = predicted.alias("predicted"), (col("product") == predicted).alias(
        "agrees"
    )
    return classifier.model.transform(features_df).select(
        KEY_COLUMN, "product", "company", "keyword_tokens", *audit_columns
    )


def audit_stored_feed(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Write ``audit``, ``accuracy`` and ``filed_against_predicted`` for the stored feed, and return ``audit``."""
    audit_df = write_table(
        output,
        "audit",
        predict_stored_feed(spark, Classifier.load(spark, model), output),
    )
    write_tables(
        output,
        accuracy=accuracy(audit_df.withColumnRenamed("product", "truth")),
        filed_against_predicted=audit_df.groupBy("product", "predicted").agg(
            count("*").alias("complaints")
        ),
    )
    return audit_df


def audit_feed(
    spark: SparkSession, feed: str, training: str, stop_words: str, output: str
) -> DataFrame:
    """Fit a pruned tree on the training data and flag feed complaints whose product differs from the prediction.

    Writes ``model``, ``feed_complaints``, ``feed_keywords``, ``audit``, ``accuracy`` and ``filed_against_predicted``.
    """
    model_path = f"{output}/model"
    run_concurrently(
        spark,
        lambda: train_tree(spark, training, stop_words, model_path),
        lambda: store_current_feed(spark, feed, output),
    )
    store_feed_keywords(spark, model_path, output)
    return audit_stored_feed(spark, model_path, output)


def _get_counts_lineage(
    spark: SparkSession, recipe: FeatureRecipe, output: str
) -> dict:
    version = VersionedTable(spark, f"{output}/feed_complaints").commit().version
    return {
        "feed_version": version,
        "vocabulary": list(recipe.vocabulary),
        "stop_words": list(recipe.stop_words),
    }

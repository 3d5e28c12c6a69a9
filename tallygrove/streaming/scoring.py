"""Streaming classification of complaints."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygrove.models.classifier import Classifier
from tallygrove.sources.versioned import VersionedTable
from tallygrove.streaming.runner import start


def classify_stream(
    documents_df: DataFrame, model_path: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score each complaint with the classifier saved at ``model_path`` and append the result to ``predictions``.

    The model version is pinned in the table's commit metadata. A restarted query uses that version even if the
    model has since been retrained; use a new output directory to switch versions.
    """
    spark = documents_df.sparkSession
    predictions_table = VersionedTable(spark, f"{output}/predictions")
    model_version = (
        predictions_table.commit().notes.get("model_version")
        or VersionedTable(spark, model_path).commit().version
    )
    classifier = Classifier.load(spark, model_path, model_version)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.append(
            classifier.predict(batch_df, "problem_id"),
            batch=batch_id,
            model_version=model_version,
        )

    return start(documents_df, output, apply_batch, predictions_table, every)

"""Running word counts and keywords. Totals are kept in streaming state, so earlier text is never reprocessed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallygrove.analyses.complaints import is_unredacted
from tallygrove.operators.keywords import KEYWORDS_PER_CLASS, top_keywords
from tallygrove.operators.terms import count_cleaned_words, count_stems
from tallygrove.sources.versioned import VersionedTable
from tallygrove.streaming.runner import start


def track_word_counts(
    feed: DataFrame, stop_words: Sequence[str], output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``word_counts``: counts of cleaned words in unredacted narratives, per product.

    Every batch overwrites the whole table, so batches should be large relative to the vocabulary.
    """
    counts_df = count_cleaned_words(
        feed.filter(is_unredacted()), "narrative", stop_words, ["product"]
    )
    table = VersionedTable(feed.sparkSession, f"{output}/word_counts")
    return start(
        counts_df,
        output,
        lambda batch_df, batch_id: table.replace(batch_df, batch=batch_id),
        table,
        every,
        "complete",
    )


def track_keywords(
    labelled_df: DataFrame,
    stop_words: Sequence[str],
    output: str,
    k: int = KEYWORDS_PER_CLASS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``keywords``: the exact top ``k`` stems by frequency for each product.

    Counts only increase, so the only candidates are the previous keywords and the stems updated in this batch.
    """
    keywords_table = VersionedTable(labelled_df.sparkSession, f"{output}/keywords")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(
            keywords_table.read_or_empty(batch_df.schema).select(*batch_df.columns)
        )
        totals_df = candidates_df.groupBy("product", "stem").agg(
            F.max("occurrences").alias("occurrences")
        )
        keywords_table.replace(top_keywords(totals_df, ["product"], k), batch=batch_id)

    counts_df = count_stems(
        labelled_df.filter(col("product").isNotNull()),
        "narrative",
        stop_words,
        ["product"],
    )
    return start(counts_df, output, apply_batch, keywords_table, every, "update")

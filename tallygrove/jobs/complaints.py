"""Jobs that ingest delivered CSV files and raw exports into complaint tables and analyse them."""

from collections.abc import Mapping
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrove.analyses import complaints as questions
from tallygrove.cluster import background, run_concurrently, materialize
from tallygrove.jobs.output import write_table, write_tables
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.pivots import pivot_counts
from tallygrove.operators.ranking import latest_per_key
from tallygrove.operators.versions import ROWS_PER_RANGE, RangeUpsert
from tallygrove.sources.deliveries import accepted, quarantined, read_deliveries
from tallygrove.sources.tables import (
    CARD,
    MORTGAGE,
    STUDENT_LOAN,
    read_parquet,
    read_stop_words,
)
from tallygrove.sources.versioned import VersionedTable, read_output


def load_deliveries(
    spark: SparkSession, inbox: str, output: str, multi_line: bool = True
) -> DataFrame:
    """Load a directory of delivered CSV files into the ``complaints`` and ``quarantine`` tables.

    Returns the typed complaints. Fails if the two tables' row counts do not sum to the input record count.
    """
    records_df = read_deliveries(spark, [inbox], multi_line)
    input_count, accepted_count, quarantined_count = run_concurrently(
        spark,
        records_df.count,
        lambda: write_table(output, "complaints", accepted(records_df)).count(),
        lambda: write_table(output, "quarantine", quarantined(records_df)).count(),
    )
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(
            f"read {input_count} records, but stored {accepted_count} and quarantined {quarantined_count}"
        )
    return read_output(spark, output, "complaints")


def analyse_deliveries(
    spark: SparkSession,
    inbox: str,
    stop_words: str,
    output: str,
    multi_line: bool = True,
) -> DataFrame:
    """Load delivered CSV files, run the six standard analyses and write the results to ``answers``."""
    complaints_df = load_deliveries(spark, inbox, output, multi_line)
    stop_word_list = read_stop_words(spark, stop_words, questions.WORD_COUNT_LEXICON)
    state_counts_df, issue_lengths_df, word_counts_df = run_concurrently(
        spark,
        partial(questions.recent_counts, complaints_df, STUDENT_LOAN),
        partial(questions.narrative_length_by_issue, complaints_df),
        partial(questions.word_ranking, complaints_df, stop_word_list, CARD),
    )
    answers = {
        "recent_counts_by_state": _format_answers(
            state_counts_df, "complaints", lit(STUDENT_LOAN), "state"
        ),
        "mean_phone_delay": _format_answers(
            questions.compute_mean_delay(complaints_df), "mean_days", lit(None)
        ),
        "narratives_mentioning": _format_answers(
            questions.count_narratives_with_word(complaints_df, product=MORTGAGE),
            "narratives",
            lit(MORTGAGE),
        ),
        "total_mentions": _format_answers(
            questions.count_word_mentions(complaints_df, product=CARD),
            "mentions",
            lit(CARD),
        ),
        "mean_length_by_issue": _format_answers(
            issue_lengths_df, "mean_length", col("product"), "issue"
        ),
        "word_frequencies": _format_answers(
            word_counts_df, "occurrences", lit(CARD), "word"
        ),
    }
    return write_table(output, "answers", stack_tables(answers, "question"))


def _format_answers(
    result_df: DataFrame,
    value_column: str,
    product: Column,
    label_column: str | None = None,
) -> DataFrame:
    """Project an analysis result onto the shared schema. A result with no label has a single row with rank 1."""
    return result_df.select(
        product.cast("string").alias("product"),
        (col(label_column) if label_column else lit(None))
        .cast("string")
        .alias("label"),
        col(value_column).cast("double").alias("answer"),
        (col("rank") if label_column else lit(1)).cast("long").alias("rank"),
    )


def store_typed_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write the raw feed to ``typed_complaints`` with parsed dates, partitioned by ``received_year``."""
    typed_df = questions.typed_feed(read_parquet(spark, feed, "complaints"))
    # Rebalance to avoid one small file per task in each partition, while still splitting large partitions.
    rebalanced_df = typed_df.hint("rebalance", "received_year")
    return VersionedTable(spark, f"{output}/typed_complaints").replace(
        rebalanced_df, ["received_year"]
    )


def store_count_pivot(
    spark: SparkSession,
    feed: str,
    output: str,
    rows: str = "company",
    columns: str = "state",
) -> DataFrame:
    """Write the feed's pivoted ``counts``, with one column per distinct value, and a ``legend`` of those columns."""
    pivot = pivot_counts(read_parquet(spark, feed, "complaints"), [rows], columns)
    return write_tables(output, counts=pivot.wide, legend=pivot.legend)["counts"]


def merge_exports(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    output: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Merge named exports, one after the other, into the table ``current_complaints`` and return it.

    Each merge commits the table together with the export's name, so a rerun goes on with the first export
    that is not in it yet. An export that comes again under another name changes no row.
    """
    table = VersionedTable(spark, f"{output}/current_complaints")
    merged_names = table.commit().notes.get("exports", [])
    pending_names = [name for name in exports if name not in merged_names]
    with background(spark) as submit:
        dedup_futures = (
            submit(partial(_get_latest_complaints, exports[name]))
            for name in pending_names
        )
        # Look ahead by one so the next export is deduplicated while the current one is merged.
        for name, (future, _) in zip(
            pending_names, pairwise(chain(dedup_futures, [None]))
        ):
            merged_names.append(name)
            RangeUpsert(
                table, future.result(), "complaint_id", "exported_at", rows_per_range
            ).commit(exports=merged_names)
    return table.read()


def _get_latest_complaints(export: DataFrame) -> DataFrame:
    return materialize(latest_per_key(export, "complaint_id", "exported_at"))


def merge_export_files(
    spark: SparkSession, exports: list[str], output: str
) -> DataFrame:
    """Merge Parquet exports of the feed into ``current_complaints``, skipping those already merged."""
    return merge_exports(
        spark,
        {path: read_parquet(spark, path, "complaints") for path in exports},
        output,
    )

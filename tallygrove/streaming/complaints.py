"""Streaming aggregations of counts and delays over exported complaints."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    current_timestamp,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallygrove.analyses.complaints import (
    RECENT_CUTOFF_DATE,
    delay_days,
    parse_date_columns,
)
from tallygrove.cluster import materialize
from tallygrove.functions.dates import week_start
from tallygrove.operators.ranking import latest_per_key
from tallygrove.operators.versions import RangeUpsert
from tallygrove.sources.versioned import VersionedTable
from tallygrove.streaming.runner import is_batch_committed, start

_WEEKLY_GROUP_KEYS = ["week_start", "submitted_via"]


def track_recent_counts(
    feed: DataFrame,
    output: str,
    after: datetime.date = RECENT_CUTOFF_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``recent_counts``: the number of rows received after the cutoff date, per product and state."""
    recent_df = parse_date_columns(feed).filter(col("date_received") > after)
    counts_df = recent_df.groupBy("product", "state").agg(
        count("*").alias("complaints")
    )
    table = VersionedTable(feed.sparkSession, f"{output}/recent_counts")
    return start(
        counts_df,
        output,
        lambda batch_df, batch_id: table.replace(batch_df, batch=batch_id),
        table,
        every,
        "complete",
    )


def track_weekly_delay(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_delay``: the mean delay per week received and submission channel.

    Redelivered rows are deduplicated however late they arrive, and late rows update the week they belong to.
    Deduplication uses an aggregation because streaming ``dropDuplicates`` would send all duplicates to one task.
    """
    table = VersionedTable(feed.sparkSession, f"{output}/weekly_delay")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter(col("first_seen") == col("last_seen")).select(
            *_WEEKLY_GROUP_KEYS,
            lit(1).cast("long").alias("complaints"),
            col("days").cast("double").alias("mean_days"),
        )
        total_days = F.sum(F.round(col("complaints") * col("mean_days")))
        weekly_groups = (
            table.read_or_empty(new_df.schema)
            .unionByName(new_df)
            .groupBy(*_WEEKLY_GROUP_KEYS)
        )
        totals_df = weekly_groups.agg(
            F.sum("complaints").alias("complaints"),
            (total_days / F.sum("complaints")).alias("mean_days"),
        )
        table.replace(totals_df, batch=batch_id)

    delays_df = parse_date_columns(feed).withColumns(
        {
            "week_start": week_start(col("date_received")),
            "days": delay_days(),
            "batch_time": current_timestamp(),
        }
    )
    version_groups = delays_df.filter(isnotnull("days")).groupBy(
        "complaint_id", "exported_at", *_WEEKLY_GROUP_KEYS, "days"
    )
    deduplicated_df = version_groups.agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    return start(deduplicated_df, output, apply_batch, table, every, "update")


def track_current_counts(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_counts``: counts per company and product, using each complaint's latest version.

    The ``current_versions`` table stores the latest version of each complaint. When a batch contains a newer
    version, the count of its group is incremented and that of the superseded version's group is decremented.
    """
    spark = feed.sparkSession
    counts_table = VersionedTable(spark, f"{output}/current_counts")
    versions_table = VersionedTable(spark, f"{output}/current_versions")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            latest_per_key(batch_df, "complaint_id", "exported_at")
        )
        upsert = RangeUpsert(versions_table, incoming_df, "complaint_id", "exported_at")
        # Commit the counts first, because their deltas are computed from the versions stored before this batch.
        if not is_batch_committed(counts_table, batch_id):
            deltas_df = _compute_count_deltas(incoming_df, upsert.stored)
            groups = (
                counts_table.read_or_empty(deltas_df.schema)
                .unionByName(deltas_df)
                .groupBy("company", "product")
            )
            counts_table.replace(
                groups.agg(F.sum("complaints").alias("complaints")).filter(
                    "complaints > 0"
                ),
                batch=batch_id,
            )
        upsert.commit(batch=batch_id)

    return start(
        feed.select("complaint_id", "exported_at", "company", "product"),
        output,
        apply_batch,
        versions_table,
        every,
    )


def _compute_count_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return ``(company, product, complaints)`` deltas: +1 per new version and -1 per superseded version."""

    def build_delta(table_alias: str, delta: int) -> Column:
        return struct(
            f"{table_alias}.company",
            f"{table_alias}.product",
            lit(delta).cast("long").alias("complaints"),
        )

    has_existing_version = col("old.exported_at").isNotNull()
    deltas = array_compact(
        array(build_delta("new", 1), when(has_existing_version, build_delta("old", -1)))
    )
    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), "complaint_id", "left")
        .filter(
            ~has_existing_version | (col("new.exported_at") > col("old.exported_at"))
        )
        .select(inline(deltas))
    )

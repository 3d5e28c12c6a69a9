"""Streaming ingestion of delivered CSV files, deduplicated by file name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallygrove.cluster import collect_bounded, run_concurrently, materialize
from tallygrove.sources.deliveries import (
    accepted,
    extract_file_id,
    quarantined,
    read_deliveries,
)
from tallygrove.sources.versioned import VersionedTable
from tallygrove.streaming.runner import FILES_PER_BATCH, is_batch_committed, start

LOG_SCHEMA = "file_id bigint, file_name string, delivered_at timestamp_ntz"
LEDGER_SCHEMA = "file_name string, file_id bigint, accepted bigint, quarantined bigint"
MAX_FILES_PER_BATCH = 100_000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_deliveries(
    spark: SparkSession,
    inbox: str,
    delivery_log: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append records from new files to ``complaints`` or ``quarantine``, and write per-file counts to ``ledger``.

    Files land in ``inbox`` as ``<file_id>.csv``. The sender must first add each file's ID, original name and delivery
    time to the Parquet table ``delivery_log``. Only the first delivery of each file name is loaded.
    """
    ledger_table = VersionedTable(spark, f"{output}/ledger")
    sinks = [
        (VersionedTable(spark, f"{output}/complaints"), accepted),
        (VersionedTable(spark, f"{output}/quarantine"), quarantined),
    ]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_df = spark.read.schema(LOG_SCHEMA).parquet(delivery_log)
        incoming_df = batch_df.coalesce(spark.sparkContext.defaultParallelism)
        deliveries_df = materialize(
            _identify_new_deliveries(
                incoming_df, log_df, ledger_table.read_or_empty(LEDGER_SCHEMA)
            )
        )
        files = collect_bounded(
            deliveries_df, MAX_FILES_PER_BATCH, "files in one batch"
        )
        if unlogged_paths := [file.path for file in files if file.file_name is None]:
            raise ValueError(f"{unlogged_paths[0]} is not in the delivery log")
        records_df = read_deliveries(
            batch_df.sparkSession, [file.path for file in files if file.is_fresh]
        )
        pending_writes = [
            (table, select_records(records_df))
            for table, select_records in sinks
            if not is_batch_committed(table, batch_id)
        ]
        run_concurrently(
            spark,
            *[
                partial(table.append, df, batch=batch_id)
                for table, df in pending_writes
            ],
        )

        is_malformed = col("malformed").isNotNull()
        counts_df = records_df.groupBy("file_id").agg(
            count_if(~is_malformed).alias("accepted"),
            count_if(is_malformed).alias("quarantined"),
        )
        entries_df = (
            deliveries_df.filter("is_fresh")
            .join(counts_df, "file_id", "left")
            .fillna(0)
        )
        ledger_table.append(
            entries_df.select("file_name", "file_id", "accepted", "quarantined"),
            batch=batch_id,
        )

    listing_df = spark.readStream.load(
        inbox,
        "binaryFile",
        _LISTING_SCHEMA,
        maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
    )
    files_df = listing_df.select(
        extract_file_id(col("path")).alias("file_id"), "path", "length"
    )
    return start(files_df, output, apply_batch, ledger_table, every)


def _identify_new_deliveries(
    incoming_df: DataFrame, log_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Add ``file_name`` and an ``is_fresh`` flag marking the first delivery of each file name not yet loaded.

    A batch has at most ``MAX_FILES_PER_BATCH`` files, so its file names are broadcast to filter the log and ledger.
    """
    batch_log_df = materialize(
        log_df.join(broadcast(incoming_df), "file_id", "semi")
        .select("file_id", "file_name")
        .distinct()
    )
    file_names_df = broadcast(batch_log_df.select("file_name"))
    first_id = min_by("file_id", struct("delivered_at", "file_id")).alias("first_id")
    first_deliveries_df = (
        log_df.join(file_names_df, "file_name", "semi")
        .groupBy("file_name")
        .agg(first_id)
    )
    pending_df = first_deliveries_df.join(
        ledger_df.join(file_names_df, "file_name", "semi"), "file_name", "anti"
    )
    deliveries_df = incoming_df.join(batch_log_df, "file_id", "left").join(
        pending_df, "file_name", "left"
    )
    return deliveries_df.withColumn(
        "is_fresh", col("file_id").eqNullSafe(col("first_id"))
    )

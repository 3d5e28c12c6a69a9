"""Helpers to read a directory as a stream and apply each micro-batch to stored tables exactly once.

On restart, Spark replays the batch that was in progress. To keep writes idempotent, every table commit
records its batch ID, and a batch already committed to a table is skipped for that table.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.cluster import is_local_mode
from tallygrove.sources.tables import SCHEMAS
from tallygrove.sources.versioned import VersionedTable

FILES_PER_BATCH = 1_000

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    return table.commit().notes.get("batch", -1) >= batch_id


def start(
    stream_df: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, int], object],
    last_table: VersionedTable,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query with its checkpoint under ``output``. ``apply_batch`` must commit ``last_table`` last.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running. Otherwise it processes
    the available data and stops.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(last_table, batch_id):
            apply_batch(batch_df, batch_id)
        else:
            # Spark only commits a batch's state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with stream_defaults(stream_df.sparkSession):
        return writer.foreachBatch(apply_batch_once).start()


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set.

    A query copies the config at startup, but a file source keeps reading it from the session. Await queries over
    many small files inside this block, so that the limit on file listing parallelism also applies to the source.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # These jobs accept arbitrarily late data, so no watermark bounds their state. Store it on disk.
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise Spark launches one task per file in a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    if is_local_mode(spark):
        # Every state partition writes files in every batch, and Spark's default of 200 is meant for clusters.
        defaults["spark.sql.shuffle.partitions"] = parallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

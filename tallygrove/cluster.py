"""Cluster utilities used by all jobs: shared storage, checkpointing and size checks."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallygrove.sources.paths import SharedPath

BROADCAST_CONFIG_KEY = "spark.tallygrove.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

_FIELD_BYTES = 16
_MIN_TASK_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024**2


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder,
    which is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallygrove-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint iteration state with at most one partition per core and discard Spark's size estimate.

    A checkpoint retains that estimate, and each join multiplies the estimates of its inputs. With iterative
    self-joins, its digit count would grow exponentially until query planning runs out of memory. The state is only
    a few numbers per row and is read many times, so a partition count sized for the job's input would mostly add
    task overhead.
    """
    spark = rows.sparkSession
    checkpointed_jdf = materialize(
        rows.coalesce(spark.sparkContext.defaultParallelism)
    )._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        checkpointed_jdf.queryExecution().toRdd(), checkpointed_jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


@contextmanager
def kept_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of a ``with`` block. Spark recomputes lost partitions.

    Unlike ``materialize``, this preserves partitioning metadata, so grouping by the partition key avoids a shuffle.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table of settings or model state to the driver, raising if it exceeds ``max_rows``."""
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return collected_rows


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table fits within the broadcast threshold. This scans the table once."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table fits the threshold; otherwise Spark uses a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(base_bytes + octet_length(value), base_bytes)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return coalesce(
            aggregate(
                value,
                base_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            ),
            base_bytes,
        )
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    return base_bytes


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages whose input size does not reflect their compute cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few moderately sized files across the cores before expensive per-row work.

    Each Parquet row group is read by a single task, so such a scan would leave most cores idle. Larger inputs
    already have enough parallelism and are returned unchanged.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Keep the file list in the JVM: transferring it to Python would take minutes for a large table.
    files = [] if rows.isStreaming else rows._jdf.inputFiles()
    if len(files) >= num_cores:
        return rows
    total_bytes = sum(SharedPath.from_uri(spark, file).size() for file in files)
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if len(files) < num_partitions and total_bytes < num_cores * _ROW_GROUP_BYTES
        else rows
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits an action to a thread pool, and wait for all submitted actions on exit."""
    with ThreadPoolExecutor() as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]

"""Output tables bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

The files use Spark's native bucketed table format. Spark stores the bucket spec in a catalog; here it is stored in
the table's commit metadata instead, so any later session can use it without a shared metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.sources.paths import SharedPath
from tallygrove.sources.versioned import VersionedTable


def write_bucketed(
    path: str, df: DataFrame, key: str, buckets: int, shuffle: bool = True, **notes: Any
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Tables with equal ``buckets`` can be joined without a shuffle.

    Input already hash-partitioned by ``key`` into ``buckets`` partitions gives one file per bucket without ``shuffle``.
    """
    spark = df.sparkSession

    def write_buckets(output_dir: str) -> None:
        writer = (
            (df.repartition(buckets, key) if shuffle else df)
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=SharedPath(spark, output_dir).qualified()
            )

    VersionedTable(spark, path).replace_by(
        write_buckets, df.schema, bucket_key=key, buckets=buckets, **notes
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``, exposing its bucket spec to the query planner."""
    table = VersionedTable(spark, path)
    commit = table.commit()
    if "buckets" not in commit.notes:
        raise FileNotFoundError(f"no bucketed table has been written to {path}")
    (directory,), bucket_key = table.folders(commit.version), commit.notes["bucket_key"]
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({StructType.fromJson(commit.schema).toNullable().toDDL()}) USING parquet
                CLUSTERED BY (`{bucket_key}`) SORTED BY (`{bucket_key}`) INTO {commit.notes["buckets"]} BUCKETS LOCATION :folder""",
            {"folder": SharedPath(spark, directory).qualified()},
        )
        return spark.table(table_name)


def join_bucketed(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Sort-merge join two bucketed tables. The hint prevents broadcasting a table whose size is underestimated."""
    return left_df.join(right_df.hint("merge"), join_key, how)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"tallygrove_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

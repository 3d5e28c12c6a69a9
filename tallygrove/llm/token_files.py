"""Store a corpus as token ids in Parquet list columns, laid out so that readers fetch only what they need.

``<folder>/tokens`` has one file, or *shard*, per ``doc_id`` range. Small row groups and page indexes enable data
skipping for filters on ``doc_id`` or ``offset``, and metadata can be read without scanning ``ids``. Token ids are
dictionary encoded, and ascending columns are delta encoded. ``<folder>/shards`` records each shard's start offset in
the global token stream. It is written last, so its presence marks the folder as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tallygrove.cluster import broadcast_if_small
from tallygrove.llm.batches import chunk_batches, offsets_from_counts
from tallygrove.llm.corpus import text_hash
from tallygrove.llm.encoder import Encoder
from tallygrove.operators.ranking import running_totals
from tallygrove.sources.paths import SharedPath

_ENCODED_FIELDS = [
    StructField("offset", LongType()),
    StructField("n_tokens", LongType()),
    StructField("ids", ArrayType(IntegerType(), containsNull=False)),
]


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet size settings. A page is the smallest unit of a read, and a row group the smallest input of a task."""

    row_group_bytes: int = 16 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            # The v2 writer delta encodes integer columns that have no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.enable.dictionary#n_tokens": False,
            # Every page covers nearly the whole range of token ids, so min/max statistics would prune nothing.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
        }


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``, sorted by ``doc_id``.

    ``tokenizer_path`` points to a ``tokenizers`` definition on the driver. The ``metadata`` columns are
    stored as fields of a ``metadata`` struct column. Null or empty text produces only ``end_id``. Every row is
    written, including duplicates; null ``doc_id`` values sort last, and ties are broken by text hash.
    Invalid UTF-8 bytes are encoded as the replacement character. Text is never truncated, and
    empty input produces a folder with no rows.
    """
    spark = documents.sparkSession
    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    text = make_valid_utf8("text").alias("text")
    # Including the source partition in the sort key lets a long run of duplicate rows span several shards.
    keyed = documents.select(
        "doc_id",
        *metadata_cols,
        text,
        text_hash(),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed.orderBy(asc_nulls_last("doc_id"), "text_hash", "origin").drop(
        "text_hash", "origin"
    )
    schema = StructType([*sorted_docs.drop("text").schema, *_ENCODED_FIELDS])
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        tokens_written = 0
        for batch in chunk_batches(batches):
            ids = broadcast_state.value["encoder"].encode(batch["text"], end_id)
            counts = np.diff(ids.offsets).astype(np.int64)
            encoded = [
                pa.array(tokens_written + offsets_from_counts(counts)),
                pa.array(counts),
                ids,
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *encoded], names=schema.names
            )
            tokens_written += counts.sum()

    tokens = sorted_docs.mapInArrow(encode, schema).withColumn(
        "shard", spark_partition_id()
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")
    index_shards(spark, folder)


def is_missing_only_shards(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_tokens`` was interrupted after writing all tokens but before writing the shard index."""
    root = SharedPath(spark, folder)
    return (root / "tokens" / "_SUCCESS").exists() and not (root / "shards").exists()


def index_shards(spark: SparkSession, folder: str) -> None:
    """Write the index of shard start offsets, completing a folder whose tokens are already written."""
    shard_sizes = (
        spark.read.parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shards = running_totals(shard_sizes, [], ["shard"], ["tokens"])
    shards.select(
        "shard", col("tokens_before").alias("shard_start"), "tokens"
    ).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as ``doc_id``, any ``metadata``, ``n_tokens``, ``ids`` and the global ``start`` offset."""
    return _with_start(
        spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, first: int, end: int
) -> DataFrame:
    """Read the documents whose ``start`` is in ``[first, end)``, scanning only the pages that contain them."""
    shards = spark.read.parquet(f"{folder}/shards")
    start = col("shard_start")
    shard = col("shard")
    offset = col("offset")
    overlapping_shards = shards.filter((start < end) & (start + col("tokens") > first))
    min_shard, max_shard, first_offset, end_offset = overlapping_shards.agg(
        F.min(shard), F.max(shard), first - F.min(start), end - F.max(start)
    ).first()
    lower_filter = (shard > min_shard) | (offset >= first_offset)
    upper_filter = (shard < max_shard) | (offset < end_offset)
    in_range = shard.between(min_shard, max_shard) & lower_filter & upper_filter
    return _with_start(
        spark.read.parquet(f"{folder}/tokens").filter(in_range), overlapping_shards
    )


def _with_start(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = tokens.join(
        broadcast_if_small(shards.select("shard", "shard_start")), "shard"
    )
    return joined.withColumn("start", col("shard_start") + col("offset")).drop(
        "shard", "shard_start", "offset"
    )

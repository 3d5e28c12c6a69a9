"""Corpus table schemas and document transformations shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    xxhash64,
)

from tallygrove.cluster import broadcast_if_small, get_shuffle_partitions
from tallygrove.functions.literals import array_literal
from tallygrove.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "package_files": "doc_id bigint, text string",
    "license_catalog": "license string, wording string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_hash() -> Column:
    """Hash the text. With ``doc_id``, this forms a composite key that tolerates null or duplicate ids."""
    return xxhash64("text").alias("text_hash")


def semi_join_documents(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``(doc_id, text_hash)`` key is in the materialized ``keys_df``."""
    return _join_on_document_key(documents_df, keys_df, "semi")


def anti_join_documents(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``(doc_id, text_hash)`` key is not in the materialized ``keys_df``."""
    return _join_on_document_key(documents_df, keys_df, "anti")


def _join_on_document_key(
    documents_df: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    join_keys_df = broadcast_if_small(keys_df.select("doc_id", "text_hash")).alias(
        "listed"
    )
    id_matches = col("document.doc_id").eqNullSafe(col("listed.doc_id"))
    hash_matches = xxhash64("document.text") == col("listed.text_hash")
    return documents_df.alias("document").join(
        join_keys_df, id_matches & hash_matches, how
    )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` rows for model training, taking those with the lowest seeded key hashes.

    A pre-filter on the hash keeps about twice that many rows, so the final sort does not grow with the table.
    """
    sample_hash = xxhash64(lit(seed), *keys)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, *keys)
        .limit(limit)
    )


def distributed_bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a ``bounded_sample`` of the distinct rows, for rows too large to gather in one partition.

    Only the lowest hashes go to a single task, which finds the cutoff. The result is spread over all shuffle partitions.
    """
    sample_hash = xxhash64(lit(seed), *df.columns)
    lowest_hashes_df = (
        df.select(sample_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    sampled_df = df.filter(
        sample_hash <= lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    )
    return sampled_df.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns
    ).distinct()


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a short list of config records, using literals so that executors need no Python."""
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(list(records), f"struct<{schema_ddl}>"))
    )

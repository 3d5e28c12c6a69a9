"""Candidate generation for shingle similarity joins, using an exact prefix filter with the rarest shingles first.

Under a global shingle ordering, the overlap of two documents is bounded by the *suffix* of each that starts at their
first shared shingle, so for similar documents that shingle must be in both prefixes (Chaudhuri, Ganti and Kaushik,
2006). Rarest-first ordering fills each prefix with distinctive text, so templates and quotes generate no candidates.

Shingles that occur in exactly the same documents form a *shingle group* (the ``circle`` column) and are adjacent in
the ordering. Two near-duplicates therefore match on one group rather than on each of hundreds of shared shingles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallygrove.cluster import broadcast_if_small, materialize, get_shuffle_partitions
from tallygrove.llm.batches import (
    pack_runs,
    combine_hashes,
    chunk_batches,
    find_run_starts,
    group_sorted_batches,
    unpack_values,
)
from tallygrove.llm.minhash import SimilaritySettings, build_shingle_sets

# Approximate number of shingles processed per task.
SHINGLES_PER_BUCKET = 2_000_000
# To avoid bucket skew, up to this many of the most frequent shingles are partitioned by document ID instead.
MAX_FREQUENT_SHINGLES = 1_000_000
# Minimum document frequency within one chunk for a shingle to be a frequent-shingle candidate.
_CHUNK_FREQUENCY_THRESHOLD = 8

_PACKED_SHINGLE_SCHEMA = "bucket int, keys binary, holders binary"
_SHINGLE_GROUP_SCHEMA = "doc_id long, rarity long, circle long, shingles long"
# Keys from this value up are assigned to frequent shingles, rarest first. Lower keys derive from the shingle hash.
_FIRST_FREQUENT_KEY = 2**32 - MAX_FREQUENT_SHINGLES


def assign_prefix_groups(
    texts_df: DataFrame,
    sizes_df: DataFrame,
    similarity: SimilaritySettings,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Expand ``sizes_df`` to one row per shingle group (``circle``) in each document's prefix, and materialize it.

    ``texts_df`` has ``(doc_id, text)``, and the materialized ``sizes_df`` has ``doc_id`` and ``n_shingles`` for the
    same documents. ``reach`` is the size of the largest set that can match, given the suffix starting at the group.
    Shingles are identified by a truncated hash; collisions can only add rows.
    """
    spark = texts_df.sparkSession
    min_percent = similarity.min_percent
    total_shingles = sizes_df.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(get_shuffle_partitions(spark), -(-total_shingles // bucket_shingles))
    frequent_broadcast = spark.sparkContext.broadcast(
        _find_frequent_shingles(texts_df, similarity.shingle_words)
    )
    partition_fn = partial(
        _partition_shingles,
        shingle_words=similarity.shingle_words,
        buckets=buckets,
        common=frequent_broadcast,
    )
    partitioned_df = texts_df.mapInArrow(
        partition_fn, _PACKED_SHINGLE_SCHEMA
    ).repartitionById(buckets, col("bucket"))
    shared_df = partitioned_df.mapInArrow(
        _find_shingle_groups, _SHINGLE_GROUP_SCHEMA
    ).repartition("doc_id")
    groups_df = shared_df.groupBy("doc_id", "rarity", "circle").agg(
        F.sum("shingles").alias("shingles")
    )

    suffix_window = Window.partitionBy("doc_id").orderBy(desc("rarity"), desc("circle"))
    suffix_sizes_df = groups_df.select(
        "doc_id", "circle", F.sum("shingles").over(suffix_window).alias("remains")
    )
    prefix_df = suffix_sizes_df.join(broadcast_if_small(sizes_df), "doc_id").filter(
        f"100 * remains >= {min_percent} * n_shingles"
    )
    max_match_size = expr(
        f"{100 + min_percent} * least(remains, n_shingles) div {min_percent} - n_shingles"
    )
    result_df = materialize(
        prefix_df.withColumn("reach", max_match_size).drop("remains")
    )
    frequent_broadcast.destroy()
    return result_df


def _find_frequent_shingles(
    texts_df: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent shingles and their keys. The selection only affects performance."""

    def count_frequent_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            shingles = np.sort(
                np.concatenate(build_shingle_sets(batch["text"], shingle_words))
            )
            run_starts = find_run_starts(shingles)
            doc_counts = np.diff(run_starts, append=len(shingles))
            is_frequent = doc_counts >= _CHUNK_FREQUENCY_THRESHOLD
            yield pa.record_batch(
                {
                    "shingle": shingles[run_starts[is_frequent]].view(np.int64),
                    "holders": doc_counts[is_frequent],
                }
            )

    by_shingle = (
        texts_df.select("text")
        .mapInArrow(count_frequent_shingles, "shingle long, holders long")
        .groupBy("shingle")
    )
    ranked_df = by_shingle.agg(F.sum("holders").alias("holders")).orderBy(
        desc("holders"), "shingle"
    )
    rarest_first = (
        ranked_df.limit(MAX_FREQUENT_SHINGLES)
        .toArrow()["shingle"]
        .to_numpy()[::-1]
        .astype(np.uint64)
    )
    order = np.argsort(rarest_first)
    return rarest_first[order], (_FIRST_FREQUENT_KEY + order).astype(np.uint32)


def _partition_shingles(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    buckets: int,
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Pack shingle keys and document IDs into buckets by shingle hash, or by document ID for frequent shingles."""
    frequent_hashes, frequent_keys = common.value
    for batch in chunk_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        hashes = np.concatenate(shingle_sets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))
        keys = hashes.astype(np.uint32) % np.uint32(_FIRST_FREQUENT_KEY)
        if len(frequent_hashes):
            positions = np.searchsorted(frequent_hashes, hashes) % len(frequent_hashes)
            frequent_idx = np.flatnonzero(frequent_hashes[positions] == hashes)
            keys[frequent_idx], hashes[frequent_idx] = frequent_keys[
                positions[frequent_idx]
            ], _hash_ids(doc_ids[frequent_idx])
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        run_starts = find_run_starts(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[run_starts]].astype(np.int32),
                "keys": pack_runs(keys[order], run_starts),
                "holders": pack_runs(doc_ids[order], run_starts),
            }
        )


def _find_shingle_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shingles per document and shingle group in each bucket, skipping shingles unique to one document."""
    for _, bucket_batches in group_sorted_batches(batches, "bucket"):
        chunks = [
            (
                unpack_values(batch["keys"], np.uint32),
                unpack_values(batch["holders"], np.int64),
            )
            for batch in bucket_batches
        ]
        keys, doc_ids = map(np.concatenate, zip(*chunks))
        chunks.clear()
        order = np.argsort(keys)
        keys = keys[order]
        equals_next = keys[1:] == keys[:-1]
        is_shared = (
            np.append(equals_next, False)
            | np.append(False, equals_next)
            | (keys >= _FIRST_FREQUENT_KEY)
        )
        keys = keys[is_shared].astype(np.int64)
        doc_ids = doc_ids[order[is_shared]]

        run_starts = find_run_starts(keys)
        doc_counts = np.diff(run_starts, append=len(keys))
        is_frequent = keys[run_starts] >= _FIRST_FREQUENT_KEY
        doc_set_hashes = np.add.reduceat(_hash_ids(doc_ids), run_starts).view(np.int64)
        sort_keys = np.repeat(
            np.where(is_frequent, keys[run_starts], doc_counts), doc_counts
        )
        group_ids = np.repeat(
            np.where(is_frequent, keys[run_starts], doc_set_hashes), doc_counts
        )
        postings = pa.table(
            {"doc_id": doc_ids, "rarity": sort_keys, "circle": group_ids}
        )
        group_counts = postings.group_by(
            postings.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield from group_counts.rename_columns({"count_all": "shingles"}).to_batches()


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash IDs so that the sum of the hashes can be used as a fingerprint of an ID set."""
    hashes = combine_hashes(ids.astype(np.uint64), np.uint64(1))
    return combine_hashes(hashes, hashes >> np.uint64(31))

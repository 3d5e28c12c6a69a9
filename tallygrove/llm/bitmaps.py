"""Bitmap signatures of shingle sets and executor-side candidate filtering (Sandes, Teodoro and Melo, 2020).

Each shingle flips one hashed bit. Shared shingles cancel in the XOR of two bitmaps, so its popcount is at most
the size of the symmetric difference. This gives an upper bound on the overlap, with no false negatives.
A bitmap has two to four bits per shingle, and is folded in half for comparison with the next smaller size band.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallygrove.llm.batches import (
    chunk_batches,
    iter_chunk_slices,
    group_sorted_batches,
)
from tallygrove.llm.minhash import SimilaritySettings, build_shingle_sets

SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, bitmap binary"
)
PAIR_SCHEMA = "doc_id long, text_hash long, other_id long, other_hash long"

_MIN_BITS = 256
_PAIRS_PER_BATCH = 10_000


def bitmap_of(shingles: np.ndarray) -> bytes:
    num_bits = max(_MIN_BITS, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles >> np.uint64(32)).astype(np.int64) & (num_bits - 1),
        minlength=num_bits,
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest, and return them as rows of 64-bit words."""
    num_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(bitmap, np.uint64).reshape(-1, num_words)
            )
            for bitmap in bitmaps
        ]
    )


def compute_overlap_upper_bounds(
    bitmap: np.ndarray, size: int, other_bitmaps: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of one shingle set with each of the other sets."""
    return (
        size
        + other_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def sign_texts(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute a ``SIGNATURE_SCHEMA`` row for each ``(doc_id, text_hash, text)`` row."""
    for batch in chunk_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_hash": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "bitmap": list(map(bitmap_of, shingle_sets)),
            }
        )


def propose_pairs(
    batches: Iterable[pa.RecordBatch], percent: int, per_member: int
) -> Iterator[pa.RecordBatch]:
    """Pair each probe row in each ``tile`` with up to ``per_member`` candidate matches that have a different label."""
    pairs = [np.empty((0, 4), np.int64)]
    for _, tile_batches in group_sorted_batches(batches, "tile"):
        pairs += _iter_tile_candidate_pairs(
            pa.concat_batches(list(tile_batches)), percent, per_member
        )
        if len(pairs) * per_member >= _PAIRS_PER_BATCH:
            yield _build_pair_batch(pairs)
            del pairs[1:]
    yield _build_pair_batch(pairs)


def _build_pair_batch(pairs: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        dict(
            zip(
                ("doc_id", "text_hash", "other_id", "other_hash"),
                np.concatenate(pairs).T,
            )
        )
    )


def _iter_tile_candidate_pairs(
    tile: pa.RecordBatch, percent: int, per_member: int
) -> Iterator[np.ndarray]:
    """Compare probe rows (``seeks``) with target rows (``sought``). In a self-join, each row probes only earlier rows."""
    labels, sizes, max_match_sizes, is_probe, is_target = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("label", "n_shingles", "reach", "seeks", "sought")
    )
    keys = np.column_stack([tile["doc_id"], tile["text_hash"]])
    bitmaps = fold_bitmaps(tile["bitmap"].to_pylist())
    for probe in np.flatnonzero(is_probe):
        is_eligible = (
            is_target
            & (labels != labels[probe])
            & (sizes <= max_match_sizes[probe])
            & (max_match_sizes >= sizes[probe])
        )
        targets = np.flatnonzero(
            is_eligible[:probe] if is_target[probe] else is_eligible
        )
        max_overlaps = compute_overlap_upper_bounds(
            bitmaps[probe], sizes[probe], bitmaps[targets], sizes[targets]
        )
        candidates = targets[
            100 * max_overlaps
            >= percent * (sizes[probe] + sizes[targets] - max_overlaps)
        ]
        if len(candidates):
            # Rotate the candidates per probe row so that the pairs are not skewed towards one target.
            selected = np.roll(candidates, probe + 1)[:per_member]
            yield np.hstack([keys[[probe] * len(selected)], keys[selected]])


def are_similar(
    left_texts: pa.Array, right_texts: pa.Array, similarity: SimilaritySettings
) -> pa.Array:
    """Check whether each pair of texts meets the Jaccard threshold, by merging their sorted shingle arrays."""
    longer_texts = pc.if_else(
        pc.greater(pc.binary_length(left_texts), pc.binary_length(right_texts)),
        left_texts,
        right_texts,
    )
    is_similar = []
    for row_slice in iter_chunk_slices(longer_texts):
        for pair in zip(
            *(
                build_shingle_sets(texts[row_slice], similarity.shingle_words)
                for texts in (left_texts, right_texts)
            )
        ):
            merged = np.sort(np.concatenate(pair), kind="stable")
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            is_similar.append(
                100 * overlap >= similarity.min_percent * (len(merged) - overlap)
            )
    return pa.array(is_similar, pa.bool_())

"""Executor-side kernels for near-duplicate detection: shingle sets, MinHash LSH bands, odd sketches and edges.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash value. Values shared
by two texts cancel in the XOR of their bitmaps, so its population count measures the few that differ.
At high similarities this is nearly as precise as the full signature, at an eighth of the size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallygrove.llm.batches import (
    combine_hashes,
    hash_words,
    chunk_batches,
    positions_within_runs,
    split_words,
    offsets_from_counts,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the similarity threshold shares no LSH bucket.
MAX_LSH_MISS_RATE = 1e-5
# Skip the exact comparison if a pair's sketch distance is this many standard deviations above the mean at the threshold.
SKETCH_DEVIATIONS = 5

SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_hash binary, sketch binary, buckets array<long>"
EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    seed: int = 1

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 10 to 100 percent"
            )

    @property
    def band_samples(self) -> int:
        """The largest band size that satisfies ``MAX_LSH_MISS_RATE``, which minimizes false-positive candidates."""
        threshold = self.min_percent / 100
        return max(
            size
            for size in range(1, 17)
            if (1 - threshold**size) ** (NUM_PERMUTATIONS // size) <= MAX_LSH_MISS_RATE
        )

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a pair is rejected without an exact comparison."""
        threshold = self.min_percent / 100
        expected_flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        variance = SKETCH_BITS / 4 * (
            1 - parity_bias**2
        ) + parity_bias**2 * expected_flips * (2 * threshold - 1)
        return float(
            estimate_similarity(
                SKETCH_BITS / 2 * (1 - parity_bias)
                + SKETCH_DEVIATIONS * math.sqrt(variance)
            )
        )


def estimate_similarity(hamming_distance: np.ndarray | float) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A non-empty text shorter than a shingle yields one."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = offsets_from_counts(word_counts + shingle_words)
    padded = np.zeros((word_counts + shingle_words).sum(), np.uint64)
    padded[np.repeat(offsets, word_counts) + positions_within_runs(word_counts)] = (
        hash_words(words)
    )
    hashes = padded
    for position in range(1, shingle_words):
        hashes = combine_hashes(hashes[:-1], padded[position:])
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _deduplicate_sorted(hashes[offset : offset + count])
        for offset, count in zip(offsets, shingle_counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], seed: int
) -> np.ndarray:
    """Return each set's minimum under each of ``NUM_PERMUTATIONS`` permutations, hashed with the permutation number."""
    non_empty_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    offsets = offsets_from_counts(
        np.array([len(shingles) for shingles in non_empty_sets])
    )
    elements = (np.concatenate(non_empty_sets) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=NUM_PERMUTATIONS, dtype=np.uint32
    ) | np.uint32(1)
    permuted = np.empty_like(elements)
    min_hashes = [
        np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), offsets)
        for multiplier in multipliers
    ]
    return combine_hashes(
        np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64),
        np.stack(min_hashes, axis=1),
    )


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    bit_indices = (signatures >> np.uint64(32)).astype(np.int64) * SKETCH_BITS >> 32
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return np.packbits(flip_counts.reshape(-1, SKETCH_BITS) & 1, axis=1)


def compute_lsh_buckets(signatures: np.ndarray, band_size: int) -> np.ndarray:
    bands = signatures[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % band_size].reshape(
        len(signatures), -1, band_size
    )
    buckets = bands[:, :, 0]
    for position in range(1, band_size):
        buckets = combine_hashes(buckets, bands[:, :, position])
    return buckets.astype(np.int64)


def sketch_texts(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Map ``(doc_id, text_hash, text)`` batches to batches with ``SKETCH_SCHEMA``."""
    for batch in chunk_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_minhash_signatures(shingle_sets, similarity.seed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": [
                    sketch.tobytes() for sketch in compute_odd_sketches(signatures)
                ],
                "buckets": list(
                    compute_lsh_buckets(signatures, similarity.band_samples)
                ),
            }
        )


def link_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Map ``(tile, label, sketch, text)`` batches, sorted by tile, to verified edges between labels."""

    def iter_rows() -> Iterator[tuple]:
        for batch in chunk_batches(batches):
            columns = [batch[name].to_pylist() for name in ("tile", "label", "sketch")]
            yield from zip(
                *columns, build_shingle_sets(batch["text"], similarity.shingle_words)
            )

    edges = []
    for _, rows in groupby(iter_rows(), itemgetter(0)):
        _, labels, sketches, shingle_sets = zip(*rows)
        bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(shingle_sets), -1
        )
        edges += _find_spanning_edges(
            np.array(labels), bitmaps, shingle_sets, similarity
        )
        if len(edges) >= 10_000:
            yield _build_edge_batch(edges)
            edges = []
    yield _build_edge_batch(edges)


def _build_edge_batch(edges: Sequence[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _find_spanning_edges(
    labels: np.ndarray,
    sketches: np.ndarray,
    shingle_sets: Sequence[np.ndarray],
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest that connects all labels with similar texts."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_estimate = similarity.lowest_estimate
    percent = similarity.min_percent
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        min_sizes = np.minimum(sizes[candidates], sizes[i])
        max_sizes = np.maximum(sizes[candidates], sizes[i])
        candidates = candidates[100 * min_sizes >= percent * max_sizes]
        estimates = estimate_similarity(
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
        )
        for j in candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]:
            if labels[j] != labels[i] and _meets_jaccard_threshold(
                shingle_sets[i], shingle_sets[j], percent
            ):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels[labels == max_label] = min_label
                yield max_label, min_label


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    combined = np.concatenate([left, right])
    combined.sort()
    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
    return 100 * intersection_size >= percent * (len(combined) - intersection_size)

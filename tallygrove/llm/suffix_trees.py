"""Exact counts of frequent phrases, using a depth-limited, word-level suffix tree.

The tree for a whole corpus does not fit in memory, so it is partitioned vertically as in ERA (Mansour et al., 2011):

1. Suffix *weights* (estimated memory use) are summed by first word. A prefix that exceeds the memory budget is
   extended by one word and measured again, until every prefix fits.
2. Prefixes are bin-packed into *groups* that fill the budget.
3. Identical suffixes are merged map-side into one leaf with a count, then shuffled to their prefix's group.
4. Each group builds the subtrees below its prefixes independently. A phrase's count is the sum of the leaves
   below its node. The few nodes above the subtrees get partial counts from several groups, which Spark sums.

Prefix weights are accumulated in a bounded number of hash *slots*, so the plan does not grow with the vocabulary.
Hashes are used only for partitioning: the trees are built on the words themselves.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallygrove.cluster import materialize, get_shuffle_partitions
from tallygrove.llm.batches import (
    pack_runs,
    get_string_buffers,
    combine_hashes,
    hash_words,
    chunk_batches,
    find_run_starts,
    group_sorted_batches,
    unpack_values,
)

# Task memory budget for the subtrees of one group.
GROUP_BYTES = 160 * 1024**2
# The plan uses four bytes per slot per prefix length.
MAX_SLOTS = 2**22

_SLOTS_PER_GROUP = 64
# Every task has a weight for most slots, so weights are shuffled as packed arrays rather than one row per slot.
_SLOTS_PER_PACK = 512
# Fixed overhead per suffix, excluding the copies of its words that a task holds at once.
_SUFFIX_BYTES = 150
_WORD_COPIES = 3
_WEIGHT_PER_TEXT_BYTE = 32
# Sentinel group id in the plan: the prefixes in this slot must be extended.
_EXTEND_PREFIX = -1

# Phrases never cross a delimiter, and whitespace separates words. All other bytes belong to words.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WHITESPACE = b" \t"
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_IS_WORD = ~np.isin(np.arange(256), list(_PHRASE_DELIMITERS + _WHITESPACE))

_WEIGHT_SCHEMA = "first_slot long, weights binary"
_PACK_SCHEMA = (
    "group long, root string, words binary, counts binary, prefix_words binary"
)
_COUNT_SCHEMA = "root string, phrase binary, n_words int, count long"


class Suffixes(NamedTuple):
    """Dictionary-encoded suffixes: ``root`` indexes ``roots``, and ``words`` (a row per depth) indexes ``vocabulary``.

    Suffixes that end early are padded with the empty word.
    """

    roots: pa.Array
    vocabulary: pa.Array
    root: np.ndarray
    words: np.ndarray

    def phrases(
        self, rows: np.ndarray, length: int, run_starts: np.ndarray | None = None
    ) -> pa.Array:
        """Join the first ``length`` words of the given suffixes with spaces.

        Returns one value per suffix, or one per run of suffixes if ``run_starts`` is given.
        """
        starts = np.arange(len(rows)) if run_starts is None else run_starts
        words = self.vocabulary.take(self.words[:length, rows].T.ravel())
        word_lists = pa.LargeListArray.from_arrays(
            np.append(starts, len(rows)) * length, words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", words.type)).cast(pa.binary())


class PartitionPlan(NamedTuple):
    """A slot-to-group mapping for each prefix length.

    Full-depth prefixes cannot be extended. If their slot exceeds the budget, they are hashed across ``spare`` groups.
    """

    levels: tuple[np.ndarray, ...] = ()
    groups: int = 0
    spare: int = 0

    def place(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's group, plus the length and hash of the prefix that assigns it or is measured next."""
        word_hashes = hash_words(suffixes.vocabulary)
        depth = len(suffixes.words)
        hashes = hash_words(suffixes.roots)[suffixes.root]
        groups = np.full(len(hashes), _EXTEND_PREFIX)
        lengths = np.zeros(len(hashes), np.uint8)
        rows = np.arange(len(hashes))
        for level in range(min(len(self.levels) + 1, depth)):
            hashes[rows], lengths[rows] = (
                combine_hashes(hashes[rows], word_hashes[suffixes.words[level, rows]]),
                level + 1,
            )
            if level < len(self.levels):
                groups[rows] = self.levels[level][
                    _hashes_to_slots(hashes[rows], len(self.levels[level]))
                ]
                rows = rows[groups[rows] == _EXTEND_PREFIX]
        if self.spare:
            groups[rows] = self.groups + _hashes_to_slots(
                combine_hashes(hashes[rows], hashes[rows]), self.spare
            )
        return groups, lengths, hashes


def count_phrases(
    texts: DataFrame, depth: int, min_count: int, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Count the phrases of up to ``depth`` words that occur at least ``min_count`` times.

    ``texts`` needs a ``text`` column and a non-null ``root`` grouping key, such as a language. Returns materialized
    ``(root, phrase, n_words, count)`` rows. Each root with at least one word also gets the empty phrase, which holds
    its total word count. ``group_bytes`` never affects the result.
    """
    spark = texts.sparkSession
    plan = plan_groups(texts, depth, group_bytes)
    broadcast_plan = spark.sparkContext.broadcast(tuple(plan))
    packed_leaves = texts.mapInArrow(
        partial(_pack_leaves, depth=depth, plan=broadcast_plan), _PACK_SCHEMA
    )
    partitioned = packed_leaves.repartitionById(
        max(plan.groups + plan.spare, 1), col("group").cast("int")
    )
    partial_counts = partitioned.mapInArrow(
        partial(
            _count_subtrees, depth=depth, min_count=min_count, group_bytes=group_bytes
        ),
        _COUNT_SCHEMA,
    )
    by_phrase = partial_counts.groupBy(
        "root", col("phrase").cast("string").alias("phrase"), "n_words"
    )
    counts = materialize(
        by_phrase.agg(F.sum("count").alias("count")).filter(
            f"count >= {min_count} OR n_words = 0"
        )
    )
    broadcast_plan.destroy()
    return counts


def plan_groups(
    texts: DataFrame, depth: int, group_bytes: int = GROUP_BYTES
) -> PartitionPlan:
    """Bin-pack prefixes into groups of at most ``group_bytes``, scanning the texts once per prefix length needed.

    A small corpus gets a smaller budget, so that every core has a group.
    """
    spark = texts.sparkSession
    total_weight = _WEIGHT_PER_TEXT_BYTE * (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    budget = min(
        group_bytes, total_weight // get_shuffle_partitions(spark) + _SUFFIX_BYTES
    )
    slots = min(MAX_SLOTS, _SLOTS_PER_GROUP * (total_weight // budget + 1))
    plan, unassigned_weight = PartitionPlan(), 1
    while unassigned_weight and len(plan.levels) < depth:
        broadcast_plan = spark.sparkContext.broadcast(tuple(plan))
        compute_weights = partial(
            _compute_slot_weights, depth=depth, slots=slots, plan=broadcast_plan
        )
        partial_weights = (
            texts.mapInArrow(compute_weights, _WEIGHT_SCHEMA)
            .repartition("first_slot")
            .sortWithinPartitions("first_slot")
        )
        weights = np.zeros(slots, np.int64)
        for first_slot, packed in partial_weights.mapInArrow(
            _sum_weights, _WEIGHT_SCHEMA
        ).collect():
            weights[first_slot : first_slot + _SLOTS_PER_PACK] = np.frombuffer(
                packed, np.int64
            )
        broadcast_plan.destroy()
        level = _pack_slots(weights, budget, plan.groups)
        plan = PartitionPlan(
            (*plan.levels, level), max(plan.groups, int(level.max()) + 1)
        )
        unassigned_weight = int(weights[weights > budget].sum())
    return plan._replace(spare=-(-unassigned_weight // budget))


def _pack_slots(weights: np.ndarray, budget: int, first_group: int) -> np.ndarray:
    """Assign slots to groups by next-fit bin packing. Slots that exceed the budget are marked for prefix extension."""
    groups = np.full(len(weights), _EXTEND_PREFIX, np.int32)
    group = first_group
    used_bytes = 0
    for slot in np.argsort(weights)[: np.count_nonzero(weights <= budget)].tolist():
        used_bytes += int(weights[slot])
        if used_bytes > budget:
            group, used_bytes = group + 1, int(weights[slot])
        groups[slot] = group
    return groups


def _hashes_to_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(
        np.int64
    )


def extract_suffixes(batch: pa.RecordBatch, depth: int) -> Suffixes:
    """Extract the lowercased suffix starting at each word, ending at a phrase delimiter or after ``depth`` words."""
    data, offsets = get_string_buffers(pc.ascii_lower(batch["text"]))
    # Insert a delimiter before each text and after the last so that words and phrases cannot span texts.
    data = np.insert(data, offsets, _PHRASE_DELIMITERS[0])
    is_word = _IS_WORD[data]
    starts, ends = (np.flatnonzero(is_word[1:] != is_word[:-1]) + 1).reshape(-1, 2).T
    word_offsets = np.cumulative_sum(np.append(ends - starts, 0), include_initial=True)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[is_word])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts) + 1, buffers
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    segment_ids = np.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[data]), starts)
    words = np.full((depth, len(starts)), word_ids[-1])
    for shift in range(min(depth, len(starts))):
        end = len(starts) - shift
        np.copyto(
            words[shift, :end],
            word_ids[shift:-1],
            where=segment_ids[shift:] == segment_ids[:end],
        )
    roots = batch["root"].dictionary_encode()
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return Suffixes(
        roots.dictionary,
        encoded.dictionary,
        np.repeat(roots.indices.to_numpy(), word_counts),
        words,
    )


def suffix_weights(suffixes: Suffixes) -> np.ndarray:
    """Estimate the memory, in bytes, that each suffix uses while its subtree is built."""
    word_bytes = pc.binary_length(suffixes.vocabulary).to_numpy()
    return _SUFFIX_BYTES + _WORD_COPIES * word_bytes[suffixes.words].sum(axis=0)


def _compute_slot_weights(
    batches: Iterable[pa.RecordBatch], depth: int, slots: int, plan: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of unassigned suffixes per slot at the next prefix length."""
    weights = np.zeros(slots, np.int64)
    for batch in chunk_batches(batches):
        suffixes = extract_suffixes(batch, depth)
        groups, _, hashes = PartitionPlan(*plan.value).place(suffixes)
        np.add.at(
            weights,
            _hashes_to_slots(hashes, slots),
            suffix_weights(suffixes) * (groups == _EXTEND_PREFIX),
        )
    first_slots = np.arange(0, slots, _SLOTS_PER_PACK)
    packed = pa.record_batch(
        {"first_slot": first_slots, "weights": pack_runs(weights, first_slots)}
    )
    yield packed.filter(np.add.reduceat(weights, first_slots) > 0)


def _sum_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_slot, slot_batches in group_sorted_batches(batches, "first_slot"):
        weights = sum(
            unpack_values(batch["weights"], np.int64)
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in slot_batches
        )
        yield pa.record_batch(
            {"first_slot": [first_slot], "weights": [weights.tobytes()]}
        )


def _group_by_child(
    nodes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by node and next word. Return the sort order, each child's start, and each suffix's child id."""
    edges = nodes.astype(np.int64) << 32 | words
    order = np.argsort(edges)
    run_starts = find_run_starts(edges[order])
    return (
        order,
        run_starts,
        np.repeat(np.arange(len(run_starts)), np.diff(run_starts, append=len(order))),
    )


def _merge_leaves(
    suffixes: Suffixes, groups: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Merge identical suffixes into leaves with summed counts, packed into one row per group and root."""
    rows, run_starts, nodes = _group_by_child(groups, suffixes.root)
    for words in suffixes.words:
        order, run_starts, nodes = _group_by_child(nodes, words[rows])
        rows = rows[order]
    leaves = rows[run_starts]
    pack_starts = find_run_starts(groups[leaves] << 32 | suffixes.root[leaves])
    return pa.record_batch(
        {
            "group": groups[leaves[pack_starts]],
            "root": suffixes.roots.take(suffixes.root[leaves[pack_starts]]),
            "words": suffixes.phrases(leaves, len(suffixes.words), pack_starts),
            "counts": pack_runs(np.add.reduceat(counts[rows], run_starts), pack_starts),
            "prefix_words": pack_runs(lengths[leaves], pack_starts),
        }
    )


def _pack_leaves(
    batches: Iterable[pa.RecordBatch], depth: int, plan: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        suffixes = extract_suffixes(batch, depth)
        groups, lengths, _ = PartitionPlan(*plan.value).place(suffixes)
        yield _merge_leaves(suffixes, groups, np.ones(len(groups), np.int64), lengths)


def _unpack_leaves(
    packed: pa.RecordBatch, depth: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Unpack leaves into suffixes, their counts, and the prefix lengths used to partition them."""
    roots = packed["root"].dictionary_encode()
    words = pc.split_pattern(packed["words"], " ").flatten().dictionary_encode()
    root_ids = np.repeat(
        roots.indices.to_numpy(), pc.binary_length(packed["prefix_words"])
    )
    suffixes = Suffixes(
        roots.dictionary,
        words.dictionary,
        root_ids,
        words.indices.to_numpy().reshape(-1, depth).T,
    )
    return (
        suffixes,
        unpack_values(packed["counts"], np.int64),
        unpack_values(packed["prefix_words"], np.uint8),
    )


def _count_subtrees(
    batches: Iterable[pa.RecordBatch], depth: int, min_count: int, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    for _, group_batches in group_sorted_batches(batches, "group"):
        buffered, unmerged_bytes = [], 0
        for batch in group_batches:
            buffered.append(batch)
            unmerged_bytes += (
                _SUFFIX_BYTES * pc.sum(pc.binary_length(batch["prefix_words"])).as_py()
            )
            # Only duplicates of a very frequent leaf can push a group over budget, and they merge into one leaf.
            if unmerged_bytes > group_bytes:
                suffixes, counts, lengths = _unpack_leaves(
                    pa.concat_batches(buffered), depth
                )
                merged = _merge_leaves(suffixes, np.zeros_like(counts), counts, lengths)
                buffered = [merged.cast(batch.schema)]
                unmerged_bytes = 0
        leaves = _unpack_leaves(pa.concat_batches(buffered), depth)
        buffered.clear()
        yield from _count_frequent_phrases(*leaves, min_count)


def _count_frequent_phrases(
    suffixes: Suffixes, counts: np.ndarray, prefix_lengths: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases by building one group's subtrees level by level, pruning nodes known to be below ``min_count``."""
    is_word = pc.binary_length(suffixes.vocabulary).to_numpy() > 0
    rows = np.arange(len(counts))
    nodes = np.zeros(len(counts), np.int64)
    for length, edges in enumerate([suffixes.root, *suffixes.words]):
        if length:
            has_next_word = is_word[edges[rows]]
            rows = rows[has_next_word]
            nodes = nodes[has_next_word]
        order, run_starts, nodes = _group_by_child(nodes, edges[rows])
        rows = rows[order]
        totals = np.add.reduceat(counts[rows], run_starts)
        keep_mask = (totals >= min_count) | (prefix_lengths[rows[run_starts]] > length)
        phrase_rows = rows[run_starts[keep_mask]]
        yield pa.record_batch(
            {
                "root": suffixes.roots.take(suffixes.root[phrase_rows]),
                "phrase": suffixes.phrases(phrase_rows, length),
                "n_words": np.full(len(phrase_rows), length, np.int32),
                "count": totals[keep_mask],
            }
        )
        rows = rows[keep_mask[nodes]]
        nodes = nodes[keep_mask[nodes]]

"""Histogram and split computations for one level of tree growth, run by Spark tasks on their input rows.

Nodes that are split in the same batch are indexed 0, 1, ...; this index is called a *slot*.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallygrove.models.nodes import LEAF, OPEN, Block, Nodes, concatenate, take

GAIN_TOLERANCE = 1e-12
MAX_DEPTH = 30
# Maximum number of histogram cells computed at once for a branch, regardless of how many open nodes it has.
MAX_CELLS = 2**20

# Lookup table from 2**16 equally likely hashes to a row's bootstrap count, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COPIES = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _splitmix64(values: np.ndarray | int, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each value (the SplitMix64 finaliser of Steele et al. 2014)."""
    mixed = (np.atleast_1d(values).astype(np.uint64) + 1) * np.uint64(
        0x9E3779B97F4A7C15
    ) + salt
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class StoppingCriteria:
    """Limits on tree growth. A node that misclassifies at most ``min_errors`` rows becomes a leaf.

    If ``max_depth`` is None, the nodes of a branch do not use heap numbering, so the tree cannot be pruned.
    """

    max_depth: int | None = MAX_DEPTH
    min_split: int = 20
    min_leaf: int = 7
    min_errors: float = 0.0

    def __post_init__(self):
        if not 0 <= (self.max_depth or 0) <= MAX_DEPTH or self.min_leaf < 1:
            raise ValueError(
                f"max_depth must lie in 0..{MAX_DEPTH} and min_leaf must be positive"
            )

    def may_split(self, node_ids: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        row_counts = class_counts.sum(axis=0)
        within_depth_limit = self.max_depth is None or node_ids < 2**self.max_depth
        return (
            within_depth_limit
            & (row_counts >= self.min_split)
            & (row_counts - class_counts.max(axis=0) > self.min_errors)
        )


@dataclass(frozen=True)
class TreePlan:
    """Row and feature sampling for one tree. Sampling is hash-based, so every task gets the same result.

    Without a ``seed``, the tree uses each row outside the ``held_out`` fold once and considers all ``predictors``.
    """

    predictors: tuple[int, ...]
    held_out: int = 0
    mtry: int | None = None
    seed: int | None = None

    def weights(self, block: Block) -> np.ndarray:
        """Return the number of times each row appears in this tree's sample."""
        is_training = (block.fold != self.held_out).view(np.uint8)
        if self.seed is None:
            return is_training
        return is_training * _BOOTSTRAP_COPIES.take(
            _splitmix64(block.key, _splitmix64(self.seed)).astype(np.uint16)
        )

    def tried(self, node_ids: np.ndarray, num_features: int) -> np.ndarray:
        """Return a boolean mask of the candidate split features for each node."""
        mask = np.zeros((len(node_ids), num_features), bool)
        candidates = np.array(self.predictors, np.intp)
        if self.mtry is not None and self.mtry < len(candidates):
            hashes = _splitmix64(
                np.arange(len(candidates)),
                _splitmix64(node_ids, _splitmix64(self.seed, 1))[:, None],
            )
            candidates = candidates.take(
                np.argpartition(hashes, self.mtry, axis=1)[:, : self.mtry]
            )
        mask[np.arange(len(node_ids))[:, None], candidates] = True
        return mask


class Sample(NamedTuple):
    """A tree's training rows and their sample weights."""

    features: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class Histogram(NamedTuple):
    """Class counts for a batch of slots: ``totals`` per slot and ``counts`` per non-zero feature value.

    Cells are sorted by slot, feature and value. Both matrices have one row per class.
    """

    slot: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


class Tally:
    """Builds per-slot histograms of a sample. Features are sparse, so only non-zero values are indexed and counted."""

    def __init__(self, sample: Sample, num_classes: int):
        self._classes = num_classes
        self._labels = sample.label
        self._weights = sample.weight.astype(float)
        nonzero_indices = np.flatnonzero(sample.features != 0)
        self._rows = nonzero_indices // sample.features.shape[1]
        feature_indices = nonzero_indices - self._rows * sample.features.shape[1]
        # A bin is a (feature, value) pair that occurs in the sample. Every possible pair has an integer code.
        code_offsets = np.cumulative_sum(
            sample.features.max(axis=0), dtype=np.intp, include_initial=True
        )
        codes = code_offsets.take(feature_indices) + sample.features.ravel().take(
            nonzero_indices
        )
        is_observed = np.bincount(codes) > 0
        self._bin_feature = (
            np.searchsorted(code_offsets, np.flatnonzero(is_observed)) - 1
        )
        self._bin_value = np.flatnonzero(is_observed) - code_offsets.take(
            self._bin_feature
        )
        self._places = (np.cumsum(is_observed) - 1).take(
            codes
        ) * num_classes + sample.label.take(self._rows)
        self._entry_weights = self._weights.take(self._rows)
        self._cells_per_slot = len(self._bin_value) * num_classes
        self.most_slots = max(1, MAX_CELLS // max(self._cells_per_slot, 1))

    def reweighted(self, weights: np.ndarray) -> "Tally":
        """Return a copy with another tree's sample weights, reusing the existing index."""
        clone = copy.copy(self)
        clone._weights = weights.astype(float)
        clone._entry_weights = clone._weights.take(self._rows)
        return clone

    def histogram(self, slots: np.ndarray, feature_mask: np.ndarray) -> Histogram:
        """Compute class counts for each slot's features in ``feature_mask``. Rows in slot -1 are excluded."""
        num_classes = self._classes
        num_nodes = len(feature_mask)
        shifted_slots = slots.astype(np.intp) + 1
        totals = np.bincount(
            shifted_slots * num_classes + self._labels,
            self._weights,
            (num_nodes + 1) * num_classes,
        )
        indices = (shifted_slots * self._cells_per_slot).take(self._rows)
        indices += self._places
        counts = np.bincount(
            indices, self._entry_weights, (num_nodes + 1) * self._cells_per_slot
        )[self._cells_per_slot :]
        cells = np.flatnonzero(counts != 0) // num_classes
        slot, bins = np.divmod(cells, len(self._bin_value))
        selected = np.flatnonzero(
            _is_run_start(cells) & feature_mask[slot, self._bin_feature.take(bins)]
        )
        return Histogram(
            slot.take(selected),
            self._bin_feature.take(bins.take(selected)),
            self._bin_value.take(bins.take(selected)),
            counts.reshape(-1, num_classes).take(cells.take(selected), axis=0).T.copy(),
            totals.reshape(-1, num_classes)[1:].T.copy(),
        )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def _weighted_purity(class_counts: np.ndarray) -> np.ndarray:
    """Return the row count multiplied by (1 - Gini impurity)."""
    return (class_counts * class_counts).sum(axis=0) / class_counts.sum(axis=0)


def split_nodes(
    node_ids: np.ndarray,
    histogram: Histogram,
    criteria: StoppingCriteria,
    split_offset: int = 0,
) -> tuple[Nodes, Nodes]:
    """Find the best split for each node, if any, and return ``(parents, children)``.

    Gains within ``GAIN_TOLERANCE`` of the best are ties, broken by first feature and then lowest threshold.
    With unlimited depth, child IDs continue from ``split_offset``, the tree's running split count.
    """
    slot, feature, value, counts, totals = histogram
    # Splitting just below a cell assigns it and the rest of its (slot, feature) run to the right child.
    is_run_start = _is_run_start(slot) | _is_run_start(feature)
    run_end = np.append(np.flatnonzero(is_run_start), len(slot)).take(
        np.cumsum(is_run_start)
    )
    cumulative_counts = np.cumulative_sum(counts, axis=1, include_initial=True)
    row_counts = totals.sum(axis=0)
    cumulative_rows = cumulative_counts.sum(axis=0)
    right_sizes = cumulative_rows.take(run_end) - cumulative_rows[:-1]
    max_right_sizes = np.where(
        criteria.may_split(node_ids, totals), row_counts - criteria.min_leaf, 0
    )
    candidates = np.flatnonzero(
        (right_sizes >= criteria.min_leaf) & (right_sizes <= max_right_sizes.take(slot))
    )

    candidate_slots = slot.take(candidates)
    right = cumulative_counts.take(
        run_end.take(candidates), axis=1
    ) - cumulative_counts.take(candidates, axis=1)
    left = totals.take(candidate_slots, axis=1) - right
    gain = (
        _weighted_purity(left)
        + _weighted_purity(right)
        - _weighted_purity(totals).take(candidate_slots)
    ) / row_counts.take(candidate_slots)
    best_gain = np.zeros(len(node_ids))
    np.maximum.at(best_gain, candidate_slots, gain)
    tied = np.flatnonzero(
        gain
        >= np.where(
            best_gain > GAIN_TOLERANCE, best_gain - GAIN_TOLERANCE, np.inf
        ).take(candidate_slots)
    )
    best_splits = tied[_is_run_start(candidate_slots.take(tied))]

    split_slots = candidate_slots.take(best_splits)
    split_cells = candidates.take(best_splits)
    parents = _make_unsplit_nodes(node_ids, np.full(len(node_ids), LEAF), totals)
    parents.feature[split_slots] = feature.take(split_cells)
    parents.threshold[split_slots] = (
        np.where(is_run_start.take(split_cells), 0, value.take(split_cells - 1))
        + value.take(split_cells)
    ) / 2
    parents.decrease[split_slots] = gain.take(best_splits) * row_counts.take(
        split_slots
    )
    split_ids = (
        split_offset + 1 + np.arange(len(split_slots))
        if criteria.max_depth is None
        else node_ids.take(split_slots)
    )
    child_ids = (2 * split_ids[:, None] + [0, 1]).ravel()
    child_counts = np.stack(
        [left.take(best_splits, axis=1), right.take(best_splits, axis=1)], axis=2
    ).reshape(len(totals), -1)
    return parents, _make_unsplit_nodes(
        child_ids,
        np.where(criteria.may_split(child_ids, child_counts), OPEN, LEAF),
        child_counts,
    )


def _make_unsplit_nodes(
    node_ids: np.ndarray, state: np.ndarray, class_counts: np.ndarray
) -> Nodes:
    return Nodes(
        node_ids,
        state,
        np.zeros(len(node_ids)),
        np.zeros(len(node_ids)),
        class_counts.T,
    )


def branch_split_offset(root_id: int) -> int:
    """Return the initial split count for an unlimited-depth branch, which keeps node IDs unique within the tree."""
    return root_id << (MAX_DEPTH + 1)


def finish_branch(
    root_id: int,
    sample: Sample,
    plan: TreePlan,
    criteria: StoppingCriteria,
    num_classes: int,
) -> Nodes:
    """Grow the full subtree of a node whose rows are all in ``sample``. Splits are returned in creation order."""
    num_features = sample.features.shape[1]
    finished_nodes = []
    split_offset = branch_split_offset(root_id)
    pending = [(np.array([root_id]), np.zeros(len(sample.label), np.intp), sample)]
    while pending:
        node_ids, slots, sample = pending.pop()
        tally = Tally(sample, num_classes)
        row_offsets = np.arange(len(slots)) * num_features
        # Reindex the rows once half of them have reached a leaf or the node count exceeds the slot limit.
        while len(node_ids) <= tally.most_slots and 2 * np.count_nonzero(
            slots >= 0
        ) > len(slots):
            parents, children = split_nodes(
                node_ids,
                tally.histogram(slots, plan.tried(node_ids, num_features)),
                criteria,
                split_offset,
            )
            split_offset += len(children.node) // 2
            is_open = children.feature == OPEN
            finished_nodes += [parents, take(children, np.flatnonzero(~is_open))]
            if not is_open.any():
                slots = np.full_like(slots, -1)
                break
            # Slot -1 indexes the extra sentinel row at the end, so finished rows remain in slot -1.
            next_slots = np.full((len(node_ids) + 1, 2), -1)
            next_slots[np.flatnonzero(parents.feature >= 0)] = assign_slots(
                is_open
            ).reshape(-1, 2)
            feature_values = sample.features.ravel().take(
                row_offsets + parents.feature.take(slots)
            )
            goes_right = feature_values > parents.threshold.take(slots)
            node_ids = children.node[is_open]
            slots = next_slots.take(2 * slots + goes_right)
        pending += iter_node_batches(node_ids, slots, sample, tally.most_slots)
    return concatenate(Nodes, finished_nodes)


def assign_slots(is_selected: np.ndarray) -> np.ndarray:
    """Assign slots 0, 1, ... to the selected nodes and -1 to the rest."""
    return np.where(is_selected, np.cumsum(is_selected) - 1, -1)


def iter_node_batches(
    node_ids: np.ndarray, slots: np.ndarray, sample: Sample, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Sample]]:
    """Yield ``(node_ids, slots, sample)`` in batches of ``batch_size`` nodes, skipping batches with no rows."""
    batch_ids = slots.astype(np.intp) // batch_size + 1
    order = np.argsort(
        batch_ids.astype(np.min_scalar_type(len(node_ids))), kind="stable"
    )
    batch_ends = np.bincount(batch_ids).cumsum()
    for batch in np.flatnonzero(np.diff(batch_ends)):
        row_indices = order[batch_ends[batch] : batch_ends[batch + 1]]
        start = batch * batch_size
        yield node_ids[start : start + batch_size], slots.take(
            row_indices
        ) - start, take(sample, row_indices)

"""Compact serialization of forest trees, keeping only what prediction needs so they are cheap to broadcast.

A split whose leaves all predict the same class is collapsed into a leaf. The remaining nodes are stored in
breadth-first order, so child positions are implicit and need no node IDs or pointers.
"""

import pickle
import zlib
from collections.abc import Iterator, Mapping

import numpy as np

from tallygrove.models.nodes import LEAF, build_router

_UNDECIDED = -1


def pack_tree(nodes: Mapping[str, np.ndarray]) -> bytes:
    """Serialize a tree from its ``node``, ``feature``, ``threshold``, ``left_child`` and ``choice``, sorted by node."""
    left = np.searchsorted(nodes["node"], nodes["left_child"])
    is_split = nodes["feature"] >= 0
    vote = nodes["choice"].astype(np.int64)
    for level in reversed(list(_levels(left, is_split))):
        splits = level[is_split[level]]
        vote[splits] = np.where(
            vote[left[splits]] == vote[left[splits] + 1], vote[left[splits]], _UNDECIDED
        )
    reachable = np.concatenate(list(_levels(left, vote == _UNDECIDED)))
    splits = reachable[vote[reachable] == _UNDECIDED]
    columns = (
        vote[reachable] - _UNDECIDED,
        nodes["feature"][splits],
        nodes["threshold"][splits].astype(np.int64),
    )
    return zlib.compress(
        pickle.dumps(
            [
                column.astype(np.min_scalar_type(column.max(initial=0)))
                for column in columns
            ]
        )
    )


def unpack_tree(packed: bytes) -> tuple:
    """Deserialize a packed tree into a router that makes the same predictions as the original tree."""
    votes, features, thresholds = pickle.loads(zlib.decompress(packed))
    vote = votes.astype(np.int32) + _UNDECIDED
    feature = np.full_like(vote, LEAF)
    threshold = np.zeros_like(vote)
    feature[vote == _UNDECIDED], threshold[vote == _UNDECIDED] = features, thresholds
    return build_router(feature, threshold, vote)


def _levels(left: np.ndarray, is_split: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node indices at each depth, from left to right."""
    level = np.zeros(1, np.intp)
    while len(level):
        yield level
        level = (left[level[is_split[level]], None] + [0, 1]).ravel()

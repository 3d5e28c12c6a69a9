"""A single classification tree, either fully grown for inspection or pruned for prediction."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, when

from tallygrove.functions.literals import lookup_by_index
from tallygrove.models.binning import BinnedExamples
from tallygrove.models.features import TrainingSet
from tallygrove.models.growing import MAX_TOP_NODES, grow_trees
from tallygrove.models.nodes import LEAF, Nodes, make_empty_tree, split_by_tree
from tallygrove.models.pruning import Pruning, node_depth, prune, node_row_count
from tallygrove.models.rules import TreeRules
from tallygrove.models.splitting import MAX_DEPTH, StoppingCriteria, TreePlan
from tallygrove.operators.metrics import top_class

type Examples = TrainingSet | BinnedExamples


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a pruned tree.

    A subtree is kept only if each extra leaf reduces the error by more than ``cost_complexity`` times the root error.
    """

    max_depth: int = MAX_DEPTH
    cost_complexity: float = 0.01
    min_split: int = StoppingCriteria.min_split
    min_leaf: int = StoppingCriteria.min_leaf

    def __post_init__(self):
        if self.cost_complexity <= 0:
            raise ValueError(
                "cost_complexity must be positive; grow_full_tree gives the unpruned tree"
            )

    @property
    def pruning(self) -> Pruning:
        return Pruning(self.max_depth, math.log10(self.cost_complexity))


DEFAULT_PRUNING = TreeSettings().pruning


def root_errors(training: Examples) -> int:
    """Count the rows misclassified by always predicting the majority class."""
    class_counts = training.class_rows()
    return class_counts.total() - max(class_counts.values(), default=0)


def grow_full_tree(
    training: Examples, criteria: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Grow an unpruned tree and return its nodes. The node count grows with the data, so they stay distributed."""
    return grow_trees(
        training.examples,
        len(training.labels),
        {0: TreePlan(training.usable())},
        criteria,
    )


def describe_nodes(
    nodes_df: DataFrame, predictors: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return nodes as readable rules: ``(node, depth, predictor, threshold, node_rows, predicted, errors)``."""
    class_counts = col("counts")
    return nodes_df.select(
        "node",
        node_depth(col("node")).alias("depth"),
        lookup_by_index(predictors, col("feature")).alias("predictor"),
        when(col("feature") >= 0, col("threshold")).alias("threshold"),
        node_row_count(class_counts).alias("node_rows"),
        top_class(class_counts, labels).alias("predicted"),
        (node_row_count(class_counts) - array_max(class_counts)).alias("errors"),
    )


@dataclass(frozen=True)
class PrunedTree:
    training: Examples
    tree: TreeRules

    @classmethod
    def fit(
        cls, training: Examples, settings: TreeSettings = TreeSettings()
    ) -> "PrunedTree":
        return cls.fit_each(training, [settings])[0]

    @classmethod
    def fit_each(
        cls, training: Examples, configs: Sequence[TreeSettings]
    ) -> list["PrunedTree"]:
        """Grow one tree and prune it once per config. Configs may differ only in depth and cost complexity.

        A subtree cannot remove more errors than its root makes, so nodes with fewer errors than the per-leaf
        penalty are never split. That leaves at most 1 / complexity splits per level to collect. Raises
        ``ValueError`` if the configs allow more than ``MAX_TOP_NODES`` nodes.
        """
        ((min_split, min_leaf),) = {(cfg.min_split, cfg.min_leaf) for cfg in configs}
        depth = max(cfg.max_depth for cfg in configs)
        complexity = min(cfg.cost_complexity for cfg in configs)
        if (
            2
            * min(
                2**depth, depth / complexity, training.class_rows().total() / min_leaf
            )
            > MAX_TOP_NODES
        ):
            raise ValueError(
                f"the tree could get over {MAX_TOP_NODES:,} nodes: limit its depth or raise its cost"
            )
        nodes_df = grow_full_tree(
            training,
            StoppingCriteria(
                depth, min_split, min_leaf, complexity * root_errors(training)
            ),
        )
        nodes_by_tree = split_by_tree(nodes_df.toArrow())
        pruned = prune(
            Nodes(**nodes_by_tree[0]) if nodes_by_tree else make_empty_tree(LEAF),
            [cfg.pruning for cfg in configs],
        )
        return [cls(training, TreeRules.of(tree, training.labels)) for tree in pruned]

    def nodes(self) -> DataFrame:
        return self.tree.nodes(self.training.spark)

    def predictions(self) -> DataFrame:
        """Return ``(key, truth, leaf, predicted)`` for the training rows."""
        true_label = lookup_by_index(self.training.labels, col("label")).alias("truth")
        return self.tree.apply(self.training.examples, "features").select(
            "key", true_label, "leaf", "predicted"
        )

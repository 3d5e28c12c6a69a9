"""Gradient-boosted trees for binary classification, trained on histograms aggregated in Spark and scored in SQL."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
)

from tallygrove.cluster import materialize_iteration
from tallygrove.functions.literals import array_literal


@dataclass(frozen=True)
class BoostingSettings:
    """``penalty`` is the L2 weight on leaf values, and ``max_step`` bounds a leaf's Newton step in log odds."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    penalty: float = 1.0
    min_gain: float = 0.1
    max_step: float = 4.0


@dataclass
class Tree:
    """A binary tree rooted at node 1. A ``(feature, threshold)`` split at node n sends values <= threshold to 2n."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf_sql(self, node: int = 1, numbered: bool = False) -> str:
        """Return a SQL expression for a row's leaf value, or for the leaf's node id if ``numbered`` is set."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql = self.leaf_sql(2 * node, numbered)
        right_sql = self.leaf_sql(2 * node + 1, numbered)
        return f"IF(`{feature}` <= {threshold!r}D, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    prior_log_odds: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        settings: BoostingSettings = BoostingSettings(),
    ) -> "BoostedTrees":
        """Minimise the logistic loss over a materialized DataFrame of non-null ``features`` and a boolean ``label``.

        Each tree level runs one aggregation and collects nodes x features x bins rows to the driver. Boosting
        stops early once no split exceeds the minimum gain. With no training rows, the model predicts 0.5.
        """
        quantile_levels = [step / settings.bins for step in range(1, settings.bins + 1)]
        quantiles = [
            percentile_approx(col(name).cast("double"), quantile_levels)
            for name in features
        ]
        num_rows, num_positives, *bin_edges = training_df.agg(
            count("*"), count_if("label"), *quantiles
        ).first()
        model = cls(math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)))
        if not num_rows:
            return model
        bin_cols = [
            _bin_upper_edge(name, edges).alias(name)
            for name, edges in zip(features, bin_edges)
        ]
        count_cols = count("*").alias("rows"), count_if("label").alias("yes")
        bin_counts_df = materialize_iteration(
            training_df.groupBy(*bin_cols).agg(*count_cols)
        )
        for _ in range(settings.trees):
            tree = _grow_tree(bin_counts_df, features, model.probability(), settings)
            if not tree.splits:
                break
            model = cls(model.prior_log_odds, (*model.trees, tree))
        return model

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        log_odds = " + ".join(
            [f"{self.prior_log_odds!r}D", *(tree.leaf_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def _bin_upper_edge(feature: str, edges: Sequence[float]) -> Column:
    """Map a feature to its bin's upper edge, so that a threshold splits binned and raw values identically."""
    return array_min(
        F.filter(
            array_literal(sorted(set(edges)), "double"),
            lambda edge: edge >= col(feature),
        )
    )


def _grow_tree(
    bin_counts_df: DataFrame,
    features: Sequence[str],
    probability: Column,
    settings: BoostingSettings,
) -> Tree:
    tree = Tree()
    gradients_df = bin_counts_df.withColumn("p", probability).selectExpr(
        "*", "rows * p - yes AS g", "rows * p * (1 - p) AS h"
    )
    feature_bins = posexplode(array(*features)).alias("feature", "edge")
    # Round so that floating-point summation order cannot break ties between equally good splits.
    sum_cols = [F.round(F.sum(name), 6).alias(name) for name in ("g", "h")]
    for level in range(settings.depth):
        node_gradients_df = gradients_df.select(
            expr(tree.leaf_sql(numbered=True)).alias("node"), "g", "h", feature_bins
        )
        histograms = defaultdict(lambda: defaultdict(list))
        # Each partition emits at most a few thousand partial sums, so one task can do the final aggregation.
        for row in sorted(
            node_gradients_df.groupBy("node", "feature", "edge")
            .agg(*sum_cols)
            .coalesce(1)
            .collect()
        ):
            histograms[row.node][features[row.feature]].append(row)
        was_split = [
            _try_split_node(tree, node, histograms[node], settings)
            for node in histograms
            if node >= 2**level
        ]
        if not any(was_split):
            break
    return tree


def _try_split_node(
    tree: Tree, node: int, histograms: dict[str, list[Row]], settings: BoostingSettings
) -> bool:
    """Apply the best split if its gain exceeds ``min_gain``, and return whether it did. Ties go to the first split."""

    def leaf_gain(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.penalty) / 2

    def leaf_value(gradient: float, hessian: float) -> float:
        step = -gradient / (hessian + settings.penalty)
        return settings.learning_rate * max(
            -settings.max_step, min(step, settings.max_step)
        )

    best_gain = settings.min_gain
    for feature, bins in histograms.items():
        *prefix_sums, parent_sums = zip(
            accumulate(row.g for row in bins), accumulate(row.h for row in bins)
        )
        for row, left_sums in zip(bins, prefix_sums):
            right_sums = (parent_sums[0] - left_sums[0], parent_sums[1] - left_sums[1])
            gain = (
                leaf_gain(*left_sums) + leaf_gain(*right_sums) - leaf_gain(*parent_sums)
            )
            if gain > best_gain:
                best_gain = gain
                tree.splits[node] = (feature, row.edge)
                tree.values |= {
                    2 * node: leaf_value(*left_sums),
                    2 * node + 1: leaf_value(*right_sums),
                }
    return node in tree.splits

"""Represent a fitted tree as a list of rules and compile them into a single SQL expression.

Scoring is a plain projection: it runs entirely in the JVM and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    get,
    inline,
    lit,
    when,
)

from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.models.nodes import NODE_SCHEMA, Nodes

# Trees up to this size compile to nested conditionals. Codegen for larger ones would exceed the JVM method size limit.
MAX_COMPILED_LEAVES = 100


class Rule(NamedTuple):
    """Node k routes a row to 2k if its ``feature`` is at most ``threshold``, else to 2k + 1. Leaves have feature -1."""

    node: int
    feature: int
    threshold: float
    decrease: float
    counts: Sequence[int]


@dataclass(frozen=True)
class TreeRules:
    """The rules of one tree, with ``counts`` in the order of ``labels``. A tree trained on no rows has no rules."""

    labels: Sequence[str]
    rules: Sequence[Rule]

    @classmethod
    def of(cls, tree: Nodes, labels: Sequence[str]) -> "TreeRules":
        columns = [
            column.tolist() for column in tree._replace(counts=tree.counts.astype(int))
        ]
        return cls(
            list(labels), [rule for rule in map(Rule, *columns) if any(rule.counts)]
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        rules_array = array_literal(
            [{"tree": 0, **rule._asdict()} for rule in self.rules],
            f"struct<{NODE_SCHEMA}>",
        )
        return spark.range(1, numPartitions=1).select(inline(rules_array))

    def apply(
        self,
        df: DataFrame,
        features_col: str,
        leaf_col: str = "leaf",
        prediction_col: str = "predicted",
        scores_col: str = "scores",
    ) -> DataFrame:
        """Replace the ``features_col`` array with the row's leaf ID, its majority label and its class probabilities.

        A null or NaN feature is treated as greater than any threshold. Ties resolve to the first label.
        If the tree has no rules, all three columns are null.
        """
        leaves = [rule for rule in self.rules if rule.feature < 0]
        leaf_index = col(features_col)
        majority_labels = [
            self.labels[rule.counts.index(max(rule.counts))] for rule in leaves
        ]
        probabilities = [
            [count / sum(rule.counts) for count in rule.counts] for rule in leaves
        ]
        leaf_indices = {rule.node: index for index, rule in enumerate(leaves)}
        find_leaf = (
            self._compiled if len(leaves) <= MAX_COMPILED_LEAVES else self._walked
        )
        return (
            df.withColumn(features_col, find_leaf(leaf_indices, features_col))
            .withColumn(
                leaf_col,
                lookup_by_index([rule.node for rule in leaves], leaf_index, "bigint"),
            )
            .withColumn(prediction_col, lookup_by_index(majority_labels, leaf_index))
            .withColumn(
                scores_col, lookup_by_index(probabilities, leaf_index, "array<double>")
            )
            .drop(features_col)
        )

    def _compiled(self, leaf_indices: Mapping[int, int], features_col: str) -> Column:
        rules_by_node = {rule.node: rule for rule in self.rules}

        def build_subtree_sql(node: int) -> str:
            if node in leaf_indices:
                return str(leaf_indices[node])
            goes_left = f"`{features_col}`[{rules_by_node[node].feature}] <= {rules_by_node[node].threshold!r}D"
            return f"IF({goes_left}, {build_subtree_sql(2 * node)}, {build_subtree_sql(2 * node + 1)})"

        return expr(build_subtree_sql(1) if self.rules else "CAST(NULL AS int)")

    def _walked(self, leaf_indices: Mapping[int, int], features_col: str) -> Column:
        """Build an expression that traverses the rules as array literals, one step per level. Leaves loop to themselves."""
        nodes, split_features, thresholds, *_ = zip(*self.rules)
        node_indices = {node: index for index, node in enumerate(nodes)}
        left_children, right_children = (
            [
                node_indices.get(2 * node + side, index)
                for node, index in node_indices.items()
            ]
            for side in (0, 1)
        )

        def descend(index: Column, _: Column) -> Column:
            goes_left = get(
                features_col, lookup_by_index(split_features, index, "int")
            ) <= lookup_by_index(thresholds, index, "double")
            return when(
                goes_left, lookup_by_index(left_children, index, "int")
            ).otherwise(lookup_by_index(right_children, index, "int"))

        final_index = aggregate(
            array_repeat(lit(0), max(nodes).bit_length() - 1),
            lit(node_indices[1]),
            descend,
        )
        return lookup_by_index(
            [leaf_indices.get(node) for node in nodes], final_index, "int"
        )

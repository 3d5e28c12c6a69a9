"""Connected components on DataFrames, fully distributed regardless of component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from tallygrove.cluster import broadcast_if_small, materialize_iteration


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Reduce ``(node, other)`` edges to star graphs, where ``other`` is the minimum node id in the component.

    That root node has no row of its own. Each iteration takes a node's minimum neighbour as its parent, then points
    the node and its other smaller neighbours at the grandparent, halving path lengths. A component is never
    collected in one place: its root is a hot key only in joins with a materialized table, where Spark handles the skew.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    oriented_df = input_edges_df.filter(node != other).select(
        greatest(node, other), least(node, other)
    )
    edges_df = materialize_iteration(oriented_df.toDF("node", "other").distinct())
    while True:
        parents_df = broadcast_if_small(
            materialize_iteration(
                edges_df.groupBy("node").agg(F.min(other).alias("parent"))
            )
        )
        ancestors_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        grouped_edges = ancestors_df.groupBy(
            when(other == parent, node).otherwise(other).alias("node"),
            coalesce("grandparent", parent).alias("other"),
        )
        has_changed = bool_or((other != parent) | isnotnull("grandparent")).alias(
            "moved"
        )
        edges_df = materialize_iteration(grouped_edges.agg(has_changed))
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def with_component_labels(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``label`` column with the minimum id in each ``doc_id``'s component, defaulting to its own id."""
    joined_df = df.join(
        broadcast_if_small(components_df.toDF("doc_id", "label")), "doc_id", "left"
    )
    return joined_df.withColumn("label", coalesce("label", "doc_id"))

"""Find all strongly correlated column pairs in a sparse count matrix of any width.

Besides per-column statistics, Pearson's r needs only each pair's dot product, an entry of the Gram matrix. Only
rows containing both terms contribute, so the matrix is aggregated sparsely and remains a DataFrame. Rows are split
into blocks that are multiplied pairwise, so neither a wide matrix nor a long row exhausts a task's memory.

Most pairs are pruned before aggregation. With each term's mean as ``level`` and its largest deviation as ``peak``,
both in standard deviations, r lies between ``-level_x * level_y`` and ``min(peak_x * level_y, peak_y * level_x)``.
These bounds prune pairs of a rare and a common term, and identify the few that correlate without co-occurring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallygrove.cluster import broadcast_if_small, materialize, get_shuffle_partitions
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import number_rows

MIN_CORRELATION = 0.5
BLOCK_TERMS = 256
# Round r to this many decimals so floating-point error cannot drop a pair exactly at the threshold.
DECIMALS = 9

_MARGIN = 1e-6
_FACTORS = ("number", "occurrences", "norm", "level", "peak")


def strong_correlations(
    counts: DataFrame,
    key: str,
    rows: int,
    threshold: float = MIN_CORRELATION,
    block_size: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``(stem_x, stem_y, r, shared_rows)`` for each pair of stems with ``abs(r) >= threshold``.

    ``counts`` is a materialized long-form matrix, ``(key, stem, occurrences)``, with positive integer counts.
    ``rows`` is the number of matrix rows, including all-zero ones. Constant stems are excluded, and
    ``stem_x < stem_y``. If ``counts`` is already partitioned by ``key``, grouping its cells into rows needs no shuffle.
    """
    if not _MARGIN < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    cutoff = threshold - _MARGIN
    term_stats = _term_statistics(counts, rows)
    cells = (
        Lookup(term_stats.drop("total"), ["stem"])
        .attach(counts)
        .filter(isnotnull("number"))
    )
    sorted_cells = sort_array(collect_list(struct(*_FACTORS)))
    sparse_rows = materialize(cells.groupBy(key).agg(sorted_cells).toDF("row", "cells"))

    products = _partial_products(
        _block_pairs(sparse_rows, block_size), rows, cutoff
    ).union(_negative_candidate_pairs(term_stats, cutoff))
    gram = products.groupBy("x", "y").agg(
        F.sum("product").alias("products"),
        count_if(col("product") > 0).alias("shared_rows"),
        F.max("needed").alias("needed"),
    )
    pairs = materialize(gram.filter(col("products") >= col("needed")))

    stats_lookup = Lookup(
        term_stats.select("number", struct("stem", "total", "norm").alias("term")),
        ["number"],
    )
    for side in ("x", "y"):
        pairs = stats_lookup.fetch(pairs, {"number": col(side)}, "term", f"term_{side}")
    covariance = (
        _to_decimal("products") * rows
        - _to_decimal("term_x.total") * col("term_y.total")
    ).cast("double")
    r = greatest(
        lit(-1.0),
        least(covariance / (col("term_x.norm") * col("term_y.norm")), lit(1.0)),
    )
    correlations = pairs.select("term_x.stem", "term_y.stem", r, "shared_rows").toDF(
        "stem_x", "stem_y", "r", "shared_rows"
    )
    return correlations.filter(F.round(F.abs("r"), DECIMALS) >= threshold)


def _to_decimal(count: str) -> Column:
    """Cast a count column to decimal, since its products may overflow 64 bits."""
    return col(count).cast("decimal(19, 0)")


def _term_statistics(counts: DataFrame, rows: int) -> DataFrame:
    """Compute statistics for non-constant stems, numbered in code-point order.

    ``norm`` is ``rows`` times the standard deviation.
    """
    value = col("occurrences").cast("long")
    total = col("total")
    norm = col("norm")
    sums = counts.groupBy("stem").agg(
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
        F.max(value).alias("most"),
    )
    non_constant = sums.withColumn(
        "norm", sqrt(_to_decimal("squares") * rows - _to_decimal("total") * total)
    ).filter(norm > 0)
    bounds = (total / norm).alias("level"), (
        (_to_decimal("most") * rows - total).cast("double") / norm
    ).alias("peak")
    return number_rows(
        non_constant.select("stem", "total", "norm", *bounds), ["stem"], "number"
    )


def _block_pairs(sparse_rows: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a row (``xs``) with itself and every later block (``ys``). Only long rows are shuffled."""
    size = F.size("cells")
    last_index = F.size("cells") - 1

    def explode_offsets(start: Column) -> Column:
        return explode(sequence(start, last_index, lit(block_size)))

    long_rows = sparse_rows.filter(size > block_size).withColumn(
        "x", explode_offsets(lit(0))
    )
    blocks = [
        F.slice("cells", col(side) + 1, block_size).alias(f"{side}s")
        for side in ("x", "y")
    ]
    pairs = long_rows.withColumn("y", explode_offsets(col("x"))).select(
        "row", "x", "y", *blocks
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "row", "x", "y"
    ).select("xs", "ys")
    return repartitioned.union(
        sparse_rows.filter(size <= block_size).select("cells", "cells")
    )


def _partial_products(pairs: DataFrame, rows: int, cutoff: float) -> DataFrame:
    """Compute each row's contribution to the dot products of pairs whose ``abs(r)`` may reach ``cutoff``.

    r is ``rows * products / (norm_x * norm_y) - level_x * level_y``, so it reaches ``cutoff`` once the products sum
    to ``needed``. That is 0 for the few negative-correlation candidates. Small integers compress well in a shuffle.
    """
    for side in ("x", "y"):
        aliases = [f"{name}_{side}" for name in _FACTORS]
        pairs = pairs.select("*", inline(f"{side}s").alias(*aliases)).drop(f"{side}s")
    max_abs_r = expr(
        "greatest(level_x * level_y, least(peak_x * level_y, peak_y * level_x))"
    )
    level_product = col("level_x") * col("level_y")
    min_dot_product = when(
        level_product < cutoff,
        ceil((cutoff + level_product) * col("norm_x") * col("norm_y") / rows),
    ).otherwise(0)
    return pairs.filter(
        (col("number_x") < col("number_y")) & (max_abs_r >= cutoff)
    ).select(
        col("number_x").alias("x"),
        col("number_y").alias("y"),
        (col("occurrences_x").cast("long") * col("occurrences_y")).alias("product"),
        min_dot_product.alias("needed"),
    )


def _negative_candidate_pairs(term_stats: DataFrame, cutoff: float) -> DataFrame:
    """Emit a zero product for each pair whose r reaches ``-cutoff`` if the terms never co-occur.

    At a threshold of 0.5, one of the terms must appear in roughly a third of the rows or more. There are at most
    three such terms per term in an average row, and each is joined only to the level buckets high enough to qualify.
    """
    level = col("level")
    buckets = explode(sequence(floor(log2(cutoff / level)), floor(log2(level)))).alias(
        "band"
    )
    common_terms = term_stats.filter(level * level >= cutoff).select(
        struct("number", "level").alias("common"), buckets
    )
    pairs = term_stats.withColumn("band", floor(log2(level))).join(
        broadcast_if_small(common_terms), "band"
    )
    term_ids = (col("number"), col("common.number"))
    level_product = level * col("common.level")
    candidates = pairs.filter((term_ids[0] != term_ids[1]) & (level_product >= cutoff))
    return candidates.select(least(*term_ids), greatest(*term_ids), lit(0), lit(0))

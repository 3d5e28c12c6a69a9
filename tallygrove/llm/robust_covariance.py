"""Minimum covariance determinant (MCD) estimation for any number of groups of any size, using only DataFrame operations.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest determinant.
Concentration steps (Rousseeuw and Van Driessen, 1999) approximate it starting from the group's median: compute all
distances, keep the nearest half, and re-estimate. Each step is a single pass that aggregates moments into narrow
distance bins (the ``ring`` column) and selects bins in ascending order. No group is sorted or collected into one
task, and matrices are inverted on the executors.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallygrove.cluster import materialize
from tallygrove.functions.literals import lookup_by_index
from tallygrove.operators.columns import union_all
from tallygrove.operators.joins import Lookup

# A group has converged once a step reduces its log determinant by no more than this. The minimum standard
# deviations put a lower bound on the determinant, so every group converges.
TOLERANCE = 0.01
# The final reweighting step includes all points within this quantile of the raw estimate, for statistical efficiency.
REWEIGHTING_QUANTILE = 0.975

_DISTANCE_BINS_PER_LOG_UNIT = 32
_GRID_STEPS_PER_SPREAD = 4


def chi_squared_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    terms = range(100 + int(2 * half_value))
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of each row's ``point``, given its ``centre`` and ``precision``."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return expr(" + ".join(terms))


def fit_robust_covariance(
    points_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return ``(group, points, centre, scatter, precision)`` per group, from materialized ``(group, point)`` rows.

    Matrices are stored in row-major order. The precision is the inverse of the scatter with the squared
    ``min_stddevs`` added to its diagonal, which keeps it invertible when a feature is constant across half a group.
    """
    dimensions = len(min_stddevs)
    initial_df = _approximate_medians(points_df, min_stddevs).withColumn(
        "scatter", array_repeat(lit(0.0), dimensions**2)
    )
    active_df = materialize(
        _with_precision_matrix(initial_df, min_stddevs).withColumn(
            "log_determinant", lit(math.inf)
        )
    )

    bin_window = Window.partitionBy("group").orderBy("ring")
    points_needed = (
        floor((col("points") + dimensions + 1) / 2)
        - F.sum("n").over(bin_window)
        + col("n")
    )
    support_weight = greatest(lit(0.0), least(points_needed / col("n"), lit(1.0)))
    has_improved = col("previous") - col("log_determinant") > TOLERANCE
    converged_dfs = []
    while not (converged_dfs and active_df.isEmpty()):
        estimates_df = _reestimate(
            points_df, active_df, support_weight, 0.5, min_stddevs
        )
        converged_dfs.append(estimates_df.filter(~has_improved))
        active_df = estimates_df.filter(has_improved)
    cutoff_bin = _distance_bin(
        lit(chi_squared_quantile(REWEIGHTING_QUANTILE, dimensions))
    )
    inlier_weight = when(col("ring") <= cutoff_bin, 1.0).otherwise(support_weight)
    reweighted_df = _reestimate(
        points_df,
        union_all(converged_dfs),
        inlier_weight,
        REWEIGHTING_QUANTILE,
        min_stddevs,
    )
    return reweighted_df.select("group", "points", "centre", "scatter", "precision")


def blend_estimates(estimates_df: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Return the ``centre`` and ``precision`` of each ``group``'s mixture of estimates. ``weight`` must sum to 1."""
    axes = range(len(min_stddevs))
    means = [f"sum(weight * centre[{i}])" for i in axes]
    scatter = [
        f"sum(weight * (scatter[{i * len(axes) + j}] + centre[{i}] * centre[{j}])) - {means[i]} * {means[j]}"
        for i, j in map(sorted, product(axes, axes))
    ]
    agg_exprs = expr(f"array({', '.join(means)}) AS centre"), expr(
        f"array({', '.join(scatter)}) AS scatter"
    )
    return _with_precision_matrix(
        estimates_df.groupBy("group").agg(*agg_exprs), min_stddevs
    ).select("group", "centre", "precision")


def _approximate_medians(
    points_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return each group's size (``points``) and per-axis medians (``centre``) on a grid finer than ``min_stddevs``."""
    step = lookup_by_index(min_stddevs, col("axis"), "double") / _GRID_STEPS_PER_SPREAD
    values_df = points_df.select("group", posexplode("point").alias("axis", "value"))
    histogram_df = values_df.groupBy(
        "group", "axis", (rint(col("value") / step) * step).alias("value")
    ).count()
    medians_df = histogram_df.groupBy("group", "axis").agg(
        F.sum("count").alias("points"),
        percentile("value", 0.5, col("count")).alias("median"),
    )
    medians_by_axis = sort_array(collect_list(struct("axis", "median")))
    return medians_df.groupBy("group", "points").agg(
        medians_by_axis["median"].alias("centre")
    )


def _distance_bin(distance: Column) -> Column:
    return floor(log1p(distance) * _DISTANCE_BINS_PER_LOG_UNIT)


def _reestimate(
    points_df: DataFrame,
    estimates_df: DataFrame,
    bin_weight: Column,
    support_fraction: float,
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Re-estimate each group from its distance bins, weighted to cover about ``support_fraction`` of its points."""
    axes = range(len(min_stddevs))
    moments = {"n": "1D"} | {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    joined_df = (
        Lookup(estimates_df, ["group"])
        .attach(points_df)
        .filter(col("points").isNotNull())
    )
    bins_df = joined_df.groupBy(
        "group",
        "points",
        "log_determinant",
        _distance_bin(squared_distance(len(axes))).alias("ring"),
    ).agg(*[expr(f"sum({term}) AS {name}") for name, term in moments.items()])
    means_df = (
        bins_df.withColumn("weight", bin_weight)
        .groupBy("group", "points", col("log_determinant").alias("previous"))
        .agg(
            *[
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            ]
        )
    )
    # Consistency correction: truncating a normal distribution scales its variance down by this factor.
    consistency_factor = (
        chi_squared_cdf(
            chi_squared_quantile(support_fraction, len(axes)), len(axes) + 2
        )
        / support_fraction
    )
    scatter = [
        f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {consistency_factor}D"
        for i, j in product(axes, axes)
    ]
    estimate_cols = {
        "centre": array(*[f"m{i}" for i in axes]),
        "scatter": expr(f"array({', '.join(scatter)})"),
    }
    return materialize(
        _with_precision_matrix(
            means_df.withColumns(estimate_cols).drop(*moments), min_stddevs
        )
    )


def _with_precision_matrix(
    estimates_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Add the ``precision`` and ``log_determinant`` of the regularized ``scatter`` matrix."""
    size = len(min_stddevs)
    ridge = lit(
        [
            min_stddevs[i] ** 2 if i == j else 0.0
            for i, j in product(range(size), repeat=2)
        ]
    )

    def make_state(matrix: Column, log_determinant: Column) -> Column:
        return struct(
            matrix.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate_column(acc: Column, k: Column) -> Column:
        """Apply one step of in-place Gauss-Jordan inversion. A positive definite matrix needs no pivoting."""
        matrix = acc["precision"]
        pivot = matrix[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - matrix[row * size + k] * matrix[k * size + column] / pivot
                )
            )

        return make_state(
            transform(matrix, update_entry), acc["log_determinant"] + log(pivot)
        )

    covariance = zip_with(
        "scatter", ridge, lambda value, ridge_term: value + ridge_term
    )
    inverse = aggregate(
        lit(list(range(size))), make_state(covariance, lit(0.0)), eliminate_column
    )
    return (
        estimates_df.withColumn("inverse", inverse)
        .select("*", "inverse.*")
        .drop("inverse")
    )

"""Brute-force reference implementations of logic that SQL cannot express, written directly from the definitions."""

import math
from collections import Counter
from collections.abc import Sequence
from statistics import NormalDist, fmean, quantiles, stdev

from tallygrove.models.features import ColumnRoles
from tallygrove.plans import features
from tests.comparing import run_sql

NORMAL = NormalDist()


def qq_points(values: Sequence[float]) -> list[tuple]:
    """Return normal Q-Q plot points as ``(rank, value, z, line, band_low, band_high)``."""
    n = len(values)
    q1, _, q3 = quantiles(values, method="inclusive") if n > 1 else [values[0]] * 3
    slope = (q3 - q1) / (NORMAL.inv_cdf(0.75) - NORMAL.inv_cdf(0.25))
    offset = 3 / 8 if n <= 10 else 1 / 2
    points = []
    for rank, value in enumerate(sorted(values), 1):
        p = (rank - offset) / (n + 1 - 2 * offset)
        z = NORMAL.inv_cdf(p)
        line = q1 + slope * (z - NORMAL.inv_cdf(0.25))
        margin = 1.959964 * slope * math.sqrt(p * (1 - p) / n) / NORMAL.pdf(z)
        points.append((rank, value, z, line, line - margin, line + margin))
    return points


def kolmogorov_smirnov(values: Sequence[float]) -> tuple:
    n = len(values)
    if max(values) - min(values) < 1e-9:
        return None, None
    cdf_values = map(NormalDist(fmean(values), stdev(values)).cdf, sorted(values))
    statistic = max(
        max(i / n - cdf, cdf - (i - 1) / n) for i, cdf in enumerate(cdf_values, 1)
    )
    p = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * n * statistic * statistic)
        for k in range(1, 2000)
    )
    return statistic, 0.0 if p < 1e-10 else min(p, 1.0)


def shapiro_wilk(values: Sequence[float]) -> tuple:
    n, x = len(values), sorted(values)
    if n < 3 or x[-1] - x[0] < 1e-9:
        return None, None
    m = [NORMAL.inv_cdf((i - 3 / 8) / (n + 1 / 4)) for i in range(1, n + 1)]
    norm, u = math.hypot(*m), n**-0.5
    tail_weights = [
        m[-1] / norm
        + 0.221157 * u
        - 0.147981 * u**2
        - 2.07119 * u**3
        + 4.434685 * u**4
        - 2.706056 * u**5
    ]
    if n > 5:
        tail_weights += [
            m[-2] / norm
            + 0.042981 * u
            - 0.293762 * u**2
            - 1.752461 * u**3
            + 5.682633 * u**4
            - 3.582633 * u**5
        ]
    if n == 3:
        weights = [-math.sqrt(0.5), 0, math.sqrt(0.5)]
    else:
        inner_scores = m[len(tail_weights) : -len(tail_weights)]
        scale = math.sqrt(1 - 2 * math.hypot(*tail_weights) ** 2) / math.hypot(
            *inner_scores
        )
        weights = (
            [-weight for weight in tail_weights]
            + [score * scale for score in inner_scores]
            + tail_weights[::-1]
        )
    w = math.sumprod(weights, x) ** 2 / (stdev(x) ** 2 * (n - 1))
    if n == 3:
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
    elif n <= 11:
        mean = 0.544 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sd = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        p = 1 - NormalDist(mean, sd).cdf(-math.log(0.459 * n - 2.273 - math.log(1 - w)))
    else:
        log_n = math.log(n)
        mean = -1.5861 - 0.31082 * log_n - 0.083751 * log_n**2 + 0.0038915 * log_n**3
        p = 1 - NormalDist(
            mean, math.exp(-0.4803 - 0.082676 * log_n + 0.0030302 * log_n**2)
        ).cdf(math.log(1 - w))
    return w, None if n > 5000 else 0.0 if p < 1e-10 else p


def _gini_impurity(rows: Sequence[tuple]) -> float:
    return 1 - sum(
        (count / len(rows)) ** 2
        for count in Counter(label for _, label in rows).values()
    )


def build_gini_tree(
    rows: Sequence[tuple], min_split: int = 20, min_leaf: int = 7, node: int = 1
) -> dict[int, tuple]:
    """Fit a tree to ``(features, label)`` rows. Return ``{node: (feature, threshold, rows, majority label, errors)}``."""
    label_counts = Counter(label for _, label in rows)
    majority_label = min(label_counts, key=lambda label: (-label_counts[label], label))
    node_stats = len(rows), majority_label, len(rows) - label_counts[majority_label]
    splits = []
    for feature in range(
        len(rows[0][0]) if len(rows) >= min_split and node < 2**30 else 0
    ):
        values = sorted({feature_vector[feature] for feature_vector, _ in rows})
        for low, high in zip(values, values[1:]):
            children = [
                [row for row in rows if (row[0][feature] > low) == is_right]
                for is_right in (False, True)
            ]
            if min(map(len, children)) >= min_leaf:
                gain = _gini_impurity(rows) - sum(
                    len(child) * _gini_impurity(child) for child in children
                ) / len(rows)
                splits.append((gain, feature, (low + high) / 2, children))
    best_gain = max((split[0] for split in splits), default=0)
    if best_gain <= 1e-12:
        return {node: (None, None, *node_stats)}
    _, feature, threshold, (left, right) = next(
        split for split in splits if split[0] >= best_gain - 1e-12
    )
    subtrees = build_gini_tree(left, min_split, min_leaf, 2 * node) | build_gini_tree(
        right, min_split, min_leaf, 2 * node + 1
    )
    return {node: (feature, threshold, *node_stats)} | subtrees


def get_pruned_leaves(
    tree: dict[int, tuple], max_depth: int, log10_complexity: float, node: int = 1
) -> list[int]:
    """Return the leaves of a ``build_gini_tree`` result after cost-complexity pruning."""

    def compute_cost(leaves: list[int]) -> float:
        return sum(
            tree[leaf][-1] + 10**log10_complexity * tree[1][-1] for leaf in leaves
        )

    if tree[node][0] is None or node >= 2**max_depth:
        return [node]
    subtree_leaves = [
        leaf
        for branch in (0, 1)
        for leaf in get_pruned_leaves(
            tree, max_depth, log10_complexity, 2 * node + branch
        )
    ]
    return (
        subtree_leaves
        if compute_cost(subtree_leaves) < compute_cost([node]) - 1e-9
        else [node]
    )


def find_leaf(
    tree: dict[int, tuple], feature_vector: Sequence[int], leaves: Sequence[int] = ()
) -> int:
    node = 1
    while node not in leaves and tree[node][0] is not None:
        node = 2 * node + (feature_vector[tree[node][0]] > tree[node][1])
    return node


def build_complaint_tree(data_dir: str) -> tuple:
    """Return the selected predictors, each record's features and label, and the unpruned tree, without using Spark."""
    variance_rows = run_sql(features.NEAR_ZERO_VARIANCE_SQL, data_dir)[1]
    terms = sorted(row[0] for row in variance_rows if row[0].startswith("term="))
    selected_predictors = sorted(row[0] for row in variance_rows if not row[-1])
    records = {}
    for record_id, product, *categories, term_counts in run_sql(
        features.TRAINING_FEATURES_SQL, data_dir
    )[1]:
        values = dict(zip(terms, term_counts))
        values |= {
            f"{name}={level}": 1
            for name, level in zip(ColumnRoles().categories, categories)
            if level is not None
        }
        records[record_id] = [
            values.get(predictor, 0) for predictor in selected_predictors
        ], product
    return selected_predictors, records, build_gini_tree(list(records.values()))

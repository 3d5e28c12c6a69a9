"""Test decision tree training, pruning and tuning against brute-force reference trees."""

import random

import pytest
from tallygrove.models.growing import grow_trees
from tallygrove.models.pruning import Pruning, pruning_path
from tallygrove.models.splitting import StoppingCriteria, TreePlan
from tallygrove.plans import models
from tests import brute_force
from tests.comparing import assert_rows, collect_plans_concurrently


def create_examples_df(spark, rows):
    keyed_rows = [
        (key, key % 3 + 1, label, values) for key, (values, label) in enumerate(rows)
    ]
    return spark.createDataFrame(
        keyed_rows, "key long, fold int, label int, features array<int>"
    )


@pytest.fixture(scope="module")
def noisy_rows() -> list[tuple]:
    """Return rows with noisy labels and edge-case features: duplicate, constant, always nonzero and very large."""
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        a = rng.choice([0, 0, 1, 2, 5])
        b = rng.randint(0, 1)
        values = [a, a, 0, rng.randint(3, 9), b, rng.choice([0, 0, 300, 70_000])]
        rows.append((values, rng.randint(0, 2) if rng.random() < 0.3 else (a + b) % 3))
    return rows


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    plans = (
        models.decision_tree_nodes,
        models.tree_pruning_path,
        models.decision_tree,
        models.pruned_tree_rules,
    )
    return collect_plans_concurrently(spark, data_dir, *plans)


@pytest.fixture(scope="module")
def by_brute_force(data_dir) -> tuple:
    return brute_force.build_complaint_tree(data_dir)


@pytest.mark.parametrize(
    "branch_rows",
    [0, 100, 10_000],
    ids=["all_by_histograms", "both_phases", "root_only"],
)
def test_tree_matches_brute_force_for_any_phase_threshold(
    spark, noisy_rows, branch_rows
):
    nodes_df = grow_trees(
        create_examples_df(spark, noisy_rows),
        3,
        {0: TreePlan(tuple(range(6)))},
        StoppingCriteria(),
        branch_rows,
    )
    actual = {
        row.node: (row.feature, row.threshold, sum(row.counts))
        for row in nodes_df.collect()
    }
    assert actual == {
        node: (
            (-1, 0.0, row_count) if feature is None else (feature, threshold, row_count)
        )
        for node, (feature, threshold, row_count, _, _) in brute_force.build_gini_tree(
            noisy_rows
        ).items()
    }


def test_random_trees_do_not_depend_on_partitioning_or_phases(spark, noisy_rows):
    plans = {
        tree_id: TreePlan((0, 2, 3, 4, 5), held_out=2, mtry=2, seed=tree_id)
        for tree_id in range(4)
    }
    examples_df = create_examples_df(spark, noisy_rows)
    criteria = StoppingCriteria(min_split=8, min_leaf=4)
    baseline = grow_trees(examples_df.coalesce(1), 3, plans, criteria).collect()
    assert_rows(
        grow_trees(examples_df.repartition(5), 3, plans, criteria, branch_rows=60),
        baseline,
    )
    assert {row.feature for row in baseline} == {-1, 0, 3, 4, 5}
    assert min(sum(row.counts) for row in baseline) == 4
    assert len({tuple(row.counts) for row in baseline if row.node == 1}) == 4


def test_degenerate_tree_stops_at_depth_30_and_is_pruned_across_depth_bands(spark):
    rows = [
        ([int(feature == step) for feature in range(40)], 1)
        for step in range(40)
        for _ in range(47 - step)
    ]
    rows += [([0] * 40, 0)] * 2000
    expected = brute_force.build_gini_tree(rows)
    nodes_df = grow_trees(
        create_examples_df(spark, rows),
        2,
        {0: TreePlan(tuple(range(40)))},
        StoppingCriteria(),
    )
    assert max(expected).bit_length() == 31
    assert_rows(nodes_df.select("node"), [(node,) for node in expected])

    settings = [
        Pruning(depth, complexity)
        for depth in (0, 14, 15, 16, 30)
        for complexity in (-10.0, -1.62, -1.5)
    ]
    pruned_leaves = [
        (setting, brute_force.get_pruned_leaves(expected, *setting))
        for setting in settings
    ]
    assert_rows(
        pruning_path(nodes_df, expected[1][-1], settings),
        [
            (*setting, len(leaves), sum(expected[leaf][-1] for leaf in leaves))
            for setting, leaves in pruned_leaves
        ],
    )


def test_decision_tree_nodes_match_brute_force(results, by_brute_force):
    predictors, _, tree = by_brute_force
    assert_rows(
        results[models.decision_tree_nodes],
        [
            (
                node,
                node.bit_length() - 1,
                None if feature is None else predictors[feature],
                *node_stats,
            )
            for node, (feature, *node_stats) in tree.items()
        ],
    )


def test_pruning_path(results, by_brute_force):
    _, records, tree = by_brute_force
    expected = []
    for depth in (1, 4, 8, 11, 15, 30):
        for complexity in (-10.0, -7.75, -5.5, -3.25, -2.0, -1.0):
            leaves = brute_force.get_pruned_leaves(tree, depth, complexity)
            errors = sum(tree[leaf][-1] for leaf in leaves)
            expected.append(
                (depth, complexity, len(leaves), errors, 1 - errors / len(records))
            )
    assert_rows(results[models.tree_pruning_path], expected)


def test_pruned_tree_predictions(results, by_brute_force):
    _, records, tree = by_brute_force
    leaves = brute_force.get_pruned_leaves(tree, 30, -2)
    leaf_by_key = {
        key: brute_force.find_leaf(tree, values, leaves)
        for key, (values, _) in records.items()
    }
    expected = [
        (key, records[key][1], leaf, tree[leaf][3]) for key, leaf in leaf_by_key.items()
    ]
    assert_rows(results[models.decision_tree], expected)
    rules = [
        (row.node, row.predictor is None, row.node_rows)
        for row in results[models.pruned_tree_rules]
    ]
    retained_nodes = {
        leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())
    }
    assert_rows(
        rules, [(node, node in leaves, tree[node][2]) for node in retained_nodes]
    )


def test_tuning_prefers_deeper_trees_to_stumps(spark, medium_dir):
    summary = models.tune_tree(spark, medium_dir).collect()
    assert len({row[:3] for row in summary}) == len(summary) == 50
    assert all(
        row.folds == 10 and 0 <= row.mean <= 1 and row.std_err > 0 for row in summary
    )
    accuracies = [
        (row.mean, row.max_depth) for row in summary if row.metric == "accuracy"
    ]
    best_accuracy = max(accuracies)[0]
    assert 0.72 <= best_accuracy <= 0.92
    assert all(best_accuracy >= mean + 0.05 for mean, depth in accuracies if depth == 1)

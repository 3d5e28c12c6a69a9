import random
from collections import Counter, defaultdict
from statistics import correlation, fmean

import pytest
from pyspark.sql.functions import col, desc

from tallygrove.jobs.experiments import report_sampling_distribution
from tallygrove.operators.histograms import histogram, normal_curve
from tallygrove.operators.metrics import hand_till_auc, summarize_folds
from tallygrove.operators.normality import SortedValues
from tallygrove.operators.sampling import fold_number, random_samples
from tallygrove.plans import evaluation, experiments, sql_parts
from tallygrove.sources.tables import table_path
from tallygrove.sources.versioned import VersionedTable, read_output
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, run_sql


def means_by_experiment(data_dir: str) -> dict[str, list[float]]:
    means = defaultdict(list)
    for experiment, _, mean in run_sql(experiments.SAMPLE_MEANS_SQL, data_dir)[1]:
        means[experiment].append(mean)
    return means


def make_sorted_values(spark, groups: dict) -> SortedValues:
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return SortedValues(
        spark.createDataFrame(rows, "name string, x double"), "x", ["name"]
    )


def test_normality_tests_match_known_values(spark):
    # The last group contains the eleven weights from the example in Shapiro and Wilk (1965).
    groups = {
        "five": [1, 2, 3, 4, 5],
        "three": [1, 2, 4],
        "men": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
    }
    values = make_sorted_values(spark, groups)
    ks = {row.name: row.statistic for row in values.kolmogorov_smirnov().collect()}
    shapiro = {
        row.name: (row.statistic, row.p_value)
        for row in values.shapiro_wilk().collect()
    }
    assert ks["five"] == pytest.approx(0.136455, abs=1e-6)
    assert shapiro["three"] == pytest.approx((0.964286, 0.636887), abs=1e-6)
    assert shapiro["men"] == pytest.approx((0.7888, 0.0067), abs=1e-4)


def test_normality_tests_match_brute_force_across_sample_sizes(spark, either_size):
    rng = random.Random(3)
    groups = {
        f"normal {n}": [rng.gauss(1e4, 2) for _ in range(n)]
        for n in (1, 2, 3, 4, 5, 6, 11, 12, 200, 5001)
    }
    groups |= {
        "skewed": [rng.expovariate(1) for _ in range(2000)],
        "tied": [0] * 30 + [1] * 3,
        "flat": [2] * 9,
    }
    values = make_sorted_values(spark, groups)
    assert_rows(
        values.shapiro_wilk(),
        [(name, len(x), *brute_force.shapiro_wilk(x)) for name, x in groups.items()],
    )
    assert_rows(
        values.kolmogorov_smirnov(),
        [
            (name, len(x), *brute_force.kolmogorov_smirnov(x))
            for name, x in groups.items()
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_normality_plans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    means = means_by_experiment(data_dir).items()
    assert_rows(
        experiments.qq_normal(spark, data_dir),
        [(name, *point) for name, x in means for point in brute_force.qq_points(x)],
    )
    assert_rows(
        experiments.ks_normality(spark, data_dir),
        [(name, len(x), *brute_force.kolmogorov_smirnov(x)) for name, x in means],
    )
    assert_rows(
        experiments.shapiro_normality(spark, data_dir),
        [(name, len(x), *brute_force.shapiro_wilk(x)) for name, x in means],
    )


def test_sampling_report_writes_every_table_once(spark, awkward_dir, tmp_path):
    inputs = [table_path(awkward_dir, name) for name in ("sample_draws", "experiments")]
    output = str(tmp_path)
    means = means_by_experiment(awkward_dir)
    columns, moments = run_sql(
        f"WITH {sql_parts.MOMENTS_CTE} SELECT * REPLACE (samples::DOUBLE AS samples) FROM moments",
        awkward_dir,
    )
    expected = []
    for name, *values in moments:
        expected += [
            (name, stat, value) for (stat, _), value in zip(columns[1:], values)
        ]
        for stat, test in (
            ("shapiro_p", brute_force.shapiro_wilk),
            ("ks_p", brute_force.kolmogorov_smirnov),
        ):
            expected.append(
                (name, stat, test(means[name])[1] if name in means else None)
            )

    for _ in range(2):
        assert_rows(report_sampling_distribution(spark, *inputs, output), expected)
    versions = {
        table.name: VersionedTable(spark, str(table)).commit().version
        for table in tmp_path.iterdir()
    }
    assert versions == dict.fromkeys(
        [
            "sample_means",
            "moments",
            "normality_tests",
            "histogram",
            "normal_curve",
            "qq_points",
        ],
        1,
    )
    assert_matches_sql(
        read_output(spark, output, "histogram"),
        experiments.SAMPLE_MEAN_HISTOGRAM_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        read_output(spark, output, "normal_curve"),
        experiments.NORMAL_OVERLAY_SQL,
        awkward_dir,
    )


def test_bins_are_right_closed_and_first_bin_includes_lower_edge(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (2,), (3,)], "x int")
    assert_rows(
        histogram(df, "x", bins=3).select("lower_edge", "upper_edge", "frequency"),
        [(0.0, 1.0, 3), (1.0, 2.0, 1), (2.0, 3.0, 1)],
    )
    assert_rows(
        normal_curve(df, "x", bins=3, points=3).select("point", "x"),
        [(1, 0.0), (2, 1.5), (3, 3.0)],
    )


def test_random_samples_are_disjoint_complete_and_deterministic(
    spark, awkward_dir, either_size
):
    finite_draws_sql = "SELECT draw_id, experiment, draw_value FROM sample_draws WHERE isfinite(draw_value)"
    draws = run_sql(finite_draws_sql, awkward_dir)[1]
    draw_values = {(experiment, draw_id): value for draw_id, experiment, value in draws}
    samples = experiments.random_sample_means(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in samples) == sorted(
        (name, i + 1)
        for name, count in Counter(row[1] for row in draws).items()
        for i in range(count // 40)
    )
    assert len({draw_id for row in samples for draw_id in row.draw_ids}) == 40 * len(
        samples
    )
    for row in samples:
        assert row.draw_ids == sorted(row.draw_ids)
        assert row.sample_mean == pytest.approx(
            fmean(draw_values[row.experiment, draw_id] for draw_id in row.draw_ids)
        )

    reordered_df = spark.createDataFrame(
        draws[::-1], "draw_id long, experiment string, x double"
    ).repartition(3)
    assert_rows(random_samples(reordered_df, "draw_id", "x", ["experiment"]), samples)


def test_random_samples_are_independent_of_id_order(spark):
    samples = random_samples(
        spark.range(20_000).withColumn("x", col("id") * 1.0), "id", "x"
    ).collect()
    assert (
        abs(
            correlation(
                [row.sample_no for row in samples], [row.sample_mean for row in samples]
            )
        )
        < 0.15
    )
    assert min(row.members[-1] - row.members[0] for row in samples) > 10_000


@pytest.mark.parametrize("rows", [0, 1, 7, 10, 23, 200_003])
def test_fold_sizes_differ_by_at_most_one(spark, rows):
    keys_df = spark.range(-5, rows - 5)
    sizes = dict(keys_df.groupBy(fold_number(keys_df, "id", 10)).count().collect())
    assert sizes == Counter(n % 10 + 1 for n in range(rows))


def test_folds_depend_on_seed_and_keys_only(spark):
    def assign_folds(df, seed):
        return dict(df.select("id", fold_number(df, "id", 10, seed)).collect())

    keys_df = spark.range(2000)
    fold_by_key = assign_folds(keys_df, 1234)
    assert assign_folds(keys_df.orderBy(desc("id")).repartition(5), 1234) == fold_by_key
    assert (
        0.05
        < fmean(
            fold_by_key[key] == fold
            for key, fold in assign_folds(keys_df, 1235).items()
        )
        < 0.15
    )
    assert abs(correlation(list(fold_by_key), list(fold_by_key.values()))) < 0.1


def test_kfold_split_covers_all_labelled_rows(spark, awkward_dir):
    folds_df = evaluation.kfold_split(spark, awkward_dir)
    assert_matches_sql(
        folds_df.select("record_id", "product"),
        "SELECT record_id, product FROM training_complaints WHERE product IS NOT NULL",
        awkward_dir,
    )
    sizes = Counter((row.fold, row.fold_size) for row in folds_df.collect())
    assert sorted(fold for fold, _ in sizes) == list(range(1, 11))
    assert all(
        reported_size == actual_size
        for (_, reported_size), actual_size in sizes.items()
    )


def test_auc_equals_fraction_of_concordant_pairs(spark, either_size):
    rng = random.Random(5)
    classes = ["a", "b", "c", "never"]
    rows = [
        (
            rng.choice("aabc"),
            "a",
            [rng.randint(0, 6) / 6 for _ in classes],
            rng.randint(1, 3),
        )
        for _ in range(90)
    ]
    class_scores = {
        label: [
            scores
            for truth, _, scores, weight in rows
            if truth == label
            for _ in range(weight)
        ]
        for label in "abc"
    }
    expected = fmean(
        fmean(
            (pos[i] > neg[i]) + (pos[i] == neg[i]) / 2
            for pos in class_scores[label]
            for neg in class_scores[other]
        )
        for i, label in enumerate("abc")
        for other in "abc".replace(label, "")
    )
    predictions_df = spark.createDataFrame(
        rows, "truth string, predicted string, scores array<double>, weight long"
    )
    assert_rows(
        hand_till_auc(predictions_df, classes),
        [(sum(row[-1] for row in rows), 3, expected)],
    )


def test_standard_error_excludes_folds_with_null_metric(spark):
    metrics_df = spark.createDataFrame(
        [("accuracy", value) for value in (0.8, 0.9, 1.0, None)],
        "metric string, value double",
    )
    assert_rows(summarize_folds(metrics_df, []), [("accuracy", 3, 0.9, 0.1 / 3**0.5)])

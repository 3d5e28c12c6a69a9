"""Queries for the sampling study: sample means, their moments and their distribution."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.analyses import experiments as study
from tallygrove.cluster import materialize, new_scratch_path
from tallygrove.jobs.experiments import report_sampling_distribution
from tallygrove.operators.histograms import histogram
from tallygrove.operators.sampling import random_samples
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table, table_path

_MEAN_VALUES_CTE = (
    f"{sql.MEANS_CTE}, vals AS (SELECT experiment, sample_mean AS x FROM means)"
)


def _build_bin_params_cte(num_bins_expr: str) -> str:
    return f"""shapes AS (
    SELECT *, power * CASE WHEN c <= 1.4 THEN 1 WHEN c <= 2.8 THEN 2 WHEN c <= 7 THEN 5 ELSE 10 END AS width
    FROM (SELECT *, (high - low) / {num_bins_expr} AS wanted, 10 ^ floor(log10(wanted)) AS power, round(wanted / power, 9) AS c
          FROM (SELECT experiment, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS mean, stddev(x) AS sd
                FROM vals GROUP BY experiment HAVING high - low >= 1e-9)))"""


_BIN_COUNTS_SQL = """
    SELECT experiment, (edge - first_edge)::INT AS bin, (edge - 1) * width AS lower_edge, edge * width AS upper_edge,
           (edge - 0.5) * width AS midpoint, frequency, frequency / (n * width) AS density
    FROM (SELECT *, (SELECT count(*) FROM vals v WHERE v.experiment = e.experiment AND x / width <= edge + 1e-7
                     AND (x / width > edge - 1 + 1e-7 OR edge = first_edge + 1)) AS frequency
          FROM (SELECT *, unnest(generate_series(first_edge + 1, ceil(high / width - 1e-7)::BIGINT)) AS edge
                FROM (SELECT *, floor(low / width + 1e-7)::BIGINT AS first_edge FROM shapes)) e)"""


def sample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each sample that has exactly 40 finite draws."""
    return study.compute_sample_means(read_table(spark, data_dir, "sample_draws"))


SAMPLE_MEANS_SQL = f"WITH {sql.MEANS_CTE} SELECT * FROM means"


def _materialize_sample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sample means so that analyses reading them twice see identical floating-point values."""
    return materialize(sample_means(spark, data_dir))


def moment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and theoretical mean and variance of sample means per experiment, to three decimals."""
    experiments_df = read_table(spark, data_dir, "experiments")
    return study.round_moments(
        study.compare_moments(sample_means(spark, data_dir), experiments_df)
    )


MOMENT_COMPARISON_SQL = f"""WITH {sql.MOMENTS_CTE}
    SELECT experiment, samples, round_even(round(COLUMNS('mean|variance') * 1000, 6), 0) / 1000 FROM moments"""


def moment_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running mean and variance of sample means against theoretical values as the sample count doubles."""
    return study.compute_convergence(
        sample_means(spark, data_dir), read_table(spark, data_dir, "experiments")
    )


MOMENT_CONVERGENCE_SQL = f"""WITH {sql.MEANS_CTE}, {sql.THEORETICAL_MOMENTS_CTE}
    SELECT * FROM (
        SELECT experiment, row_number() OVER so_far AS samples, avg(sample_mean) OVER so_far AS running_mean,
               var_samp(sample_mean) OVER so_far AS running_variance
        FROM means WINDOW so_far AS (PARTITION BY experiment ORDER BY sample_id)
        QUALIFY samples >= 2 AND (bit_count(samples) = 1 OR samples = count(*) OVER (PARTITION BY experiment)))
    LEFT JOIN theory USING (experiment)"""


def sample_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each experiment's sample means with about 20 equal-width bins."""
    return study.compute_mean_histogram(_materialize_sample_means(spark, data_dir))


SAMPLE_MEAN_HISTOGRAM_SQL = (
    f"WITH {_MEAN_VALUES_CTE}, {_build_bin_params_cte('20')} {_BIN_COUNTS_SQL}"
)


def draw_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each experiment's raw draws, using Sturges' rule for the target bin count."""
    return histogram(
        read_table(spark, data_dir, "sample_draws"), "draw_value", ["experiment"]
    )


DRAW_HISTOGRAM_SQL = f"""
    WITH vals AS (SELECT experiment, draw_value AS x FROM sample_draws WHERE isfinite(draw_value)),
    {_build_bin_params_cte("ceil(log2(n) + 1)")} {_BIN_COUNTS_SQL}"""


def normal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal curve to the sample means and scale it to their histogram counts."""
    return study.compute_mean_normal_curve(sample_means(spark, data_dir))


NORMAL_OVERLAY_SQL = f"""WITH {_MEAN_VALUES_CTE}, {_build_bin_params_cte("20")}
    SELECT experiment, point, low + (high - low) * (point - 1) / (n - 1) AS x,
           n * width * exp(-(((x - mean) / sd) ^ 2) / 2) / (sd * sqrt(2 * pi())) AS expected_count
    FROM (SELECT *, unnest(generate_series(1, n)) AS point FROM shapes)"""


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal QQ plot points for the sample means, with a quartile line and a 95% confidence envelope."""
    return study.sort_sample_means(
        _materialize_sample_means(spark, data_dir)
    ).qq_points()


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov normality test on each experiment's sample means."""
    return study.sort_sample_means(
        _materialize_sample_means(spark, data_dir)
    ).kolmogorov_smirnov()


def shapiro_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each experiment's sample means."""
    return study.sort_sample_means(
        _materialize_sample_means(spark, data_dir)
    ).shapiro_wilk()


def random_sample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each experiment's draws into disjoint random samples of 40 and compute their means."""
    samples_df = random_samples(
        read_table(spark, data_dir, "sample_draws"),
        "draw_id",
        "draw_value",
        ["experiment"],
    )
    return samples_df.withColumnRenamed("members", "draw_ids")


def sampling_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return each experiment's moments and p-values, one row per statistic."""
    draws_path = table_path(data_dir, "sample_draws")
    experiments_path = table_path(data_dir, "experiments")
    return report_sampling_distribution(
        spark, draws_path, experiments_path, new_scratch_path(spark, "sampling-report")
    )

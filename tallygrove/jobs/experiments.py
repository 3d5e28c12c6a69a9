"""Build the sampling distribution report tables from raw draws."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallygrove.analyses import experiments as study
from tallygrove.jobs.output import ResumableStages
from tallygrove.operators.columns import pivot_wide, stack_tables
from tallygrove.operators.sampling import SAMPLE_SIZE
from tallygrove.sources.tables import read_parquet


def report_sampling_distribution(
    spark: SparkSession,
    draws: str,
    experiments: str,
    output: str,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write the sample means, their moments, normality tests, histogram, normal curve and QQ points.

    Returns the summary statistics as ``(experiment, stat, stat_value)``. Reruns skip finished stages.
    """
    stages = ResumableStages(spark, output, [draws, experiments], sample_size)
    experiments_df = read_parquet(spark, experiments, "experiments")
    means_df = stages.table(
        "sample_means",
        lambda: study.compute_sample_means(
            read_parquet(spark, draws, "sample_draws"), sample_size
        ),
    )
    get_sorted_means = cache(lambda: study.sort_sample_means(means_df))
    report_tables = stages.tables(
        moments=lambda: study.compare_moments(means_df, experiments_df, sample_size),
        histogram=lambda: study.compute_mean_histogram(means_df),
        normal_curve=lambda: study.compute_mean_normal_curve(means_df),
        qq_points=lambda: get_sorted_means().qq_points(),
        normality_tests=lambda: stack_tables(
            {
                "shapiro": get_sorted_means().shapiro_wilk(),
                "ks": get_sorted_means().kolmogorov_smirnov(),
            },
            "test",
        ),
    )
    p_values_df = pivot_wide(
        report_tables["normality_tests"],
        ["experiment"],
        "test",
        "p_value",
        ["shapiro", "ks"],
        fill=None,
    )
    summary_df = report_tables["moments"].join(
        p_values_df.toDF("experiment", "shapiro_p", "ks_p"), "experiment", "left"
    )
    return summary_df.unpivot("experiment", None, "stat", "stat_value")

"""Sampling study: compare sample means with the predictions of the central limit theorem."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, var_samp, when

from tallygrove.functions.numbers import is_finite, round_even
from tallygrove.operators.columns import map_columns
from tallygrove.operators.histograms import histogram, normal_curve
from tallygrove.operators.normality import SortedValues
from tallygrove.operators.sampling import (
    SAMPLE_SIZE,
    complete_sample_means,
    running_moments,
)

BINS = 20
MOMENT_COLUMNS = (
    "population_mean",
    "sample_mean",
    "theoretical_variance",
    "actual_variance",
)


def compute_sample_means(draws: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return ``(experiment, sample_id, sample_mean)`` for each complete sample."""
    return complete_sample_means(
        draws, ["experiment", "sample_id"], "draw_value", sample_size
    )


def compute_expected_moments(
    experiments: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Compute the theoretical mean and variance of the sample mean, or null if the distribution is underspecified."""
    distribution, rate, low, high = map(
        col, ("distribution", "rate", "lower_bound", "upper_bound")
    )
    is_exponential = (distribution == "exponential") & is_finite(rate) & (rate > 0)
    is_uniform = (distribution == "uniform") & is_finite(low) & is_finite(high)
    mean = when(is_exponential, 1 / rate).when(is_uniform, (low + high) / 2)
    variance = when(is_exponential, F.pow(1 / rate, 2)).when(
        is_uniform, F.pow(high - low, 2) / 12
    )
    return experiments.select(
        "experiment",
        mean.alias("population_mean"),
        (variance / sample_size).alias("theoretical_variance"),
    )


def compare_moments(
    means: DataFrame, experiments: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return one row per listed experiment with its ``samples`` count and the four ``MOMENT_COLUMNS``."""
    observed_df = means.groupBy("experiment").agg(
        count("*").alias("samples"),
        avg("sample_mean").alias("sample_mean"),
        var_samp("sample_mean").alias("actual_variance"),
    )
    joined_df = compute_expected_moments(experiments, sample_size).join(
        observed_df, "experiment", "left"
    )
    return joined_df.select(
        "experiment", coalesce("samples", lit(0)).alias("samples"), *MOMENT_COLUMNS
    )


def round_moments(moments: DataFrame, digits: int = 3) -> DataFrame:
    return map_columns(
        moments, MOMENT_COLUMNS, lambda column: round_even(column, digits)
    )


def compute_convergence(
    means: DataFrame, experiments: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Compute the moments of the first 2, 4, 8, ... sample means and join them to the expected moments."""
    running_df = running_moments(means, "sample_mean", "sample_id", ["experiment"])
    return running_df.join(
        compute_expected_moments(experiments, sample_size), "experiment", "left"
    )


def compute_mean_histogram(means: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(means, "sample_mean", ["experiment"], bins)


def compute_mean_normal_curve(means: DataFrame, bins: int = BINS) -> DataFrame:
    return normal_curve(means, "sample_mean", ["experiment"], bins)


def sort_sample_means(means: DataFrame) -> SortedValues:
    return SortedValues(means, "sample_mean", ["experiment"])

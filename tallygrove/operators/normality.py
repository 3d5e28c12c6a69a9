"""Per-group normality diagnostics: QQ plot points and the Kolmogorov-Smirnov and Shapiro-Wilk tests."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    stddev_samp,
    var_pop,
    when,
)

from tallygrove.functions.normal import normal_cdf, normal_density, normal_quantile
from tallygrove.functions.numbers import evaluate_polynomial
from tallygrove.operators.histograms import MIN_RANGE, select_finite_values
from tallygrove.operators.joins import attach
from tallygrove.operators.quantiles import interpolated_quantile
from tallygrove.operators.ranking import number_rows_within

ENVELOPE_Z = 1.959964
SMALLEST_P_VALUE = 1e-10
SHAPIRO_P_VALUE_LIMIT = 5000

# Polynomial coefficients from Royston (1995), algorithm AS R94, constant term first.
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_NEXT_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_SAMPLE_BOUND = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -6.714e-4)
_SMALL_SAMPLE_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


class SortedValues:
    """Each group's finite values in ascending order. All three analyses share one distributed sort."""

    def __init__(self, rows: DataFrame, value: str, by: Sequence[str] = ()):
        self._value, self._by = value, list(by)
        self._rows = select_finite_values(rows, value, by)
        self._ranked = number_rows_within(self._rows, by, [value], "rank", "samples")

    def qq_points(self) -> DataFrame:
        """Return each value with its normal quantile ``z``, the quartile line and a 95% confidence band."""
        value = col(self._value)
        rank = col("rank")
        n = col("samples")
        q1, q3 = (interpolated_quantile(p, value, rank, n) for p in (0.25, 0.75))
        line_params = self._ranked.groupBy(*self._by).agg(
            ((q1 + q3) / 2).alias("_centre"),
            ((q3 - q1) / (2 * NormalDist().inv_cdf(0.75))).alias("_slope"),
        )
        offset = when(n <= 10, 0.375).otherwise(0.5)
        p = col("_p")
        z = col("z")
        slope = col("_slope")
        line = col("_centre") + slope * z
        margin = ENVELOPE_Z * slope * sqrt(p * (1 - p) / n) / normal_density(z)
        return (
            attach(self._ranked, line_params, self._by)
            .withColumn("_p", (rank - offset) / (n + 1 - 2 * offset))
            .withColumn("z", normal_quantile("_p"))
            .withColumns(
                {"line": line, "band_low": line - margin, "band_high": line + margin}
            )
            .select(
                *self._by, "rank", self._value, "z", "line", "band_low", "band_high"
            )
        )

    def kolmogorov_smirnov(self) -> DataFrame:
        """Run the two-sided KS test against a normal distribution with the group's mean and standard deviation.

        The p-value is asymptotic. It ignores that the parameters were estimated from the same values,
        which makes it too large (Lilliefors 1967).
        """
        value = col(self._value)
        rank = col("rank")
        n = col("samples")
        normal_params = self._rows.groupBy(*self._by).agg(
            avg(value).alias("_mean"),
            when(self._varies(), stddev_samp(value)).alias("_sd"),
        )
        cdf = col("_area")
        ks_statistics = (
            attach(self._ranked, normal_params, self._by)
            .withColumn("_z", (value - col("_mean")) / col("_sd"))
            .withColumn("_area", normal_cdf("_z"))
            .groupBy(*self._by, "samples")
            .agg(
                F.max(greatest(rank / n - cdf, cdf - (rank - 1) / n)).alias("statistic")
            )
        )
        return self._test_result(
            ks_statistics.withColumn(
                "p_value", _kolmogorov_tail(sqrt(n) * col("statistic"))
            )
        )

    def shapiro_wilk(self) -> DataFrame:
        """Run the Shapiro-Wilk test using Royston's approximation. The p-value is valid for 3 to 5,000 values."""
        value = col(self._value)
        rank = col("rank")
        n = col("samples")
        score = col("_score")
        # Weights are proportional to the normal scores, except for the outermost one or two pairs.
        rank_from_end = least(rank, n + 1 - rank)
        tail_pairs = {
            "_outermost": rank_from_end == 1,
            "_next": (rank_from_end == 2) & (n > 5),
        }
        inner_score = when(
            tail_pairs["_outermost"] | tail_pairs["_next"], 0.0
        ).otherwise(score)
        sums = (
            self._ranked.withColumn("_p", (rank - 0.375) / (n + 0.25))
            .withColumn("_score", normal_quantile("_p"))
            .groupBy(*self._by, "samples")
            .agg(
                when(self._varies() & (n >= 3), var_pop(value) * n).alias("_squares"),
                sqrt(F.sum(score * score)).alias("_norm"),
                F.sum(inner_score * inner_score).alias("_inner_squares"),
                (covar_pop(inner_score, value) * n).alias("_inner_product"),
                *[
                    F.max(when(in_pair, score)).alias(f"{pair}_score")
                    for pair, in_pair in tail_pairs.items()
                ],
                *[
                    F.sum(when(in_pair, signum(score) * value)).alias(f"{pair}_gap")
                    for pair, in_pair in tail_pairs.items()
                ],
            )
        )
        results = (
            sums.withColumn("statistic", _shapiro_statistic(n))
            .withColumn("_z", -_shapiro_deviate(col("statistic"), n))
            .withColumn(
                "p_value", _shapiro_p_value(col("statistic"), normal_cdf("_z"), n)
            )
        )
        return self._test_result(results)

    def _varies(self) -> Column:
        return F.max(self._value) - F.min(self._value) >= MIN_RANGE

    def _test_result(self, results: DataFrame) -> DataFrame:
        p = col("p_value")
        clamped_p = when(p < SMALLEST_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)
        return results.select(
            *self._by, "samples", "statistic", clamped_p.alias("p_value")
        )


def _kolmogorov_tail(x: Column) -> Column:
    """Evaluate the Kolmogorov survival function at ``x``. Five terms suffice for each series on its side of 1."""
    x_squared = x * x
    terms = range(1, 6)
    alternating = sum(
        2.0 * (-1) ** (k - 1) * exp(-2.0 * k * k * x_squared) for k in terms
    )
    theta = sum(exp(-(((2 * k - 1) * math.pi) ** 2) / 8 / x_squared) for k in terms)
    return when(x >= 1, alternating).otherwise(1 - math.sqrt(2 * math.pi) / x * theta)


def _shapiro_statistic(n: Column) -> Column:
    def compute_tail_weight(pair: str, coeffs: Sequence[float]) -> Column:
        return col(f"{pair}_score") / col("_norm") + evaluate_polynomial(
            "1 / sqrt(samples)", coeffs
        )

    outermost_weight = when(n == 3, math.sqrt(0.5)).otherwise(
        compute_tail_weight("_outermost", _OUTERMOST_WEIGHT_COEFFS)
    )
    next_weight = when(
        n > 5, compute_tail_weight("_next", _NEXT_WEIGHT_COEFFS)
    ).otherwise(0.0)
    inner_norm_squared = 1 - 2 * F.pow(outermost_weight, 2) - 2 * F.pow(next_weight, 2)
    inner_scale = when(
        n > 3, sqrt(inner_norm_squared / col("_inner_squares"))
    ).otherwise(0.0)
    weighted_sum = (
        outermost_weight * col("_outermost_gap")
        + next_weight * coalesce("_next_gap", lit(0.0))
        + inner_scale * col("_inner_product")
    )
    return when(
        col("_squares") > 0, least(F.pow(weighted_sum, 2) / col("_squares"), lit(1.0))
    )


def _shapiro_deviate(w: Column, n: Column) -> Column:
    """Transform W to a z-score that is approximately standard normal under the null hypothesis."""
    log_complement = log(1 - w)
    centered_small_n = -log(
        evaluate_polynomial("samples", _SMALL_SAMPLE_BOUND) - log_complement
    ) - evaluate_polynomial("samples", _SMALL_SAMPLE_MEAN)
    centered_large_n = log_complement - evaluate_polynomial(
        "ln(samples)", _LARGE_SAMPLE_MEAN
    )
    return when(
        n <= 11,
        centered_small_n / exp(evaluate_polynomial("samples", _SMALL_SAMPLE_LOG_SD)),
    ).otherwise(
        centered_large_n / exp(evaluate_polynomial("ln(samples)", _LARGE_SAMPLE_LOG_SD))
    )


def _shapiro_p_value(w: Column, tail_probability: Column, n: Column) -> Column:
    return (
        when(w.isNull() | (n > SHAPIRO_P_VALUE_LIMIT), lit(None))
        .when(n == 3, 6 / math.pi * (asin(sqrt(w)) - math.pi / 3))
        .when(w >= 1, 1.0)
        .otherwise(coalesce(tail_probability, lit(0.0)))
    )

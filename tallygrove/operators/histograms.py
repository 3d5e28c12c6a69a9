"""Histograms with bin widths of 1, 2 or 5 times a power of ten, and fitted normal curves to overlay on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    log10,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tallygrove.cluster import materialize
from tallygrove.functions.normal import normal_density
from tallygrove.functions.numbers import is_finite
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import repeat_rows

# Groups with a smaller range are treated as constant and excluded from histograms and statistical tests.
MIN_RANGE = 1e-9
# A value within this many bin widths of an edge is treated as lying on the edge.
EDGE_TOLERANCE = 1e-7


def _bin_width(target_width: Column) -> Column:
    magnitude = F.pow(10.0, floor(log10(target_width)))
    mantissa = F.round(try_divide(target_width, magnitude), 9)
    return magnitude * when(mantissa <= 1.4, 1).when(mantissa <= 2.8, 2).when(
        mantissa <= 7, 5
    ).otherwise(10)


def _distribution_statistics(
    df: DataFrame, value_col: str, group_cols: Sequence[str], bins: int | None
) -> DataFrame:
    """Compute the count, range, mean, standard deviation and bin width of each non-constant group."""
    stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("_n"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        avg(value_col).alias("_mean"),
        stddev_samp(value_col).alias("_sd"),
    )
    value_range = col("_high") - col("_low")
    # Sturges' rule: ceil(log2(n)) + 1. Using the bit length avoids the floating-point error of a logarithm.
    target_bins = length(F.bin(col("_n") - 1)) + 1 if bins is None else lit(bins)
    return stats_df.filter(value_range >= MIN_RANGE).withColumn(
        "_width", _bin_width(value_range / target_bins)
    )


def select_finite_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.select(*group_cols, col(value_col).cast("double")).filter(
        is_finite(col(value_col))
    )


def histogram(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    bins: int | None = None,
) -> DataFrame:
    """Count each group's finite values in approximately ``bins`` equal-width bins, including empty ones.

    By default, the number of bins is derived from the row count. Bins include their upper edge, and the
    first bin also includes its lower edge. ``df`` is scanned twice and never shuffled in full.
    """
    values_df = select_finite_values(df, value_col, group_cols)
    width = col("_width")
    first_edge = col("_first_edge")
    bin_specs_df = materialize(
        _distribution_statistics(values_df, value_col, group_cols, bins)
        .withColumn("_first_edge", floor(col("_low") / width + EDGE_TOLERANCE))
        .drop("_low", "_mean", "_sd")
    )

    def get_bin_index(column: str) -> Column:
        return greatest(
            ceil(col(column) / width - EDGE_TOLERANCE) - first_edge, lit(1)
        ).cast("int")

    spec_cols = [*group_cols, "_n", "_width", "_first_edge"]
    matched_df = (
        Lookup(bin_specs_df, group_cols).attach(values_df).filter(width.isNotNull())
    )
    all_bins_df = bin_specs_df.select(
        *spec_cols, explode(sequence(lit(1), get_bin_index("_high"))).alias("bin")
    )
    counts_df = (
        matched_df.select(
            *spec_cols, get_bin_index(value_col).alias("bin"), lit(1).alias("_hit")
        )
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*spec_cols, "bin")
        .agg(count("_hit").alias("frequency"))
    )
    upper_edge_index = first_edge + col("bin")
    return counts_df.select(
        *group_cols,
        "bin",
        ((upper_edge_index - 1) * width).alias("lower_edge"),
        (upper_edge_index * width).alias("upper_edge"),
        ((upper_edge_index - 0.5) * width).alias("midpoint"),
        "frequency",
        (col("frequency") / (col("_n") * width)).alias("density"),
    )


def normal_curve(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    bins: int | None = None,
    points: int | None = None,
) -> DataFrame:
    """Return the expected counts under a fitted normal distribution, scaled to the bins of ``histogram``.

    The curve is evaluated at ``points`` points from the minimum to the maximum, by default one per input value.
    """
    if points is not None and points < 2:
        raise ValueError("a curve needs at least two points")
    stats_df = _distribution_statistics(
        select_finite_values(df, value_col, group_cols), value_col, group_cols, bins
    )
    stats_df = stats_df.withColumn(
        "_points", col("_n") if points is None else lit(points)
    )
    x = col("_low") + (col("_high") - col("_low")) * (col("point") - 1) / (
        col("_points") - 1
    )
    density = normal_density((x - col("_mean")) / col("_sd")) / col("_sd")
    return repeat_rows(stats_df, group_cols, "_points", "point").select(
        *group_cols,
        "point",
        x.alias("x"),
        (density * col("_width") * col("_n")).alias("expected_count"),
    )

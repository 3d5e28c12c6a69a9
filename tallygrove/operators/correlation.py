"""Pairwise Pearson correlations between numeric columns."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, signum, sqrt, when

from tallygrove.functions.literals import lookup_by_index
from tallygrove.functions.numbers import finite_or_null

VARIANCE_TOLERANCE = 1e-12
# Each task holds about ten dense square matrices, roughly 300 MB at this column count.
MAX_DENSE_COLUMNS = 2_000

_SUMS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def correlation_matrix(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return ``(x, y, r)`` for every ordered pair of ``columns``, using the rows where both are finite.

    ``r`` is null if either column is constant over those rows. Each task aggregates its rows into a few matrices of
    partial sums; one SQL aggregate per pair would be far slower beyond a dozen columns. ``df`` is scanned twice.
    """
    names, num_cols = list(columns), len(columns)
    if num_cols > MAX_DENSE_COLUMNS:
        raise ValueError(
            f"{num_cols:,} columns are too many for a dense matrix: use strong_correlations"
        )
    vectors_df = df.select(
        array(*columns.values()).cast("array<double>").alias("values")
    )
    # Subtracting each column's minimum keeps the sums small, and makes them exactly 0 for a constant column.
    minima_df = (
        vectors_df.select(posexplode("values"))
        .groupBy("pos")
        .agg(F.min(finite_or_null(col("col"))))
    )
    min_by_position = dict(minima_df.collect())
    offsets = np.array(
        [min_by_position.get(position) or 0.0 for position in range(num_cols)]
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            flat_values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            values = flat_values.reshape(batch.num_rows, num_cols) - offsets
            finite_mask = np.isfinite(values)
            values = np.where(finite_mask, values, 0.0)
            finite_mask = finite_mask.astype(float)
            n += finite_mask.T @ finite_mask
            sums += values.T @ finite_mask
            squares += (values * values).T @ finite_mask
            products += values.T @ values
        matrices = [
            *np.indices((num_cols, num_cols)),
            n,
            sums,
            sums.T,
            squares,
            squares.T,
            products,
        ]
        yield pa.record_batch(
            [matrix.ravel() for matrix in matrices], names=["x", "y", *_SUMS]
        )

    schema = "x long, y long, " + ", ".join(f"{name} double" for name in _SUMS)
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (F.sum(name) for name in _SUMS)
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    has_variance = (scaled_var_x > VARIANCE_TOLERANCE * n * sum_xx) & (
        scaled_var_y > VARIANCE_TOLERANCE * n * sum_yy
    )
    pearson = when(
        has_variance,
        (n * sum_xy - sum_x * sum_y) / (sqrt(scaled_var_x) * sqrt(scaled_var_y)),
    )
    pairs_df = (
        vectors_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("x", "y")
        .agg(pearson.alias("r"))
    )

    r = col("r")
    snapped_r = (
        when(F.abs(r) <= VARIANCE_TOLERANCE, 0.0)
        .when(F.abs(r) >= 1 - VARIANCE_TOLERANCE, signum(r))
        .otherwise(r)
    )
    return pairs_df.select(
        lookup_by_index(names, col("x")).alias("x"),
        lookup_by_index(names, col("y")).alias("y"),
        snapped_r.alias("r"),
    )

"""Sampling and cross-validation folds. Seeded key hashes keep results stable across retries and repartitioning."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    shiftright,
    size,
    sort_array,
    var_samp,
    xxhash64,
)

from tallygrove.functions.literals import array_literal
from tallygrove.functions.numbers import is_finite
from tallygrove.operators.ranking import number_rows_at_random, number_rows_within

SEED = 1234
SAMPLE_SIZE = 40

# Right shifts that yield progressively longer hash prefixes for the fold boundary search.
_SHIFTS = (54, 40, 26, 12, 0)


def complete_sample_means(
    df: DataFrame,
    sample_cols: Sequence[str],
    value_col: str,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the ``sample_mean`` of each sample that has exactly ``sample_size`` finite values."""
    samples = df.filter(is_finite(col(value_col))).groupBy(*sample_cols)
    means = samples.agg(
        avg(value_col).alias("sample_mean"), F.count("*").alias("_values")
    )
    return means.filter(col("_values") == sample_size).drop("_values")


def random_samples(
    df: DataFrame,
    key: str,
    value_col: str,
    by: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Split each group's finite values into disjoint random samples: ``(sample_no, members, sample_mean)``.

    Values left over after the last full sample are dropped.
    """
    finite_df = df.select(*by, key, value_col).filter(is_finite(col(value_col)))
    numbered = number_rows_at_random(finite_df, by, key, seed, "_place")
    samples = numbered.groupBy(
        *by, ceil(col("_place") / sample_size).alias("sample_no")
    ).agg(
        sort_array(collect_list(key)).alias("members"),
        avg(value_col).alias("sample_mean"),
    )
    return samples.filter(size("members") == sample_size)


def running_moments(
    df: DataFrame, value_col: str, order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and variance of each group's first 2, 4, 8, ... values, and of the whole group.

    Each value is replicated to every prefix that contains it. Prefix lengths double, so the average fan-out
    is below three.
    """
    numbered = number_rows_within(
        df.select(*by, order_col, value_col), by, [order_col], "_place", "_size"
    )
    row_number = col("_place")
    group_size = col("_size")
    powers_of_two = array_literal([2**power for power in range(1, 63)], "bigint")
    prefix_lengths = array_append(
        F.filter(powers_of_two, lambda n: (n >= row_number) & (n < group_size)),
        group_size,
    )
    return (
        numbered.filter(group_size >= 2)
        .select(*by, value_col, explode(prefix_lengths).alias("samples"))
        .groupBy(*by, "samples")
        .agg(
            avg(value_col).alias("running_mean"),
            var_samp(value_col).alias("running_variance"),
        )
    )


def fold_number(df: DataFrame, key: str, num_folds: int, seed: int = SEED) -> Column:
    """Build an expression assigning the rows of ``df`` to random folds 1..``num_folds``.

    Fold sizes differ by at most one. Each fold is a hash range of the unique ``key``. Only the range boundaries
    have to be computed, so the rows themselves are neither sorted nor shuffled.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    key_hash = xxhash64(lit(seed), key)
    boundaries = _find_fold_boundaries(df.select(key_hash.alias("draw")), num_folds)
    return sum(((key_hash > boundary).cast("int") for boundary in boundaries), lit(1))


class _End(NamedTuple):
    """Search state for a fold boundary.

    ``hashes`` is the number of hashes in ``[low, high]``, and ``place`` is the 1-based rank of the fold's last
    hash among them.
    """

    low: int
    high: int
    place: int
    hashes: int

    @property
    def is_settled(self) -> bool:
        return self.place == self.hashes

    def narrowed(self, buckets: Sequence[tuple[int, int]], shift: int) -> "_End":
        rank = self.place
        for bucket, count in buckets:
            if self.low <= bucket << shift <= self.high:
                if rank <= count:
                    return _End(
                        bucket << shift, ((bucket + 1) << shift) - 1, rank, count
                    )
                rank -= count
        return self


def _find_fold_boundaries(hashes_df: DataFrame, num_folds: int) -> list[int]:
    """Return the inclusive upper hash bound of every fold except the last.

    Hashes are bucketed by their leading bits. A boundary that falls inside a bucket is refined using the next
    bits of that bucket only, so each pass collects at most 2**14 counts per fold.
    """

    def count_buckets(df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(df.groupBy(shiftright("draw", shift)).count().collect())

    buckets = count_buckets(hashes_df, _SHIFTS[0])
    total = sum(count for _, count in buckets)
    boundary_ranks = accumulate(
        total // num_folds + (fold < total % num_folds) for fold in range(num_folds - 1)
    )
    boundaries = [
        _End(-(2**63), 2**63 - 1, rank, total).narrowed(buckets, _SHIFTS[0])
        for rank in boundary_ranks
    ]
    for coarse_shift, fine_shift in pairwise(_SHIFTS):
        if unresolved := [
            boundary.low >> coarse_shift
            for boundary in boundaries
            if not boundary.is_settled
        ]:
            buckets = count_buckets(
                hashes_df.filter(shiftright("draw", coarse_shift).isin(unresolved)),
                fine_shift,
            )
            boundaries = [
                boundary.narrowed(buckets, fine_shift) for boundary in boundaries
            ]
    return [boundary.high for boundary in boundaries]

"""Quantile binning of continuous predictors for learners that split on small integers.

A split only compares a value with a threshold, so each predictor is binned at its quantiles over all rows and
each value is replaced by its bin index. This bounds the size of the class counts that Spark aggregates per node,
regardless of cardinality. Predictors that are already counts are left unchanged, so their splits remain exact.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    posexplode,
    rint,
    size,
    transform,
)

from tallygrove.cluster import collect_bounded, materialize
from tallygrove.functions.literals import array_literal
from tallygrove.functions.numbers import finite_or_null, is_finite
from tallygrove.models.features import MAX_MODEL_ROWS

MAX_BINS = 250
MAX_COUNT = 2**20

_RANK_ERRORS_PER_BIN = 8


@dataclass(frozen=True)
class Bins:
    """Ascending bin upper bounds for each predictor, or None for count predictors.

    The last bound is the largest finite value. Null, NaN and infinity share the bin above it, so a tree can
    separate missing values from observed ones.
    """

    ends: Sequence[Sequence[float] | None]

    @classmethod
    def fit(cls, rows: DataFrame, max_bins: int = MAX_BINS) -> "Bins":
        """Compute bin bounds from the ``features`` array of a materialized DataFrame."""
        value = col("col")
        is_count = (value.between(0, MAX_COUNT) & (value == rint(value))).eqNullSafe(
            True
        )
        needs_bins = ~bool_and(is_count) & bool_or(is_finite(value))
        flags_df = rows.select(posexplode("features")).groupBy("pos").agg(needs_bins)
        binning_flags = dict(collect_bounded(flags_df, MAX_MODEL_ROWS, "predictors"))
        binned_indices = [
            index for index, should_bin in binning_flags.items() if should_bin
        ]
        if not binned_indices:
            return cls([None] * len(binning_flags))
        values_df = rows.select(
            *[
                finite_or_null(get("features", index)).alias(f"_{index}")
                for index in binned_indices
            ]
        )
        probabilities = [(step + 1) / max_bins for step in range(max_bins)]
        quantiles = values_df.approxQuantile(
            values_df.columns, probabilities, 1 / (_RANK_ERRORS_PER_BIN * max_bins)
        )
        upper_bounds = {
            index: sorted(set(bounds))
            for index, bounds in zip(binned_indices, quantiles)
        }
        return cls([upper_bounds.get(index) for index in range(len(binning_flags))])

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with bin indices. Count predictors are rounded and clamped to a valid count."""

        def fill_missing(value: Column) -> Column:
            return nanvl(coalesce(value, lit(math.nan)), lit(math.inf))

        def to_count(value: Column) -> Column:
            return least(greatest(rint(fill_missing(value)), lit(0)), lit(MAX_COUNT))

        upper_bounds = {
            index: bounds
            for index, bounds in enumerate(self.ends)
            if bounds is not None
        }
        if not upper_bounds:
            return rows.withColumn(
                "features", transform("features", to_count).cast("array<int>")
            )
        input_cols = {
            f"_value_{index}": fill_missing(get("features", index))
            for index in upper_bounds
        }
        # MLlib buckets include their lower bound, so place each split just above the previous bin's upper bound.
        splits_array = [
            [
                -math.inf,
                *(math.nextafter(bound, math.inf) for bound in bounds),
                math.inf,
            ]
            for bounds in upper_bounds.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=[sorted(set(splits)) for splits in splits_array],
            inputCols=list(input_cols),
            outputCols=[f"_bin_{index}" for index in upper_bounds],
        )
        bin_cols = [
            (
                col(f"_bin_{index}")
                if index in upper_bounds
                else to_count(get("features", index))
            )
            for index in range(len(self.ends))
        ]
        binned_df = bucketizer.transform(rows.withColumns(input_cols))
        return binned_df.withColumn(
            "features", array(*bin_cols).cast("array<int>")
        ).select(*rows.columns)

    def threshold(self, predictor_index: int, bin_threshold: float) -> float:
        """Convert a split threshold from bin indices to the original scale. Values at or below it go left."""
        bounds = self.ends[predictor_index]
        return bin_threshold if bounds is None else bounds[int(bin_threshold)]


class BinnedExamples:
    """Adapter from any ``(key, label, features)`` table to the ``TrainingSet`` interface used by trees and forests.

    Labels are strings, and unlabelled rows are dropped. All ``features`` arrays must have the same length.
    """

    def __init__(self, rows: DataFrame, max_bins: int = MAX_BINS):
        self.spark = rows.sparkSession
        labelled_df = materialize(rows.filter(isnotnull("label")))
        counts = collect_bounded(
            labelled_df.groupBy("label", size("features")).count(),
            MAX_MODEL_ROWS,
            "classes",
        )
        if len(lengths := {length for _, length, _ in counts}) > 1:
            raise ValueError(
                f"every row needs the same number of predictors, but they have {lengths}"
            )
        self._class_rows = Counter({label: count for label, _, count in counts})
        self.labels = sorted(self._class_rows)
        self.bins = Bins.fit(labelled_df, max_bins)
        self.predictors = range(len(self.bins.ends))
        label_index = (
            array_position(array_literal(self.labels), col("label")) - 1
        ).cast("int")
        self.examples = self.bins.apply(labelled_df).select(
            "key", lit(1).alias("fold"), label_index.alias("label"), "features"
        )

    def class_rows(self) -> Counter[str]:
        return self._class_rows

    def usable(self) -> tuple[int, ...]:
        return tuple(self.predictors)

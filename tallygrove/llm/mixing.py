"""Resample a corpus to target mixture weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet every target, those closest in relative entropy to a uniform rate of 1 have
the form ``min(exp(sum of the multipliers of the document's targets), max_copies)``. Newton's method solves the
convex dual for the multipliers, with Spark aggregating its value, gradient and Hessian in each iteration.
Targets can be set on several columns at once, such as source and language.

Documents with the same values in those columns form a stratum (the ``cell`` column) and share a sampling rate.
Each gets ``floor(rate)`` copies, and those with the lowest seeded hashes get one more until the stratum reaches
its word quota. Each stratum is therefore within half a document of its quota, and sampling is deterministic.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from tallygrove.cluster import collect_bounded, materialize
from tallygrove.functions.literals import lookup_by_index
from tallygrove.llm.arrays import indices, total
from tallygrove.llm.corpus import create_literal_table, text_or_empty, extract_words
from tallygrove.operators.joins import Lookup, attach
from tallygrove.operators.ranking import SLICE, running_totals_of_slices, slice_of_hash

# A weight per column value, or a function that maps the values (in code-point order, nulls last) to their weights.
type Weights = Mapping[str | None, float] | Callable[
    [Sequence[str | None]], Iterable[float]
]

MAX_TARGETS = 100_000
MAX_HESSIAN_ENTRIES = 1_000_000
MAX_ITERATIONS = 100
TOLERANCE = 1e-9

_MAX_STEP = 2.0


class Target(NamedTuple):
    """The target word count for documents where ``column`` equals ``value``. ``size`` is their input word count."""

    column: str
    value: str | None
    size: int
    words: float


def allocate_capped_shares(
    sizes: Sequence[int], weights: Sequence[float], words: float, max_copies: int
) -> list[float]:
    """Allocate ``words`` by weight, capping each share at ``max_copies`` times its size and redistributing the excess."""
    shares = [0.0] * len(sizes)
    active_indices = [index for index, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[index] for index in active_indices)
    for index in sorted(
        active_indices, key=lambda index: sizes[index] / weights[index]
    ):
        shares[index] = float(
            min(words * weights[index] / remaining_weight, max_copies * sizes[index])
        )
        words = words - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that assigns a copy count to each document of the corpus it was built from."""

    by: tuple[str, ...]
    seed: int
    targets: tuple[Target, ...]
    sized: DataFrame
    cells: Lookup

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Mapping[str, Weights],
        budget: float = 1.0,
        max_copies: int = 3,
        seed: int = 1,
    ) -> "Mixture":
        """Allocate ``budget`` times the corpus word count according to each column's ``weights``.

        Null is treated as a regular value, and values without a weight are excluded. Null or empty texts count
        as zero words, and strata with only such texts are excluded. Duplicate rows are each counted and get
        the same copy count. Texts are never truncated, and empty input produces an empty mixture.
        Raises ``ValueError`` if the targets are infeasible or there are more than ``MAX_TARGETS`` of them.
        """
        stratify_by = tuple(weights)
        word_count = F.size(extract_words(text_or_empty())).cast("long").alias("size")
        doc_sizes = materialize(
            documents.select(
                "doc_id", word_count, *_stratum_and_hash_columns(stratify_by, seed)
            )
        )
        strata = materialize(
            doc_sizes.groupBy("cell").agg(F.sum("size").alias("cell_size"))
        )
        targets = _build_targets(strata, weights, budget, max_copies)
        rates = _fit_sampling_rates(
            strata,
            stratify_by,
            [target for target in targets if target.words > 0],
            max_copies,
        )
        return cls(
            stratify_by,
            seed,
            targets,
            doc_sizes,
            Lookup(materialize(_round_sampling_rates(doc_sizes, rates)), ["cell"]),
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id``, ``cell`` (stratum), ``size`` (word count), ``rate`` and ``copies``."""
        with_rates = self.cells.attach(self.sized).fillna(0.0, subset=["rate"])
        return with_rates.select(
            "doc_id", "cell", "size", "rate", _copy_count().alias("copies")
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the documents, repeating each row by its copy count. Texts are not shuffled."""
        stratified = documents.select(
            struct("*").alias("row"), *_stratum_and_hash_columns(self.by, self.seed)
        )
        return (
            self.cells.attach(stratified)
            .select("row", explode(indices(_copy_count())))
            .select("row.*")
        )

    def target_table(self) -> DataFrame:
        records = (target._asdict() for target in self.targets)
        return create_literal_table(
            self.sized.sparkSession,
            records,
            "column string, value string, size long, words double",
        )


def _stratum_and_hash_columns(stratify_by: Sequence[str], seed: int) -> list[Column]:
    stratum = array(*[col(name).cast("string") for name in stratify_by])
    return [stratum.alias("cell"), xxhash64(lit(seed), "doc_id", "text").alias("draw")]


def _copy_count() -> Column:
    return coalesce("whole_copies", lit(0)) + when(
        col("draw") <= col("last_draw"), 1
    ).otherwise(0)


def _build_targets(
    strata: DataFrame, weights: Mapping[str, Weights], budget: float, max_copies: int
) -> tuple[Target, ...]:
    grouped = strata.select(
        posexplode("cell").alias("place", "value"), "cell_size"
    ).groupBy("place", "value")
    marginals = collect_bounded(
        grouped.agg(F.sum("cell_size").alias("size")), MAX_TARGETS, "values to mix"
    )
    marginals.sort(key=lambda row: (row.value is None, row.value))
    targets = []
    for column_index, (column, weight_spec) in enumerate(weights.items()):
        sizes = {row.value: row.size for row in marginals if row.place == column_index}
        weight_by_value = (
            dict(zip(sizes, weight_spec(list(sizes))))
            if callable(weight_spec)
            else weight_spec
        )
        target_weights = [weight_by_value.get(value, 0) for value in sizes]
        shares = allocate_capped_shares(
            list(sizes.values()),
            target_weights,
            budget * sum(sizes.values()),
            max_copies,
        )
        targets += [
            Target(column, value, size, words)
            for (value, size), words in zip(sizes.items(), shares)
        ]
    return tuple(targets)


def _fit_sampling_rates(
    strata: DataFrame,
    stratify_by: Sequence[str],
    targets: Sequence[Target],
    max_copies: int,
) -> DataFrame:
    """Fit the sampling ``rate`` of each non-empty stratum whose column values all have a target."""
    records = (
        {
            "number": target_id,
            "place": stratify_by.index(target.column),
            "value": target.value,
        }
        for target_id, target in enumerate(targets)
    )
    target_ids = create_literal_table(
        strata.sparkSession, records, "number int, place int, value string"
    )
    stratum_values = strata.filter(col("cell_size") > 0).select(
        "*", posexplode("cell").alias("place", "value")
    )
    grouped = attach(stratum_values, target_ids, ["place", "value"]).groupBy(
        "cell", "cell_size"
    )
    eligible_strata = materialize(
        grouped.agg(collect_list("number").alias("numbers")).filter(
            F.size("numbers") == len(stratify_by)
        )
    )
    multipliers = _minimise_dual(
        eligible_strata, [target.words for target in targets], max_copies
    )
    return eligible_strata.select(
        "cell",
        "cell_size",
        least(exp(_sum_multipliers(multipliers)), lit(max_copies)).alias("rate"),
    )


def _sum_multipliers(multipliers: Sequence[float]) -> Column:
    return total(
        transform(
            "numbers",
            lambda target_id: lookup_by_index(multipliers, target_id, "double"),
        )
    )


def _minimise_dual(
    strata: DataFrame, target_words: Sequence[float], max_copies: int
) -> list[float]:
    """Minimise the dual by Newton's method with backtracking. Steps are damped because capped strata add no curvature."""
    multipliers, step, best_dual = (
        [0.0] * len(target_words),
        [0.0] * len(target_words),
        math.inf,
    )
    for _ in range(MAX_ITERATIONS):
        candidate = [multiplier + delta for multiplier, delta in zip(multipliers, step)]
        entries = _aggregate_dual_terms(strata, candidate, max_copies)
        diagonal = {entry.row: entry for entry in entries if entry.row == entry.column}
        if len(diagonal) < len(target_words):
            break
        dual = sum(entry.potential for entry in diagonal.values()) - math.sumprod(
            candidate, target_words
        )
        if dual > best_dual + TOLERANCE * sum(target_words):
            step = [delta / 2 for delta in step]
            continue
        multipliers, best_dual = candidate, dual
        fitted_words = [
            diagonal[target_id].words for target_id in range(len(target_words))
        ]
        residuals = [
            target - words for target, words in zip(target_words, fitted_words)
        ]
        error = max(
            (
                abs(residual) / target
                for residual, target in zip(residuals, target_words)
            ),
            default=0.0,
        )
        if error <= TOLERANCE:
            return multipliers
        step = _solve_newton_step(
            entries,
            [0.1 * min(error, 1.0) * words for words in fitted_words],
            residuals,
        )
        step_scale = min(1.0, _MAX_STEP / max(map(abs, step)))
        step = [delta * step_scale for delta in step]
    raise ValueError(
        f"no mix with at most {max_copies} copies of a document meets all targets"
    )


def _aggregate_dual_terms(
    strata: DataFrame, multipliers: Sequence[float], max_copies: int
) -> list[Row]:
    """For each pair of targets, sum the fitted word counts, Hessian terms and dual terms over their shared strata."""
    excess = greatest(col("tilt") - math.log(max_copies), lit(0.0))
    fitted_words = col("cell_size") * exp(col("tilt") - excess)
    with_log_rates = strata.withColumn("tilt", _sum_multipliers(multipliers))
    pairs = with_log_rates.withColumn("row", explode("numbers")).withColumn(
        "column", explode("numbers")
    )
    sums = pairs.groupBy("row", "column").agg(
        F.sum(fitted_words).alias("words"),
        F.sum(when(excess > 0, 0.0).otherwise(fitted_words)).alias("curvature"),
        F.sum(fitted_words * (1 + excess) / F.size("numbers")).alias("potential"),
    )
    return sorted(collect_bounded(sums, MAX_HESSIAN_ENTRIES, "pairs of targets"))


def _solve_newton_step(
    entries: Sequence[Row], damping: Sequence[float], rhs: Sequence[float]
) -> list[float]:
    """Solve for the Newton step by conjugate gradients on the sparse Hessian. ``damping`` is also the preconditioner."""
    hessian = [(entry.row, entry.column, entry.curvature) for entry in entries]
    solution, residual = [0.0] * len(rhs), list(rhs)
    direction = [r / scale for r, scale in zip(residual, damping)]
    initial_norm_sq = norm_sq = math.sumprod(residual, direction)
    for _ in range(2 * len(rhs)):
        hessian_product = [scale * p for scale, p in zip(damping, direction)]
        for row, column, curvature in hessian:
            hessian_product[row] += curvature * direction[column]
        step_size = norm_sq / math.sumprod(direction, hessian_product)
        solution = [x + step_size * p for x, p in zip(solution, direction)]
        residual = [r - step_size * hp for r, hp in zip(residual, hessian_product)]
        preconditioned = [r / scale for r, scale in zip(residual, damping)]
        norm_sq, prev_norm_sq = math.sumprod(residual, preconditioned), norm_sq
        if norm_sq <= 1e-12 * initial_norm_sq:
            break
        direction = [
            z + norm_sq / prev_norm_sq * p for z, p in zip(preconditioned, direction)
        ]
    return solution


def _round_sampling_rates(doc_sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each stratum's ``rate``, ``whole_copies`` and ``last_draw``, the highest hash that gets an extra copy."""
    word_quota = F.round(col("rate") * col("cell_size")).cast("long")
    remainder = word_quota % col("cell_size")
    whole_copies = ((word_quota - remainder) / col("cell_size")).cast("int")
    quotas = materialize(
        rates.select(
            "cell",
            "rate",
            whole_copies.alias("whole_copies"),
            remainder.alias("spare_words"),
        )
    )
    sizes_by_hash = doc_sizes.groupBy("cell", "draw").agg(F.sum("size").alias("size"))
    sliced = sizes_by_hash.withColumn(
        SLICE, slice_of_hash(doc_sizes.sparkSession, "draw")
    )
    running_totals = Lookup(quotas, ["cell"]).attach(
        running_totals_of_slices(sliced, ["cell"], ["draw"], ["size"])
    )
    within_quota = col("size_before") + col("size") / 2 < col("spare_words")
    return running_totals.groupBy("cell", "rate", "whole_copies").agg(
        F.max(when(within_quota, col("draw"))).alias("last_draw")
    )

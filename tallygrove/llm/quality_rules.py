"""Unsupervised quality filtering: two fixed rules, plus outlier detection per language and source.

Everything runs in the JVM. Texts are read once and never shuffled; later passes use only a few statistics per row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    product,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallygrove.cluster import materialize
from tallygrove.llm.arrays import indices
from tallygrove.llm.corpus import (
    WORD_PATTERN,
    text_hash,
    text_or_empty,
    anti_join_documents,
    extract_words,
)
from tallygrove.llm.robust_covariance import (
    blend_estimates,
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from tallygrove.operators.joins import Lookup, attach

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Outlier features, each mapped to its minimum standard deviation. Square roots stabilize the variance of ratios.
# Most texts have no symbols or duplicate lines, so without that minimum a single one would make a text an outlier.
# If no other text has any repetition, 72% duplicate lines or 41% repeated words alone is enough to be an outlier.
OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. ``quantile`` is the fraction of normally distributed data the outlier test keeps.

    Each group's estimate is shrunk towards that of its parent group, formed by dropping the last ``by`` column,
    and so on up to the whole corpus. A group of n documents is weighted n^2 against ``half_weight``^2 for its parent,
    so a few atypical texts cannot set the baseline, while a large group relies almost entirely on its own estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    by: Sequence[str] = ("lang", "source")
    half_weight: int = 30
    quantile: float = 0.9999


def compute_text_statistics(
    documents_df: DataFrame, passthrough_cols: Sequence[Column]
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``STATISTIC_COLUMNS`` for each row. All counts are zero for null text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    words = col("words")
    trigrams = col("triples")
    tokenized_df = documents_df.select(
        struct(*passthrough_cols).alias("carried"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Sorting makes equal trigrams adjacent in O(n log n) comparisons, however repetitive the text is.
    num_trigrams = greatest(size(words) - 2, lit(0))
    shifted_words = [
        F.slice(words, offset + 1, num_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    trigrams_df = tokenized_df.select(
        "carried",
        size(words).alias("n_words"),
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        array_join(words, "").alias("chars"),
        sort_array(arrays_zip(*shifted_words, indices(num_trigrams).alias("at"))).alias(
            "triples"
        ),
    )

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(regexp_replace("chars", pattern, ""))

    stats_df = trigrams_df.withColumns(
        {
            "word_chars": F.length("chars"),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]+"),
            "n_repeat_words": _count_repeated_trigram_words(trigrams),
        }
    )
    return stats_df.select(
        "carried.*", *[col(name).cast("long") for name in STATISTIC_COLUMNS]
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = trigrams[index + 1]
        return (
            (current["c"] == following["c"])
            & (current["b"] == following["b"])
            & (current["a"] == following["a"])
        )

    duplicate_indices = F.filter(indices(size(trigrams) - 1), equals_next)
    starts = flatten(
        transform(
            duplicate_indices,
            lambda index: array(trigrams[index]["at"], trigrams[index + 1]["at"]),
        )
    )
    word_positions = flatten(
        transform(
            array_distinct(starts), lambda start: array(start, start + 1, start + 2)
        )
    )
    return size(array_distinct(word_positions))


def evaluate_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``STATISTIC_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it is too short (always true of null or empty text) or too repetitive. All
    other rows, including duplicates, contribute to their group's robust estimate; null is a valid grouping
    value. Those rows are kept unless their Mahalanobis ``distance`` from the estimate exceeds the threshold.
    Texts are never truncated, and empty input returns no rows.
    """
    group_key = array(*[col(name).cast("string") for name in rules.by]).alias("group")
    too_short = col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    stats_df = materialize(
        compute_text_statistics(documents_df, [col("doc_id"), text_hash(), group_key])
    ).withColumns(
        {
            "base_failed": base_failed,
            "point": when(~base_failed, array(*map(expr, OUTLIER_FEATURES))),
        }
    )
    estimates_df = _compute_reference_estimates(
        stats_df.filter(~col("base_failed")), rules
    )
    scored_df = attach(stats_df, estimates_df, ["group"]).withColumn(
        "distance", sqrt(squared_distance(len(OUTLIER_FEATURES)))
    )
    is_inlier = (
        col("distance")
        <= chi_squared_quantile(rules.quantile, len(OUTLIER_FEATURES)) ** 0.5
    )
    is_kept = (~col("base_failed") & is_inlier).alias("kept")
    return scored_df.select(
        "doc_id", "text_hash", *STATISTIC_COLUMNS, "base_failed", "distance", is_kept
    )


def _compute_reference_estimates(valid_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Blend each group's robust estimate with those of its ancestor groups."""
    rollup_key = explode(
        array(*[F.slice("own", 1, length) for length in range(len(rules.by) + 1)])
    ).alias("group")
    points_df = valid_df.select(col("group").alias("own"), "point")
    min_stddevs = list(OUTLIER_FEATURES.values())
    estimates_df = fit_robust_covariance(
        points_df.select(rollup_key, "point"), min_stddevs
    )
    leaf_groups_df = estimates_df.filter(size("group") == len(rules.by)).select(
        col("group").alias("own")
    )
    hierarchy_df = Lookup(estimates_df, ["group"]).attach(
        leaf_groups_df.select("own", rollup_key)
    )

    parent_weight = when(
        size("group") > 0, 1 / (1 + (col("points") / rules.half_weight) ** 2)
    ).otherwise(0.0)
    descendant_window = (
        Window.partitionBy("own")
        .orderBy(-size("group"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = (
        coalesce(product(parent_weight).over(descendant_window), lit(1.0))
        * (1 - parent_weight)
    ).alias("weight")
    return blend_estimates(
        hierarchy_df.select(col("own").alias("group"), "centre", "scatter", weight),
        min_stddevs,
    )


def drop_outliers(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``documents_df`` that pass ``evaluate_quality``."""
    rejected_df = (
        evaluate_quality(documents_df, rules)
        .filter(~col("kept"))
        .select("doc_id", "text_hash")
    )
    return anti_join_documents(documents_df, materialize(rejected_df))

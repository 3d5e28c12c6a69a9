"""Select the most frequent stems per class and merge them into a vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tallygrove.functions.literals import array_literal
from tallygrove.operators.ranking import descending_order, top_per_group
from tallygrove.operators.term_matrix import index_terms

KEYWORDS_PER_CLASS = 15
# Folds are numbered from 1, so holding out fold 0 keeps all rows.
NO_FOLD = 0


def top_keywords(
    totals_df: DataFrame, group_cols: Sequence[str], k: int = KEYWORDS_PER_CLASS
) -> DataFrame:
    """Return the top ``k`` stems per group by ``occurrences``, ranked from 1."""
    return top_per_group(
        totals_df, group_cols, descending_order("occurrences", "stem"), k
    )


def merge_keywords(keywords_df: DataFrame) -> DataFrame:
    """Deduplicate keywords into ``(stem, term_index, classes)``, counting the classes that list each one."""
    class_counts_df = keywords_df.groupBy("stem").agg(
        count("*").cast("int").alias("classes")
    )
    return index_terms(class_counts_df).select("stem", "term_index", "classes")


def out_of_fold_totals(
    fold_counts_df: DataFrame, keys: Sequence[str], count_col: str, folds: Sequence[int]
) -> DataFrame:
    """Convert counts per ``fold`` and key into out-of-fold counts, dropping zeros.

    Subtracting each fold's count from the total gives every training set's counts in a single pass over the data.
    """
    counts_by_fold = map_from_entries(
        collect_list(struct(col("fold").cast("int"), count_col))
    )
    totals_df = fold_counts_df.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col), counts_by_fold.alias("_inside")
    )
    out_of_fold_count = col(count_col) - coalesce(
        try_element_at("_inside", col("fold")), lit(0)
    )
    exploded_df = totals_df.withColumn("fold", explode(array_literal(folds, "int")))
    return exploded_df.select("fold", *keys, out_of_fold_count.alias(count_col)).filter(
        col(count_col) > 0
    )

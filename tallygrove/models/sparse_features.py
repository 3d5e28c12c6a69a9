"""Encode every stem and category level as a predictor in MLlib-compatible sparse vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from tallygrove.functions.vectors import sparse_vector, nonzero_entries
from tallygrove.models.features import TERM
from tallygrove.operators.categories import indicator_numbers
from tallygrove.operators.joins import Lookup
from tallygrove.operators.term_matrix import index_terms
from tallygrove.operators.terms import StemmedCorpus


def list_predictors(corpus: StemmedCorpus, categories: Sequence[str]) -> DataFrame:
    """Return ``(index, source, level)`` for all corpus stems (source ``term``), followed by each category's levels.

    The result is never collected, so the number of predictors is limited only by the maximum vector size.
    """
    if TERM in categories:
        raise ValueError(f"a category column may not be called {TERM!r}")
    terms_df = index_terms(corpus.totals().select("stem").distinct())
    levels_df = indicator_numbers(corpus.documents, categories)
    offset_levels_df = levels_df.select(
        col("indicator") + terms_df.count(), "column_name", col("level").cast("string")
    )
    return (
        terms_df.select("term_index", lit(TERM), "stem")
        .union(offset_levels_df)
        .toDF("index", "source", "level")
    )


def to_vectors(
    corpus: StemmedCorpus, key: str, categories: Sequence[str], predictors: DataFrame
) -> DataFrame:
    """Replace each document's text and category columns with a sparse ``features`` vector.

    The vector holds stem counts and one-hot encoded category levels. ``predictors`` is the materialized output of
    ``list_predictors``, possibly from another corpus. Nulls and values missing from ``predictors`` are ignored.
    """
    documents = corpus.documents
    passthrough_columns = [
        name
        for name in documents.columns
        if name not in (key, corpus.text, *categories)
    ]
    counts_df = corpus.term_counts(key).select(key, lit(TERM), "stem", "occurrences")
    level_map = create_map(
        *[part for name in categories for part in (lit(name), col(name).cast("string"))]
    )
    levels_df = documents.select(key, explode(level_map), lit(1))
    entries_df = Lookup(predictors, ["source", "level"]).attach(
        counts_df.union(levels_df).toDF(key, "source", "level", "value")
    )
    sorted_entries = sort_array(collect_list(struct("index", "value"))).alias("_cells")
    joined_df = documents.select(key, *passthrough_columns).join(
        entries_df.dropna(subset="index").groupBy(key).agg(sorted_entries), key, "left"
    )
    num_features = predictors.count()
    vector = sparse_vector(
        lit(num_features),
        coalesce("_cells.index", array()),
        coalesce("_cells.value", array()),
    )
    return joined_df.select(
        key,
        *passthrough_columns,
        vector.alias("features", metadata={"ml_attr": {"num_attrs": num_features}}),
    )


def to_cells(vectors: DataFrame, key: str, predictors: DataFrame) -> DataFrame:
    """Explode ``features`` into ``(key, source, level, value)``, with one row per nonzero entry."""
    entries_df = vectors.select(key, inline(nonzero_entries(col("features"))))
    return (
        Lookup(predictors, ["index"])
        .attach(entries_df)
        .select(key, "source", "level", "value")
    )

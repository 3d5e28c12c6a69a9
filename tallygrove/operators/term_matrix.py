"""Sparse document-term matrices over a vocabulary of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from tallygrove.functions.vectors import sparse_vector, nonzero_entries, vector_size
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import number_rows


def index_terms(terms: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index`` to a table of distinct stems, in code-point order."""
    indexed = number_rows(terms, ["stem"], "term_index", start=0)
    return indexed.withColumn("term_index", col("term_index").cast("int"))


def to_sparse_rows(
    documents: DataFrame, key: str, counts: DataFrame, terms: DataFrame
) -> DataFrame:
    """Aggregate ``(key, stem, occurrences)`` into ``(key, width, term_indices, counts)``, one row per document.

    ``terms`` is the materialized result of ``index_terms``. A document without terms gets two empty arrays.
    """
    sorted_cells = sort_array(collect_list(struct("term_index", "occurrences")))
    document_cells = (
        Lookup(terms, ["stem"])
        .attach(counts)
        .groupBy(key)
        .agg(sorted_cells.alias("cells"))
    )
    return (
        documents.select(key)
        .join(document_cells, key, "left")
        .select(
            key,
            lit(terms.count()).cast("int").alias("width"),
            coalesce("cells.term_index", array()).alias("term_indices"),
            coalesce("cells.occurrences", array()).alias("counts"),
        )
    )


def to_long_form(matrix: DataFrame, key: str, terms: DataFrame) -> DataFrame:
    """Explode sparse rows into ``(key, stem, term_index, occurrences)``, one row per non-zero cell."""
    cells = matrix.select(
        key,
        inline(arrays_zip("term_indices", "counts")).alias("term_index", "occurrences"),
    )
    return (
        Lookup(terms, ["term_index"])
        .attach(cells)
        .select(key, "stem", "term_index", "occurrences")
    )


def as_vectors(matrix: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replace the ``width``, ``term_indices`` and ``counts`` columns with one MLlib vector column."""
    sparse_cols = ["width", "term_indices", "counts"]
    return matrix.withColumn(vector_col, sparse_vector(*map(col, sparse_cols))).drop(
        *sparse_cols
    )


def from_vectors(vectors: DataFrame, vector_col: str = "features") -> DataFrame:
    """Convert sparse or dense MLlib count vectors to sparse rows."""
    cells = nonzero_entries(col(vector_col))
    array_cols = {
        "term_indices": cells["index"],
        "counts": cells["value"].cast("array<bigint>"),
    }
    return vectors.withColumns(
        {"width": vector_size(col(vector_col))} | array_cols
    ).drop(vector_col)

"""Looking up every short run of words of a corpus in an index of any size, with one scan and in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygrove.cluster import broadcast_if_small, fits_broadcast, materialize
from tallygrove.llm.corpus import text_hash, text_or_empty
from tallygrove.operators.membership import KeySet

type WordsOf = Callable[[Column], Column]


def plain_words(text: Column) -> Column:
    """The runs of letters and numbers in lower case, so that neither case nor the kind of separator counts."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]++"), 0)


def ngram_key(words: Column, at: Column, size: Column | int) -> Column:
    return xxhash64(F.slice(words, at + 1, size))


def with_ngram_keys(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Each row once for every place ``at`` in its ``words`` and every size, with the ``key`` of the run from there.

    A row without words has the one place 0.
    """
    placed = rows.withColumn(
        "at", explode(sequence(lit(0), greatest(F.size("words") - 1, lit(0))))
    )
    keys = [ngram_key(col("words"), col("at"), size) for size in sizes or [1]]
    return placed.withColumn("key", explode(array(*keys)))


def join_to_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join by ``key`` to a stored index. If that is too large to broadcast, only probes that pass its filter move."""
    if fits_broadcast(index):
        return probes.join(broadcast(index), "key")
    return KeySet(index, "key").passing(probes).join(index, "key")


def deduplicate_items(
    benchmark: DataFrame, words_of: WordsOf
) -> tuple[DataFrame, DataFrame]:
    """Stored tables of the distinct ``(item, words, length)`` that have a word, and of their ``(item, item_id)``."""
    worded = benchmark.select("item_id", words_of(text_or_empty()).alias("words"))
    measured = worded.withColumns(
        {"item": xxhash64("words"), "length": F.size("words")}
    )
    stored = materialize(measured).filter("length > 0")
    items = stored.select("item", "words", "length").distinct()
    return materialize(items), materialize(stored.select("item", "item_id").distinct())


def with_document_words(
    candidates: DataFrame, documents: DataFrame, words_of: WordsOf
) -> DataFrame:
    """Add to each candidate the ``words`` of the document that it names by ``doc_id`` and ``text_hash``."""
    details = struct(*candidates.drop("doc_id", "text_hash").columns)
    by_document = candidates.groupBy(
        col("doc_id").alias("listed_id"), col("text_hash").alias("listed_hash")
    )
    listed = materialize(by_document.agg(collect_set(details).alias("details")))
    is_listed = col("doc_id").eqNullSafe(col("listed_id")) & (
        text_hash() == col("listed_hash")
    )
    suspects = documents.select("doc_id", "text").join(
        broadcast_if_small(listed), is_listed
    )
    worded = suspects.select(
        "doc_id", text_hash(), words_of(text_or_empty()).alias("words"), "details"
    )
    # Naming the words here has them split once for a document rather than once for each of its candidates.
    return worded.select("*", inline(when(F.size("words") > 0, col("details")))).drop(
        "details"
    )

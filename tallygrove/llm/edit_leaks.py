"""Find benchmark items in documents by word-level edit distance, with no false negatives within the limit.

An item that allows k edits is split into k + 1 segments, so every copy contains at least one intact. Around each
matching segment, the edit distance is computed with the diagonal method of Landau and Vishkin (1989).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    position,
    sequence,
    struct,
    transform,
    when,
)

from tallygrove.cluster import broadcast_if_small, materialize
from tallygrove.llm.arrays import let
from tallygrove.llm.corpus import text_hash, text_or_empty
from tallygrove.llm.word_runs import (
    deduplicate_items,
    join_to_index,
    plain_words,
    ngram_key,
    with_document_words,
    with_ngram_keys,
)

WORDS_PER_EDIT = 5


def find_edited_copies(
    documents: DataFrame, benchmark: DataFrame, words_per_edit: int = WORDS_PER_EDIT
) -> DataFrame:
    """Return ``(doc_id, item_id, item_words, edits)`` for matches within one edit per ``words_per_edit`` item words.

    ``edits`` is the minimum number of word insertions, deletions and substitutions that turn the item into a span of
    the document. Documents may be of any length. Duplicate documents and items are each reported under their own ids.
    Rows with the same id, including null, are aggregated. Null and empty texts match nothing, an empty input returns
    no rows, and other columns are not read.
    """
    if words_per_edit < 2:
        raise ValueError("with an edit for every word, any text would hold any item")
    items, item_ids = deduplicate_items(benchmark, plain_words)
    max_edits = col("allowed")
    size = col("size")
    offset = col("offset")
    items = items.withColumn("allowed", expr(f"int(length div {words_per_edit})"))
    sized_items = items.withColumn("size", expr("int(length div (allowed + 1))"))
    segments = sized_items.withColumn(
        "offset", explode(sequence(lit(0), max_edits * size, size))
    )
    join_key = ngram_key(col("words"), offset, size).alias("key")
    index = materialize(segments.select(join_key, "item", max_edits, size, offset))

    tokenized = documents.select(
        "doc_id", text_hash(), plain_words(text_or_empty()).alias("words")
    )
    matches = join_to_index(
        with_ngram_keys(tokenized, index.agg(collect_set(size)).first()[0]).drop(
            "words"
        ),
        index,
    )
    # Segments of the same copy imply nearby start positions, so check those together as one diagonal band.
    band_start = (
        (floor((col("at") - offset) / (max_edits + 1)) * (max_edits + 1) - max_edits)
        .cast("int")
        .alias("first_start")
    )
    bands = with_document_words(
        matches.select("doc_id", "text_hash", "item", band_start),
        documents,
        plain_words,
    )

    candidates = bands.join(
        broadcast_if_small(items.withColumnRenamed("words", "wanted")), "item"
    )
    edits = _banded_edit_distance(
        col("wanted"),
        sequence("first_start", col("first_start") + 3 * max_edits),
        max_edits,
    )
    min_distances = candidates.groupBy("doc_id", "item", "length", "allowed").agg(
        F.min(edits).alias("edits")
    )
    leaks = (
        min_distances.filter(col("edits") <= max_edits)
        .join(broadcast_if_small(item_ids), "item")
        .groupBy("doc_id", "item_id")
    )
    best_matches = leaks.agg(F.min(struct("edits", "length")).alias("closest"))
    return best_matches.select(
        "doc_id", "item_id", col("closest.length").alias("item_words"), "closest.edits"
    )


def _banded_edit_distance(item: Column, starts: Column, max_edits: Column) -> Column:
    """Return the minimum edit distance to ``words`` within the diagonals at ``starts``, capped at ``max_edits`` + 1.

    For each diagonal and edit count, the state tracks how many of the item's words can be aligned so far.
    """

    def build_match_mask(start: Column) -> Column:
        matches = transform(
            item, lambda word, i: word.eqNullSafe(get("words", start + i)).cast("int")
        )
        return concat(array_join(matches.cast("array<string>"), ""), lit("0"))

    def count_edits(match_masks: Column) -> Column:
        def build_state(
            edits: Column, offset_after_edit: Callable[[Column], Column]
        ) -> Column:
            reach = transform(
                match_masks,
                lambda mask, diag: position(lit("0"), mask, offset_after_edit(diag) + 1)
                - 1,
            )
            return struct(edits.alias("edits"), reach.alias("reach"))

        def advance_state(acc: Column, edits: Column) -> Column:
            reach = acc["reach"]
            next_state = build_state(
                edits,
                lambda diag: greatest(
                    reach[diag] + 1, get(reach, diag + 1) + 1, get(reach, diag - 1)
                ),
            )
            return when(array_max(reach) >= F.size(item), acc).otherwise(next_state)

        return aggregate(
            sequence(lit(1), max_edits + 1),
            build_state(lit(0), lambda _: lit(0)),
            advance_state,
        )["edits"]

    return let(transform(starts, build_match_mask), count_edits)

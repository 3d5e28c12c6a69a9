"""Detect exact and lightly edited copies of benchmark items in documents, using only DataFrame operations.

A single scan computes SimHash fingerprints of sliding word windows over the corpus and joins them to the item
fingerprints. Around each match, the item is aligned with the document and scored exactly against the *passages* it spans.

Each item is fingerprinted with long windows close to its own length, which catch every exact copy, and with all of
its short windows, one of which should survive the edits. At the default threshold, a similar passage keeps five
consecutive words intact unless the item's weight is concentrated in very few shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallygrove.cluster import broadcast_if_small, materialize
from tallygrove.functions.literals import array_literal
from tallygrove.llm.arrays import indices, let, total
from tallygrove.llm.corpus import text_hash, text_or_empty, anti_join_documents
from tallygrove.llm.simhash import join_within_radius, window_fingerprints
from tallygrove.llm.word_runs import deduplicate_items, with_document_words

# Each item uses the largest long window that fits, and the largest short window whose minimum item length it meets.
SHORT_WINDOW_SIZES = {1: 1, 3: 3, 5: 10}
LONG_WINDOW_SIZES = (11, 23, 47)
WINDOW_SIZES = (*SHORT_WINDOW_SIZES, *LONG_WINDOW_SIZES)
# Long windows start at every fourth word of a document, and at each of the first four words of an item.
LONG_WINDOW_STRIDE = 4
# Short windows are more prone to false matches, so each bit of Hamming radius requires this many words.
WORDS_PER_BIT = 5


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search settings for benchmark leak detection.

    ``min_similarity`` is the minimum weighted Jaccard similarity between two sets of ``shingle_words``-word shingles.
    Each shingle is weighted by the inverse of the number of items containing it, which down-weights shared templates.
    ``radius`` is the maximum Hamming distance between two 64-bit fingerprints.

    Items with fewer than ``min_item_words`` words are *short* and must match exactly. They can also occur by chance,
    so they only cause a document to be dropped when ``drop_short`` is set.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    min_item_words: int = 5
    radius: int = 3
    drop_short: bool = False


def _extract_normalized_words(text: Column) -> Column:
    """Extract case-folded alphanumeric words, so that matching ignores case, punctuation and whitespace."""
    case_folded = replace(lower(text), lit("ß"), lit("ss"))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{N}\p{M}]++"), 0)


def _build_shingles(words: Column, size: int) -> Column:
    """Return the distinct shingles of ``size`` words. Shorter inputs produce a single shingle."""

    def build_ngrams(tokens: Column) -> Column:
        starts = indices(greatest(F.size(tokens) - size + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start + 1, size), " ")
        )

    return array_distinct(let(words, build_ngrams))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, first_word, similarity, is_short)`` for each document-item match.

    ``first_word`` is the zero-based position of the most similar passage, with ties going to the earliest. Duplicate
    items are each reported under their own id. Rows with the same id and text are reported once, and null ids stay
    null. Texts are never truncated. Null and empty texts match nothing, and an empty input returns no rows.
    """
    items, item_ids = deduplicate_items(benchmark, _extract_normalized_words)
    weighted_shingles = materialize(
        _build_weighted_shingles(items, settings.shingle_words)
    )
    candidates = with_document_words(
        _find_candidate_alignments(documents, items, weighted_shingles, settings),
        documents,
        _extract_normalized_words,
    )

    start = col("start")
    length = col("length")
    passage = col("passage")
    first_word = greatest(start, lit(0))
    passage_columns = {
        "first_word": first_word,
        "passage": F.slice("words", first_word + 1, length + start - first_word),
    }
    passages = (
        candidates.withColumns(passage_columns)
        .drop("words")
        .join(broadcast_if_small(weighted_shingles), "item")
    )
    is_short = length < settings.min_item_words
    similarity = let(
        _build_shingles(passage, settings.shingle_words), _weighted_jaccard
    )
    scored = passages.filter(~is_short | (xxhash64(passage) == col("item"))).withColumn(
        "negated", -similarity
    )
    leaks = scored.filter(-col("negated") >= settings.min_similarity).groupBy(
        "doc_id", "text_hash", "item", "length"
    )
    best_matches = leaks.agg(F.min(struct("negated", "first_word")).alias("best")).join(
        broadcast_if_small(item_ids), "item"
    )
    match_columns = (
        "best.first_word",
        (-col("best.negated")).alias("similarity"),
        is_short.alias("is_short"),
    )
    return best_matches.select("doc_id", "text_hash", "item_id", *match_columns)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, ignoring short items unless ``drop_short`` is set."""
    leaks = find_leaks(documents, benchmark, settings).filter(
        ~col("is_short") | settings.drop_short
    )
    return anti_join_documents(
        documents, materialize(leaks.select("doc_id", "text_hash"))
    )


def _find_candidate_alignments(
    documents: DataFrame,
    items: DataFrame,
    weighted_shingles: DataFrame,
    settings: LeakSettings,
) -> DataFrame:
    """Return the candidate ``start`` positions for aligning each ``item`` of ``length`` words with a document."""
    item_windows = materialize(_build_item_windows(items, weighted_shingles, settings))
    sizes = sorted(item_windows.agg(collect_set("size")).first()[0]) or WINDOW_SIZES[:1]
    start, length = col("start"), col("length")
    corpus = documents.select(
        "doc_id", text_hash(), _hash_words(_extract_normalized_words(text_or_empty()))
    )
    doc_windows = window_fingerprints(
        corpus, sizes, LONG_WINDOW_STRIDE, strided_from=LONG_WINDOW_SIZES[0]
    )
    matches = join_within_radius(
        doc_windows,
        item_windows,
        {size: min(settings.radius, size // WORDS_PER_BIT) for size in sizes},
    )
    alignments = matches.select(
        "doc_id", "text_hash", "item", length, (start - col("offset")).alias("start")
    ).distinct()
    # Insertions and deletions can shift the most similar passage away from the window's alignment.
    max_shift = floor(length * (1 - settings.min_similarity)).cast("int")
    return alignments.withColumn(
        "start",
        explode(sequence(greatest(start - max_shift, 1 - length), start + max_shift)),
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _build_item_windows(
    items: DataFrame, weighted_shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return ``(item, length, offset, size, fingerprint)`` for the windows used to look up items.

    Template text would match a document to every item using that template. To avoid this fan-out, a short window is
    dropped if the item's shingles that are at least as common add up to no more than half the weight a leak requires.
    """
    size = col("size")
    length = col("length")
    weight = col("weight")
    short_size = greatest(
        *[
            when(length >= min_words, window_size)
            for window_size, min_words in SHORT_WINDOW_SIZES.items()
        ]
    )
    long_size = array_max(
        F.filter(
            array_literal(LONG_WINDOW_SIZES, "int"),
            lambda window_size: window_size + LONG_WINDOW_STRIDE - 1 <= length,
        )
    )
    all_windows = window_fingerprints(
        items.select("item", length, _hash_words(col("words"))), WINDOW_SIZES, 1
    )
    windows = materialize(
        all_windows.filter(
            (size == short_size)
            | ((size == long_size) & (col("start") < LONG_WINDOW_STRIDE))
        )
    )
    item_counts = (
        windows.groupBy("size", "fingerprint")
        .agg(count_distinct("item").alias("holders"))
        .filter("holders > 1")
    )

    by_item = Window.partitionBy("item")
    weight_sum = F.sum(weight * F.size("shingles"))
    is_low_weight = weight_sum.over(
        by_item.orderBy(weight)
    ) <= settings.min_similarity / 2 * weight_sum.over(by_item)
    strata = weighted_shingles.select("item", inline("strata")).withColumn(
        "is_light", is_low_weight
    )
    weight_cutoffs = (
        strata.filter("is_light")
        .groupBy("item")
        .agg(F.max(weight).alias("light_weight"))
    )
    windows_with_stats = windows.join(
        broadcast_if_small(materialize(item_counts)), ["size", "fingerprint"], "left"
    ).join(broadcast_if_small(materialize(weight_cutoffs)), "item", "left")
    is_template = (size < long_size) & (1 / col("holders") <= col("light_weight"))
    filtered_windows = windows_with_stats.filter(~is_template.eqNullSafe(True))
    return filtered_windows.select(
        "item", length, col("start").alias("offset"), size, "fingerprint"
    )


def _build_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Weight each item's shingles by inverse item frequency and group them by weight into ``strata``."""
    item_shingles = items.select(
        "item", explode(_build_shingles(col("words"), shingle_words)).alias("shingle")
    )
    shared_weights = materialize(
        item_shingles.groupBy("shingle")
        .agg((1 / count("*")).alias("weight"))
        .filter("weight < 1")
    )
    weighted = item_shingles.join(
        broadcast_if_small(shared_weights), "shingle", "left"
    ).fillna(1.0, ["weight"])
    strata = weighted.groupBy("item", "weight").agg(
        collect_list("shingle").alias("shingles")
    )
    return strata.groupBy("item").agg(
        sort_array(collect_list(struct("weight", "shingles"))).alias("strata")
    )


def _weighted_jaccard(passage: Column) -> Column:
    """Compute the similarity between a passage's shingles and ``strata``. Shingles not in the item have weight 1."""
    strata = col("strata")
    overlap_weights = transform(
        strata,
        lambda stratum: stratum["weight"]
        * F.size(array_intersect(stratum["shingles"], passage)),
    )
    item_weights = transform(
        strata, lambda stratum: stratum["weight"] * F.size(stratum["shingles"])
    )
    return total(overlap_weights) / (
        total(item_weights) + F.size(array_except(passage, flatten(strata["shingles"])))
    )

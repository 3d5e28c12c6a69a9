"""Count words and stems in a corpus.

Texts are first split on spaces into *pieces*, which is much cheaper than full tokenization. No token spans a
space, so the expensive steps (lowercasing, tokenizing, cleaning, stemming) run once per distinct piece and
give the same result as on the full text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallygrove.cluster import fits_broadcast, materialize, spread
from tallygrove.functions import text as T
from tallygrove.functions.literals import array_literal
from tallygrove.functions.stemming import stem
from tallygrove.operators.membership import KeySet, anti_join, semi_join

# If the lookup table is too large to broadcast, broadcast only the pieces with at least this fraction of
# all occurrences (so at most a million) and no more than this many bytes.
COMMON_SHARE = 1e-6
COMMON_PIECE_BYTES = 32


def _explode_pieces(
    documents: DataFrame, text: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    return documents.select(*passthrough_cols, explode(split(text, " ")).alias("piece"))


def _count_pieces(documents: DataFrame, text: str, by: Sequence[str]) -> DataFrame:
    texts = spread(documents.select(*by, text).filter(col(text).isNotNull()))
    if texts.isStreaming:
        return _count_pieces_per_batch(texts, text, by)
    return (
        _explode_pieces(texts, text, by)
        .groupBy(*by, "piece")
        .agg(count("*").alias("occurrences"))
    )


def _count_pieces_per_batch(
    texts: DataFrame, text: str, by: Sequence[str]
) -> DataFrame:
    """Count pieces per Arrow batch. A streaming query allows only one aggregation, which is reserved for the totals."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_lists = pc.split_pattern(batch[text], " ")
            row_indices = pc.list_parent_indices(piece_lists)
            pieces = pa.table(
                {name: batch[name].take(row_indices) for name in by}
                | {"piece": piece_lists.flatten()}
            )
            counts = pieces.group_by(pieces.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "occurrences"}).to_batches()

    return texts.mapInArrow(
        count_per_batch,
        texts.select(*by).schema.add("piece", "string").add("occurrences", "long"),
    )


def _total(
    counts: DataFrame, terms: Column, output_col: str, by: Sequence[str]
) -> DataFrame:
    exploded = counts.select(*by, explode(terms).alias(output_col), "occurrences")
    return exploded.groupBy(*by, output_col).agg(
        F.sum("occurrences").alias("occurrences")
    )


def count_terms(
    documents: DataFrame,
    text: str,
    extract_terms: Callable[[Column], Column],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the ``occurrences`` per group of each term that ``extract_terms`` finds in the text pieces."""
    return _total(
        _count_pieces(documents, text, by), extract_terms(col("piece")), output_col, by
    )


def count_stems(
    documents: DataFrame, text: str, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(stem, occurrences)`` per group."""
    return count_terms(
        documents, text, partial(T.stems, stop_words=stop_words), "stem", by
    )


def count_cleaned_words(
    documents: DataFrame, text: str, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(word, occurrences)`` per group, after standard text cleaning."""
    extract_words = partial(T.cleaned_words, stop_words=stop_words)
    if any(" " in word for word in stop_words):
        # Stop phrases span multiple pieces, so they must be matched against the full text.
        return _total(
            spread(documents).withColumn("occurrences", lit(1)),
            extract_words(col(text)),
            "word",
            by,
        )
    return count_terms(documents, text, extract_words, "word", by)


def word_stems(documents: DataFrame, text: str, stop_words: Sequence[str]) -> DataFrame:
    """Return ``(word, stem, occurrences)`` for every distinct token that passes filtering."""
    word_counts = count_terms(
        documents, text, partial(T.kept_tokens, stop_words=stop_words), "word"
    )
    return word_counts.select("word", stem(col("word")).alias("stem"), "occurrences")


def tokenize(documents: DataFrame, text: str) -> DataFrame:
    """Explode the text column into one ``word`` per row with its 1-based ``position``, preserving other columns."""
    words = spread(documents).select(
        "*", posexplode(T.tokens(col(text))).alias("position", "word")
    )
    return words.withColumn("position", col("position") + 1).drop(text)


def remove_noise_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is a stop word, a redaction or a number."""
    return anti_join(tokens, stop_words, "word").filter(
        T.classify_token(col("word"), ()) == T.STATUS_KEPT
    )


def summarize_token_filtering(
    documents: DataFrame, text: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return ``(word, fate, occurrences, documents)`` for every distinct token, whether kept or dropped.

    Each document's tokens are concatenated with its distinct tokens. Term and document frequencies both come
    from that array, so only partial counts per word are shuffled rather than document-word pairs.
    """
    tokenized = spread(documents.select(text)).select(
        T.tokens(col(text)).alias("tokens")
    )
    exploded = tokenized.select(size("tokens").alias("length"), "tokens").select(
        "length",
        posexplode(concat("tokens", array_distinct("tokens"))).alias("place", "word"),
    )
    counts = exploded.groupBy("word").agg(
        count_if(col("place") < col("length")).alias("occurrences"),
        count_if(col("place") >= col("length")).alias("documents"),
    )
    return counts.select(
        "word",
        T.classify_token(col("word"), stop_words).alias("fate"),
        "occurrences",
        "documents",
    )


class StemmedCorpus:
    """A corpus with a materialized lookup table from its distinct pieces to their stems.

    Construction scans the texts once and computes totals for low-cardinality groups, such as folds and classes.
    Per-document counts scan the texts again and look up each piece instead of stemming it.
    """

    def __init__(
        self,
        documents: DataFrame,
        text: str,
        stop_words: Sequence[str],
        by: Sequence[str] = (),
    ):
        self.documents = documents
        self.text, self._by = text, list(by)
        self._stems_of_piece = T.stems(col("piece"), stop_words)
        piece_counts = _count_pieces(documents, text, by)
        if by:
            group_counts = collect_list(struct(*by, "occurrences")).alias("groups")
            piece_counts = piece_counts.groupBy("piece").agg(
                F.sum("occurrences").alias("occurrences"), group_counts
            )
        self._entries = materialize(
            piece_counts.withColumn("stems", self._stems_of_piece)
        )

    def totals(self) -> DataFrame:
        """Return ``(stem, occurrences)`` per group."""
        counts = (
            self._entries.select("stems", inline("groups"))
            if self._by
            else self._entries
        )
        return _total(counts, col("stems"), "stem", self._by)

    def stems(self, key: str) -> DataFrame:
        """Return one ``(key, stem)`` row per token that passes filtering."""
        return self._per_token(spread(self._texts(key)), "stem")

    def term_counts(self, key: str) -> DataFrame:
        """Return the document-term matrix in long form: ``(key, stem, occurrences)``.

        Repartitioning the texts by their unique key is cheaper than shuffling the exploded key-stem pairs.
        """
        stems = self._per_token(self._texts(key).repartition(key), "stem")
        return stems.groupBy(key, "stem").agg(count("*").alias("occurrences"))

    def listed_term_counts(self, key: str, vocabulary: DataFrame) -> DataFrame:
        """Return ``term_counts`` for the stems in a materialized vocabulary. Only those stems' counts are shuffled."""
        stems = semi_join(
            self._per_token(self._texts(key), "stem"),
            vocabulary,
            "stem",
            self._all_stems(),
        )
        return stems.groupBy(key, "stem").agg(count("*").alias("occurrences"))

    def coverage(self, key: str, vocabulary: DataFrame) -> DataFrame:
        """Return each text's vocabulary coverage as ``(key, known_tokens, unseen_tokens, unseen_stems)``.

        ``vocabulary`` is a materialized table of stems and may be any size: tokens are not shuffled to join with it.
        """
        tokens = self._per_token(self._texts(key), "stem", keep_all=True)
        flagged = KeySet(vocabulary, "stem").mark(tokens, "is_known", self._all_stems())
        unseen_stem = col("unseen")
        token_count = col("tokens")
        grouped = flagged.groupBy(
            key, when(~col("is_known"), col("stem")).alias("unseen")
        )
        return (
            grouped.agg(count("stem").alias("tokens"))
            .groupBy(key)
            .agg(
                F.sum(when(unseen_stem.isNull(), token_count).otherwise(0)).alias(
                    "known_tokens"
                ),
                F.sum(when(unseen_stem.isNotNull(), token_count).otherwise(0)).alias(
                    "unseen_tokens"
                ),
                sort_array(collect_list(unseen_stem)).alias("unseen_stems"),
            )
        )

    def keyword_counts(self, key: str, vocabulary: Sequence[str]) -> DataFrame:
        """Replace each document's text with a ``keyword_counts`` array holding one count per vocabulary stem."""

        def get_keyword_positions(stems: Column) -> Column:
            return array_remove(
                transform(stems, partial(array_position, array_literal(vocabulary))), 0
            )

        count_exprs = ", ".join(
            f"count_if(keyword = {index + 1})" for index in range(len(vocabulary))
        )
        keywords = self._per_token(
            spread(self.documents), "keyword", get_keyword_positions, keep_all=True
        )
        grouped = keywords.groupBy(key, *self.documents.drop(key, self.text).columns)
        return grouped.agg(
            expr(f"array({count_exprs})").cast("array<bigint>").alias("keyword_counts")
        )

    def _all_stems(self) -> DataFrame:
        return self._entries.select(explode("stems").alias("stem"))

    def _texts(self, key: str) -> DataFrame:
        return self.documents.select(key, self.text).filter(col(self.text).isNotNull())

    def _per_token(
        self,
        texts: DataFrame,
        output_col: str,
        transform_stems: Callable[[Column], Column] = lambda stems: stems,
        keep_all: bool = False,
    ) -> DataFrame:
        """Explode each text into one row per item returned by ``transform_stems``, without shuffling by word.

        With ``keep_all``, every text yields at least one row, with a null item if necessary. If the lookup table
        is too large to broadcast, only its frequent pieces are broadcast and the rest are stemmed inline.
        """
        passthrough_cols = texts.drop(self.text).columns
        items = transform_stems(col("stems"))
        pieces = texts.select(
            *passthrough_cols,
            posexplode_outer(split(self.text, " ")).alias("_place", "piece"),
        )
        lookup = self._entries.select("piece", explode(items).alias(output_col))
        if fits_broadcast(lookup):
            tokens = pieces.join(broadcast(lookup), "piece", "left")
        else:
            total = self._entries.agg(F.sum("occurrences")).first()[0]
            common_pieces = self._entries.filter(
                (col("occurrences") >= total * COMMON_SHARE)
                & (octet_length("piece") <= COMMON_PIECE_BYTES)
            )
            joined = pieces.join(
                broadcast(common_pieces.select("piece", items.alias("known"))),
                "piece",
                "left",
            )
            tokens = joined.withColumn(
                output_col,
                explode_outer(coalesce("known", transform_stems(self._stems_of_piece))),
            )
        is_first_piece = coalesce("_place", lit(0)) == 0
        return tokens.filter(
            isnotnull(output_col) | (is_first_piece & keep_all)
        ).select(*passthrough_cols, output_col)

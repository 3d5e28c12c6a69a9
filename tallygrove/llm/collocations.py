"""Collocation mining: finds frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    split,
    struct,
)

from tallygrove.llm.corpus import text_or_empty
from tallygrove.llm.suffix_trees import GROUP_BYTES, count_phrases
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import number_rows_within

# The ISO 639 code for an undetermined language.
UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts never occur separately.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationSettings:
    """Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer candidate contains it and has at least ``absorbing_percent`` of its count.
    ``top`` limits the number of phrases per language; None keeps all of them.
    """

    max_words: int = 4
    min_count: int = 30
    absorbing_percent: int = 80
    top: int | None = 2000

    def __post_init__(self):
        if not 2 <= self.max_words <= 255 or self.min_count < 1:
            raise ValueError(
                f"phrases have 2 to 255 words and occur at least once: {self}"
            )


def mine_collocations(
    documents_df: DataFrame,
    settings: CollocationSettings = CollocationSettings(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return each language's top phrases as ``(lang, rank, phrase, count, left_count, right_count, total_words, score)``.

    Words are split on spaces and tabs, with ASCII letters lowercased. Phrases never span a line break or any of
    ``.,;:!?``. The ``score`` is the minimum Dice coefficient, in integer millionths, over all left/right splits of
    the phrase; ties go to the first split. Ranking is by score descending, then count descending, then phrase.

    Rows are not deduplicated and texts are not truncated. A null ``lang`` becomes ``und``. Null and empty texts
    contribute no words, and empty input returns no rows. Only the ``lang`` and ``text`` columns are read.
    """
    root = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("root")
    texts_df = documents_df.select(root, text_or_empty().alias("text"))
    counts_df = count_phrases(
        texts_df, settings.max_words, settings.min_count, group_bytes
    )
    split_pos = col("cut")
    n_words = col("n_words")
    subphrases_df = counts_df.filter(n_words < settings.max_words).select(
        "root", "phrase", col("count").alias("found")
    )
    count_lookup = Lookup(subphrases_df, ["root", "phrase"])

    def with_phrase_count(df: DataFrame, phrase: Column, output_col: str) -> DataFrame:
        return count_lookup.fetch(
            df, {"root": col("root"), "phrase": phrase}, "found", output_col
        )

    candidates_df = _drop_subsumed_phrases(
        counts_df.filter(n_words >= 2), settings.absorbing_percent
    )
    splits_df = candidates_df.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    splits_df = with_phrase_count(
        splits_df, _slice_phrase(lit(1), split_pos), "left_count"
    )
    splits_df = with_phrase_count(
        splits_df, _slice_phrase(split_pos + 1, n_words), "right_count"
    )
    score = expr(
        f"{2 * MAX_SCORE} * CAST(count AS decimal(19)) div (left_count + right_count)"
    ).alias("score")
    min_scores_df = splits_df.groupBy("root", "phrase", "count").agg(
        F.min(struct(score, "cut", "left_count", "right_count")).alias("weakest")
    )
    sort_order = [desc("score"), desc("count"), "phrase"]
    ranked_df = number_rows_within(
        min_scores_df.select("root", "phrase", "count", "weakest.*"),
        ["root"],
        sort_order,
    )
    top_df = (
        ranked_df
        if settings.top is None
        else ranked_df.filter(col("rank") <= settings.top)
    )
    total_words_lookup = Lookup(
        counts_df.filter(n_words == 0).select(
            "root", col("count").alias("total_words")
        ),
        ["root"],
    )
    return total_words_lookup.attach(top_df).select(
        col("root").alias("lang"),
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def _slice_phrase(start: Column, words: Column) -> Column:
    """Return up to ``words`` words of the ``phrase`` column, from the 1-based position ``start``."""
    return array_join(F.slice(split("phrase", " "), start, words), " ")


def _drop_subsumed_phrases(candidates_df: DataFrame, percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions suffices: longer ones are never more frequent."""
    subphrase_length = col("n_words") - 1
    subphrases = explode(
        array(
            _slice_phrase(lit(1), subphrase_length),
            _slice_phrase(lit(2), subphrase_length),
        )
    ).alias("phrase")
    extensions_df = candidates_df.filter(subphrase_length >= 2).select(
        "root", subphrases, "count"
    )
    max_extension_counts_df = extensions_df.groupBy("root", "phrase").agg(
        F.max("count").alias("around")
    )
    joined_df = candidates_df.join(max_extension_counts_df, ["root", "phrase"], "left")
    return joined_df.filter(
        isnull("around") | (100 * col("around") < percent * col("count"))
    ).drop("around")

"""Approximate aggregations for tables where an exact result would require a large shuffle."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, length, posexplode

from tallygrove.analyses.complaints import WORD_COUNT_LEXICON, is_unredacted
from tallygrove.cluster import spread
from tallygrove.functions import text
from tallygrove.functions.literals import lookup_by_index
from tallygrove.functions.numbers import is_finite
from tallygrove.operators import sketches
from tallygrove.operators.quantiles import QUARTILES
from tallygrove.operators.terms import remove_noise_tokens, tokenize
from tallygrove.sources.tables import read_table, load_default_stop_words

TOP_WORDS = 100
PERCENTILES = [percent / 100 for percent in range(1, 100)]


def _read_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints").filter(
        col("narrative").isNotNull()
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count of each string column in the feed."""
    return sketches.distinct_profile(read_table(spark, data_dir, "complaints"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent cleaned words in the unredacted narratives, with estimated counts."""
    words = text.cleaned_words(
        col("narrative"), load_default_stop_words(spark, data_dir, WORD_COUNT_LEXICON)
    )
    unredacted_df = spread(_read_narratives(spark, data_dir).filter(is_unredacted()))
    return sketches.most_frequent_values(
        unredacted_df.select(explode(words).alias("word")), "word", TOP_WORDS
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's tokens after noise filtering and estimate its vocabulary size (term matrix width)."""
    tokens_df = tokenize(
        _read_narratives(spark, data_dir).select("product", "narrative"), "narrative"
    )
    filtered_df = remove_noise_tokens(
        tokens_df, read_table(spark, data_dir, "stop_words")
    )
    aggregates = {
        "tokens": sketches.exact_count(),
        "vocabulary_estimate": sketches.distinct_estimate(col("word")),
    }
    return sketches.summarize(filtered_df, ["product"], aggregates)


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize narrative length per company: exact min and max, and quartiles within 1% rank error."""
    lengths_df = _read_narratives(spark, data_dir).select(
        "company", length("narrative").alias("length")
    )
    aggregates = {
        "narratives": sketches.exact_count(),
        "min_length": sketches.TwoPhaseAggregate(F.min("length"), F.min),
        "quartiles": sketches.quantile_estimates(
            col("length"), list(QUARTILES.values()), rank_error=0.01
        ),
        "max_length": sketches.TwoPhaseAggregate(F.max("length"), F.max),
    }
    quartile_cols = [
        get("quartiles", index).cast("int").alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    summary_df = sketches.summarize(lengths_df, ["company"], aggregates)
    return summary_df.select(
        "company", "narratives", "min_length", *quartile_cols, "max_length"
    )


def approx_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 99 normal QQ plot points per experiment from the raw draws, each within 0.1% rank error."""
    draws_df = read_table(spark, data_dir, "sample_draws").filter(
        is_finite(col("draw_value"))
    )
    quantile_agg = sketches.quantile_estimates(
        col("draw_value"), PERCENTILES, rank_error=0.001
    )
    summary_df = sketches.summarize(
        draws_df,
        ["experiment"],
        {"draws": sketches.exact_count(), "estimates": quantile_agg},
    )
    return summary_df.select("*", posexplode("estimates")).select(
        "experiment",
        (col("pos") + 1).alias("percentile"),
        "draws",
        lookup_by_index(
            [NormalDist().inv_cdf(p) for p in PERCENTILES], col("pos"), "double"
        ).alias("z"),
        col("col").alias("estimate"),
    )

"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tallygrove.cluster import materialize, get_shuffle_partitions
from tallygrove.functions.literals import array_literal
from tallygrove.llm.arrays import total
from tallygrove.llm.boosting import BoostedTrees, BoostingSettings
from tallygrove.llm.corpus import bounded_sample, text_or_empty
from tallygrove.operators.joins import Lookup

# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20
_SUFFIX_FEATURES = ("suffix_examples", "suffix_excess_blocked")


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a lowercase host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _url_part(group: int) -> Column:
    return regexp_extract(text_or_empty("url"), _URL_PATTERN, group)


def _host() -> Column:
    return translate(_url_part(1), _UPPER_CASE, _UPPER_CASE.lower())


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the characters, in bits."""
    chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return total(transform(probabilities, lambda p: -p * log2(p)))


def _whole_word_pattern(words: Sequence[str]) -> str:
    return f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"


def _lexical_features() -> dict[str, Column]:
    url = text_or_empty("url")
    host = col("host")
    path = col("path")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "unwanted_words": count_matches(host, _whole_word_pattern(UNWANTED_HOST_WORDS)),
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(_url_part(3), "[^&;]+"),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def extract_url_features(urls: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, plus ``url``, ``host``, ``path``, ``suffix`` (TLD) and lexical features."""
    parsed = urls.select(
        struct("*").alias("row"),
        "url",
        _host().alias("host"),
        _url_part(2).alias("path"),
    )
    return parsed.withColumn("suffix", substring_index("host", ".", -1)).withColumns(
        _lexical_features()
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak ``(url, blocked)`` labels for crawled URLs, blocking hosts that contain one of ``words``.

    Trained on these alone, the model only learns the word list, so add reviewed URLs of both classes.
    """
    return pages.select(
        "url", _host().rlike(_whole_word_pattern(words)).alias("blocked")
    )


def split_by_host(
    labelled: DataFrame, test_fraction: float = 0.2, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split URLs into train and test sets. URLs from one host are similar, so they stay together to avoid leakage."""
    is_test = xxhash64(lit(seed), _host()) / 2.0**64 + 0.5 < test_fraction
    return labelled.filter(~is_test), labelled.filter(is_test)


@dataclass(frozen=True)
class UrlClassifier:
    suffixes: Lookup
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 200_000,
        settings: BoostingSettings = BoostingSettings(),
        seed: int = 1,
    ) -> "UrlClassifier":
        """Train on ``(url, blocked)`` rows, ignoring those that contain a null.

        Suffix statistics are computed over all rows, and the trees are fitted on at most ``max_examples`` of them.
        """
        valid = materialize(
            labelled.select("url", col("blocked").alias("label")).dropna()
        )
        base_rate = valid.agg(avg(col("label").cast("int"))).first()[0] or 0.0
        excess_rate = (count_if("row.label") - base_rate * count("*")) / (
            count("*") + _PRIOR_EXAMPLES
        )
        suffix_stats = (
            extract_url_features(valid).groupBy("suffix").agg(count("*"), excess_rate)
        )
        suffixes = Lookup(
            materialize(suffix_stats.toDF("suffix", *_SUFFIX_FEATURES)), ["suffix"]
        )
        sample = bounded_sample(valid, valid.columns, max_examples, seed)
        features = extract_url_features(
            sample.repartition(get_shuffle_partitions(labelled.sparkSession))
        )
        examples = materialize(
            _with_suffix_statistics(features, suffixes)
            .select("*", "row.label")
            .drop("row")
        )
        return cls(
            suffixes,
            BoostedTrees.fit(
                examples, [*_lexical_features(), *_SUFFIX_FEATURES], settings
            ),
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the ``block_probability`` of each row's ``url``, leaving all other columns unchanged."""
        features = _with_suffix_statistics(
            extract_url_features(urls.drop("block_probability")), self.suffixes
        )
        return features.select(
            "row.*", self.trees.probability().alias("block_probability")
        )

    def assess(self, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Evaluate blocking on ``(url, blocked)`` rows, returning one ``(addresses, hosts, precision, recall)`` row."""
        predicted = col("block_probability") > threshold
        actual = col("blocked")
        true_positives = count_if(predicted & actual)
        return self.score(labelled.select("url", "blocked").dropna()).agg(
            count("*").alias("addresses"),
            count_distinct(_host()).alias("hosts"),
            try_divide(true_positives, count_if(predicted)).alias("precision"),
            try_divide(true_positives, count_if(actual)).alias("recall"),
        )


def _with_suffix_statistics(features: DataFrame, suffixes: Lookup) -> DataFrame:
    return suffixes.attach(features).fillna(0, subset=_SUFFIX_FEATURES)


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rule_array = array_literal(
        [vars(rule) for rule in by_precedence],
        "struct<verdict string, host string, path string>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, a URL is blocked when
    its probability exceeds ``threshold``. A URL that is null or lacks ``://`` gets an empty host and path and is
    scored like any other. URLs are never truncated. Rows are processed independently with no shuffle, so
    duplicates are preserved and empty input returns no rows.
    """
    urls = pages.select(
        "page_id", "url", _host().alias("host"), _url_part(2).alias("path")
    )
    scored = classifier.score(urls).withColumn("fitting", _matching_rule(rules))
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )

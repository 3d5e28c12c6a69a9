"""Licence detection by canonical digest: texts are normalised, hashed and joined to the hashes of known licences.

A *passage* is a full licence text or one of its paragraphs. It is split on copyright holder placeholders into
*segments*, each with its own digest. A document's word n-grams are joined by digest to each passage's longest
segment (the anchor), and the remaining segments are then verified around that position.

A document matches a licence only if it contains the full text, with no changed or inserted clauses. A match on
paragraphs alone is reported as a *fragment*, which indicates a modified or truncated licence.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_prepend,
    arrays_overlap,
    bool_or,
    broadcast,
    col,
    collect_set,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallygrove.cluster import broadcast_if_small, materialize
from tallygrove.llm.arrays import let, prefix_scan
from tallygrove.llm.corpus import create_literal_table, text_or_empty
from tallygrove.llm.license_catalogue import HOLDER, iter_license_texts
from tallygrove.llm.word_runs import plain_words, ngram_key, with_ngram_keys
from tallygrove.operators.columns import union_all

MAX_HOLDER_WORDS = 8
# Approximate number of segment digests (about 30 MB) broadcast in each pass over the documents.
SEGMENTS_PER_PASS = 200_000
RIGHTS_RESERVED_WORDS = ("all", "rights", "reserved")
# Maps spelling variants in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "organis": "organiz",
    "programme": "program",
    "sub-licens": "sublicens",
    "whilst": "while",
}

_SEPARATOR = r"[^\p{L}\p{N}\n]"
# Matches a line starting with "copyright", an optional "c", and a year.
_DATED_COPYRIGHT_LINE = rf"(?md)^{_SEPARATOR}*+copyright{_SEPARATOR}++(?:c{_SEPARATOR}++)?[0-9]{{4}}(?![\p{{L}}\p{{N}}]).*+"
# Matches any copyright line, up to "all rights reserved" if present. Requiring a marker or a year
# excludes wrapped sentences that happen to start with "copyright".
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:copyright\h*+(?:\(c\)|©|[\[<{]|[0-9]{4})|©|\(c\)\h*+[0-9]{4})"
    r".*?(?=all rights reserved|$)"
)
# Clause numbers are stripped because copies of a licence may use either numbers or bullets.
_CLAUSE_NUMBER = rf"(?md)^{_SEPARATOR}*+[0-9]{{1,2}}[.)](?=\h)"
_VERSION_WORD = r"\bv(?:ersion|\.)?+\s*+(?=[0-9])"
_PREFIX_WORDS = 3


@dataclass(frozen=True)
class Normalisation:
    """Transforms applied to lowercased documents and licence texts before tokenising them into alphanumeric words.

    With ``whole_lines``, a match must start and end on line boundaries, which excludes inline mentions.
    """

    of_documents: Callable[[Column], Column]
    of_wordings: Callable[[Column], Column]
    whole_lines: bool


def _normalise_spelling(text: Column) -> Column:
    text = regexp_replace(
        regexp_replace(text, f"{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER}", ""),
        _VERSION_WORD,
        "v",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


# Ignores copyright lines, clause numbers and spelling variants.
LENIENT = Normalisation(_normalise_spelling, _normalise_spelling, whole_lines=True)
# Matches licence texts word for word at any position. Only dated copyright lines in the documents are ignored.
LITERAL = Normalisation(
    lambda text: regexp_replace(text, _DATED_COPYRIGHT_LINE, ""),
    lambda text: text,
    False,
)


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences, file headers and one-line notices as ``(license, text)``. Union to add your own."""
    records = (
        {"license": license_id, "text": text}
        for license_id, text in iter_license_texts()
    )
    return create_literal_table(spark, records, "license string, text string")


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame,
    normalisation: Normalisation = LENIENT,
    segments_per_pass: int = SEGMENTS_PER_PASS,
) -> DataFrame:
    """Return ``(doc_id, licenses, fragments, is_license, rights_reserved, digest)`` for each document.

    ``catalogue`` maps each ``text`` to a ``license``; the ``<holder>`` placeholder matches one to eight words.
    ``fragments`` is the sorted list of other licences with a matched paragraph that is not part of any fully matched
    text. ``is_license`` is true if the document is exactly one licence text, ignoring a leading "all rights reserved".
    ``rights_reserved`` is true if it contains that phrase and no licence. ``digest`` is the SHA-256 of all its
    normalised words.

    Texts are never truncated. Rows with the same id, including null, are aggregated and report their minimum digest.
    A text without words has a null digest and no licence. Catalogue rows with no words or with a null are ignored.
    Empty input returns no rows. Only matches and one digest per document are shuffled.
    """
    patterns, passage_metadata = _build_passage_tables(catalogue, normalisation)
    num_passes = -(
        -patterns.agg(F.sum(size("segments"))).first()[0] // segments_per_pass
    )
    pattern_batches = [
        patterns.filter(pmod("passage", num_passes) == index)
        for index in range(num_passes)
    ]
    matches = union_all(
        materialize(_match_passages(batch, documents, normalisation))
        for batch in pattern_batches
    )
    matched_passages = col("held")
    per_document = (
        matches.join(broadcast_if_small(passage_metadata), "passage", "left")
        .groupBy("doc_id")
        .agg(
            collect_set(
                when(isnotnull("passage"), struct(*passage_metadata.columns))
            ).alias("held"),
            bool_or(col("is_all") & (size("wording_of") > 0)).alias("is_license"),
            F.min("digest").alias("digest"),
        )
    )
    licenses = array_distinct(flatten(matched_passages["wording_of"]))
    standalone_passages = F.filter(
        matched_passages,
        lambda x: ~array_contains(
            flatten(matched_passages["paragraphs"]), x["passage"]
        ),
    )
    return per_document.select(
        "doc_id",
        sort_array(licenses).alias("licenses"),
        sort_array(
            array_except(flatten(standalone_passages["paragraph_of"]), licenses)
        ).alias("fragments"),
        "is_license",
        (
            array_contains(matched_passages["is_reservation"], True)
            & (size(licenses) == 0)
        ).alias("rights_reserved"),
        "digest",
    )


def _match_passages(
    patterns: DataFrame, documents: DataFrame, normalisation: Normalisation
) -> DataFrame:
    """Return a row per matched ``passage`` and one with the document's ``digest``. ``is_all`` flags full-text matches."""
    words = col("words")
    position = col("at")
    passage = col("passage")
    lines = normalisation.of_documents(lower(text_or_empty())).alias("lines")
    tokenised = documents.select("doc_id", lines).withColumn(
        "words", plain_words(col("lines"))
    )
    ngrams = with_ngram_keys(tokenised, patterns.agg(collect_set("size")).first()[0])
    candidates = ngrams.join(
        broadcast(patterns.select("key", "length").distinct()), "key", "left"
    )
    candidate_digest = when(
        isnotnull("length"), _digest(F.slice(words, position + 1, col("length")))
    ).alias("longest")
    hashed = candidates.filter((position == 0) | isnotnull("length")).select(
        "doc_id", "lines", words, position, candidate_digest
    )
    matched = hashed.join(
        broadcast(patterns.drop("key", "size", "length")), "longest", "left"
    )

    body_start = when(
        F.slice(words, 1, len(RIGHTS_RESERVED_WORDS))
        == lit(list(RIGHTS_RESERVED_WORDS)),
        len(RIGHTS_RESERVED_WORDS),
    ).otherwise(0)
    is_full_match = passage.isNotNull() & array_contains(
        _find_match_ends(array(body_start)), size(words)
    )
    return matched.filter((position == 0) | passage.isNotNull()).select(
        "doc_id",
        when(
            passage.isNotNull()
            & (is_full_match | _is_passage_match(normalisation.whole_lines)),
            passage,
        ).alias("passage"),
        is_full_match.alias("is_all"),
        when(position == 0, sha2(nullif(array_join(words, ""), lit("")), 256)).alias(
            "digest"
        ),
    )


def _digest(words: Column) -> Column:
    return unhex(sha2(array_join(words, " "), 256))


def _build_passage_tables(
    catalogue: DataFrame, normalisation: Normalisation
) -> tuple[DataFrame, DataFrame]:
    """Build two materialized tables for the distinct passages: match patterns and licence metadata."""

    def split_segments(text: Column) -> Column:
        return transform(
            split(normalisation.of_wordings(lower(text)), HOLDER), plain_words
        )

    def hash_passage(segments: Column) -> Column:
        return xxhash64(to_json(segments))

    def build_segment(words: Column, index: Column) -> Column:
        holder_count = (index > 0).cast("int").alias("holders")
        return struct(
            holder_count, size(words).alias("length"), _digest(words).alias("digest")
        )

    rights_notice = create_literal_table(
        catalogue.sparkSession,
        [{"text": " ".join(RIGHTS_RESERVED_WORDS)}],
        "license string, text string",
    )
    passage_segments = transform(
        array_prepend(split("text", "\n\n"), col("text")), split_segments
    ).alias("parts")
    segmented = materialize(
        catalogue.select("license", "text")
        .dropna()
        .union(rights_notice)
        .select("license", passage_segments)
    )
    with_ids = segmented.withColumn("numbers", transform("parts", hash_passage))
    exploded = with_ids.select(
        "license", "numbers", posexplode("parts").alias("place", "words")
    )
    is_full_text = (col("place") == 0) & isnotnull("license")
    paragraph_ids = when(is_full_text, F.slice("numbers", 2, size("numbers")))
    passages = materialize(
        exploded.filter(size(flatten("words")) > 0)
        .groupBy("words")
        .agg(
            F.min(hash_passage(col("words"))).alias("passage"),
            collect_set(when(is_full_text, col("license"))).alias("wording_of"),
            collect_set(when(col("place") > 0, col("license"))).alias("paragraph_of"),
            array_distinct(flatten(collect_set(paragraph_ids))).alias("paragraphs"),
            bool_or(isnull("license")).alias("is_reservation"),
        )
    )

    lengths = col("segments.length")
    anchor_words = get("words", col("holders"))
    prefix_size = col("size")
    with_anchors = passages.withColumn(
        "segments", transform("words", build_segment)
    ).withColumns(
        {
            "holders": (array_position(lengths, array_max(lengths)) - 1).cast("int"),
            "length": array_max(lengths),
            "size": least(array_max(lengths), lit(_PREFIX_WORDS)),
        }
    )
    patterns = with_anchors.select(
        "passage",
        "segments",
        "holders",
        "length",
        prefix_size,
        aggregate(F.slice(lengths, 1, col("holders")), lit(0), operator.add).alias(
            "words_before"
        ),
        ngram_key(anchor_words, lit(0), prefix_size).alias("key"),
        _digest(anchor_words).alias("longest"),
    )
    return materialize(patterns), passages.drop("words")


def _is_passage_match(whole_lines: bool) -> Column:
    """Check that the passage matches around its anchor at position ``at``, allowing for ``holders`` preceding names."""
    max_start = col("at") - col("words_before") - col("holders")
    starts = F.filter(
        sequence(max_start - (MAX_HOLDER_WORDS - 1) * col("holders"), max_start),
        lambda start: start >= 0,
    )
    is_match = size(_find_match_ends(starts)) > 0
    if not whole_lines:
        return is_match
    line_ends = prefix_scan(
        transform(split("lines", "\n"), lambda line: size(plain_words(line))),
        operator.add,
    )
    line_bounds = array_prepend(line_ends, 0)
    return is_match & let(
        line_bounds,
        lambda bounds: arrays_overlap(
            _find_match_ends(array_intersect(starts, bounds)), bounds
        ),
    )


def _find_match_ends(starts: Column) -> Column:
    """Return the end positions in ``words`` of all matches of ``segments`` that begin at one of ``starts``."""

    def match_segment(positions: Column, segment: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            digest_matches = (
                _digest(F.slice("words", pos + 1, segment["length"]))
                == segment["digest"]
            )
            return (pos <= size("words")) & digest_matches

        holder_lengths = sequence(
            segment["holders"], segment["holders"] * MAX_HOLDER_WORDS
        )
        candidates = flatten(
            transform(
                positions,
                lambda pos: transform(holder_lengths, lambda offset: pos + offset),
            )
        )
        return transform(
            F.filter(array_distinct(candidates), matches_at),
            lambda pos: pos + segment["length"],
        )

    return aggregate("segments", starts, match_segment)

"""Report queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` inputs."""

import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lit,
    lower,
    nullif,
    sha2,
    struct,
)

from tallygrove.cluster import materialize, new_scratch_path, spread
from tallygrove.llm.arrays import sort_array_by
from tallygrove.llm.collocations import mine_collocations
from tallygrove.llm.corpus import create_literal_table, read_corpus_table
from tallygrove.llm.decontamination import find_leaks
from tallygrove.llm.edit_leaks import find_edited_copies
from tallygrove.llm.jaccard_join import join_similar
from tallygrove.llm.licenses import LITERAL, default_catalogue, scan_licenses
from tallygrove.llm.markov import RandomnessModel
from tallygrove.llm.minhash import SimilaritySettings
from tallygrove.llm.mixing import Mixture
from tallygrove.llm.near_duplicates import find_near_duplicates
from tallygrove.llm.personal_data import RECOGNIZERS, find_personal_data
from tallygrove.llm.quality_classifier import MIN_SCORE, QualityClassifier
from tallygrove.llm.quality_rules import evaluate_quality
from tallygrove.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    find_secrets,
    generate_labelled_samples,
)
from tallygrove.llm.spans import count_spans, kind_rank, format_spans
from tallygrove.llm.token_files import read_tokens, write_tokens
from tallygrove.llm.url_filter import UrlClassifier, UrlRule, classify_urls
from tallygrove.llm.vector_codes import ProductQuantizer, is_encodable
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.joins import attach

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
NUM_FOLDS = 5
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Licenses that are detected by a mention of their name alone.
NAMED_LICENSES = (
    "MIT License",
    "Apache License, Version 2.0",
    "GNU General Public License, version 3",
    "CC BY-NC 4.0",
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier, excluding the labels of the 20% holdout set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_holdout()
    )
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def plan_source_mixture(documents_df: DataFrame) -> Mixture:
    """Plan a mixture with the input's word count, cycling ``SOURCE_WEIGHTS`` over sources and upsampling at most 3x."""

    def cycle_weights(_: Sequence[str | None]) -> Iterator[int]:
        return cycle(SOURCE_WEIGHTS)

    return Mixture.plan(documents_df, {"source": cycle_weights})


def round_trip_token_files(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files to the shared scratch directory and read them back.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = new_scratch_path(documents_df.sparkSession, "tokens")
    write_tokens(
        documents_df,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_tokens(documents_df.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mixture = plan_source_mixture(_documents(spark, data_dir))
    sources_df = mixture.target_table().selectExpr(
        "value AS source", "size AS source_size", "words AS target"
    )
    mixture_df = attach(
        mixture.copies().withColumn("source", col("cell")[0]), sources_df, ["source"]
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a word bigram similarity of 0.8 and flag the document to keep in each cluster."""
    clusters_df = find_near_duplicates(
        _documents(spark, data_dir), SimilaritySettings(shingle_words=2)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters_df.select("doc_id", "n_shingles", "component_id", is_canonical)


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_numpy())
        ],
        pa.int64(),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and length in the token files, with the CRC-32 of the token IDs read back."""
    tokens_df = round_trip_token_files(read_corpus_table(spark, data_dir, "documents"))
    return tokens_df.select(
        "doc_id",
        "start",
        "n_tokens",
        arrow_udf(_checksums, "long")("ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_quality_classifier(spark, data_dir).score(col("text")).alias("score")
    scored_df = _documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def similar_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with the position and similarity of the matching passage."""
    return find_leaks(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark items found in a document with up to 20% of their words edited, and the edit distance."""
    return find_edited_copies(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def get_url_verdicts(pages_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on ``(url, blocked)`` rows."""
    return classify_urls(pages_df, UrlClassifier.fit(labelled_df), URL_RULES)


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full and partial matches of common public licenses, comma-separated or null if none."""
    licenses_df = scan_licenses(_documents(spark, data_dir), default_catalogue(spark))
    return licenses_df.withColumns(
        {
            name: nullif(array_join(name, ","), lit(""))
            for name in ("licenses", "fragments")
        }
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents and package files for the licenses in the ``license_catalog`` table and ``NAMED_LICENSES``."""
    named_licenses_df = create_literal_table(
        spark, ({"license": name} for name in NAMED_LICENSES), "license string"
    )
    custom_catalogue_df = read_corpus_table(spark, data_dir, "license_catalog")
    catalogue_df = custom_catalogue_df.union(
        named_licenses_df.select("license", "license")
    ).toDF("license", "text")
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name in ("documents", "package_files")
    }
    combined_df = stack_tables(
        {name: spread(df.select("doc_id", "text")) for name, df in tables.items()},
        "table_name",
    )
    licenses_df = scan_licenses(
        combined_df.withColumn("doc_id", struct("table_name", "doc_id")),
        catalogue_df,
        LITERAL,
    )
    return licenses_df.select(
        "doc_id.*", "licenses", "fragments", "is_license", "rights_reserved"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_documents(spark, data_dir)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "distance"
    )


def _summarize_spans(
    spans_df: DataFrame, sorted_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))
    return spans_df.select("doc_id", sorted_spans.alias("spans")).select(
        "doc_id",
        *[count_spans(spans, kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans by type and position, with counts and a digest of context-independent types."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    sorted_spans = sort_array_by(
        col("spans"), lambda span: [kind_rank(span, kinds), span["start"]]
    )
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_certain
    ]
    return _summarize_spans(
        find_personal_data(_documents(spark, data_dir)),
        sorted_spans,
        high_confidence_kinds,
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets by position and type, with counts and a digest of known-pattern matches."""
    model = RandomnessModel.fit(
        generate_labelled_samples(read_corpus_table(spark, data_dir, "documents"))
    )
    sorted_spans = sort_array_by(
        col("spans"),
        lambda span: [span["start"], kind_rank(span, [*SECRET_PATTERNS, RANDOM_KIND])],
    )
    return _summarize_spans(
        find_secrets(_documents(spark, data_dir), model),
        sorted_spans,
        list(SECRET_PATTERNS),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language: count ``a``, left/right counts ``l``/``r``, total words ``n``."""
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return mine_collocations(_documents(spark, data_dir)).withColumnsRenamed(
        short_names
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at an exact Jaccard similarity threshold of 0.8 on five-word shingles."""
    return join_similar(_documents(spark, data_dir))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to eight bytes, reporting its quantization error and the total for its label."""
    embeddings_df = spread(read_corpus_table(spark, data_dir, "embeddings")).filter(
        is_encodable(col("embedding"))
    )
    quantizer = ProductQuantizer.fit(embeddings_df)
    encoded_df = embeddings_df.select(
        "vec_id", "label", quantizer.encode(col("embedding")).alias("encoded")
    )
    codes_df = materialize(encoded_df.select("vec_id", "label", "encoded.*"))
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach(codes_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(quantizer.digest).alias("codebooks_sha256"),
    )

"""Jobs that validate the classifier's inputs and write the features and encodings derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.cluster import collect_bounded
from tallygrove.functions.literals import lookup_by_index
from tallygrove.jobs.output import write_table
from tallygrove.models.features import (
    ALL_CATEGORIES,
    MAX_MODEL_ROWS,
    TrainingSet,
    keyword_columns,
    expand_keyword_counts,
)
from tallygrove.operators.categories import (
    encode_levels,
    indicator_numbers,
    level_codes,
    one_hot,
)
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.term_matrix import index_terms, to_long_form, to_sparse_rows
from tallygrove.operators.terms import StemmedCorpus
from tallygrove.operators.validation import (
    find_rule_violations,
    is_filled,
    rule_summary,
)
from tallygrove.sources.tables import (
    PRODUCTS,
    read_parquet,
    read_stop_words,
    require_schema,
)
from tallygrove.sources.versioned import resolve_parquet_paths, read_output

# Maps each categorical column to the name of its encoded column.
CODE_COLUMNS = {
    "product": "product_level",
    "company": "company_level",
    "state": "state_level",
    "zip_code": "zip_level",
}


def read_training_set(
    spark: SparkSession, training: str, stop_words: str, **options
) -> TrainingSet:
    """Build a training set from the Parquet tables at the two paths. ``options`` are passed to ``TrainingSet``."""
    training_df = read_parquet(spark, training, "training_complaints")
    return TrainingSet(training_df, read_stop_words(spark, stop_words), **options)


def _build_validation_rules() -> dict[str, Column]:
    completeness_rules = {
        f"missing_{column}": is_filled(col(column))
        for column in ("narrative", *ALL_CATEGORIES)
    }
    return completeness_rules | {"not_web": col("submitted_via") == "Web"}


def validate_inputs(
    spark: SparkSession, training: str, scoring: str, output: str
) -> DataFrame:
    """Validate the classifier's inputs, write violations to ``failures`` and return a count per rule.

    Fails fast if a column is missing or has the wrong type.
    """
    training_df = require_schema(
        spark.read.parquet(*resolve_parquet_paths(spark, training)),
        "training_complaints",
    )
    scoring_df = require_schema(
        spark.read.parquet(*resolve_parquet_paths(spark, scoring)), "scoring_complaints"
    )
    label_rule = {"unknown_product": col("product").isin(*PRODUCTS.values())}
    checks = {
        "training": (training_df, "record_id", _build_validation_rules() | label_rule),
        "scoring": (scoring_df, "problem_id", _build_validation_rules()),
    }
    failures = {
        dataset: find_rule_violations(*check) for dataset, check in checks.items()
    }
    write_table(output, "failures", stack_tables(failures, "dataset"))
    return stack_tables(
        {
            dataset: rule_summary(df, rules)
            for dataset, (df, _, rules) in checks.items()
        },
        "dataset",
    )


def write_vocabulary(training: TrainingSet, output: str) -> DataFrame:
    """Write ``vocabulary``: each keyword with its index and its column name in the wide feature tables."""
    index = col("id")
    vocabulary_df = training.spark.range(
        len(training.vocabulary), numPartitions=1
    ).select(
        lookup_by_index(training.vocabulary, index).alias("stem"),
        index.cast("int").alias("term_index"),
        lookup_by_index(keyword_columns(training.vocabulary), index).alias(
            "column_name"
        ),
    )
    return write_table(output, "vocabulary", vocabulary_df)


def store_training_features(
    spark: SparkSession, training: str, stop_words: str, output: str
) -> DataFrame:
    """Write ``vocabulary`` and the wide ``training_features`` table, with one count column per keyword."""
    training_set = read_training_set(spark, training, stop_words)
    write_vocabulary(training_set, output)
    return write_table(
        output,
        "training_features",
        expand_keyword_counts(training_set.keyword_counts(), training_set.vocabulary),
    )


def store_scoring_features(
    spark: SparkSession, scoring: str, stop_words: str, output: str
) -> DataFrame:
    """Write the wide ``scoring_features`` table, using the existing ``vocabulary`` in the output directory."""
    vocabulary_rows = collect_bounded(
        read_output(spark, output, "vocabulary"), MAX_MODEL_ROWS, "keywords"
    )
    vocabulary = [
        row.stem for row in sorted(vocabulary_rows, key=lambda row: row.term_index)
    ]
    scoring_df = read_parquet(spark, scoring, "scoring_complaints").select(
        "problem_id", "company", "narrative"
    )
    corpus = StemmedCorpus(scoring_df, "narrative", read_stop_words(spark, stop_words))
    return write_table(
        output,
        "scoring_features",
        expand_keyword_counts(
            corpus.keyword_counts("problem_id", vocabulary), vocabulary
        ),
    )


def write_term_matrix(corpus: StemmedCorpus, key_column: str, output: str) -> DataFrame:
    """Write the indexed ``terms`` of a corpus and its sparse document-term ``matrix``, and return the matrix."""
    terms_df = write_table(
        output, "terms", index_terms(corpus.totals().select("stem").distinct())
    )
    return write_table(
        output,
        "matrix",
        to_sparse_rows(
            corpus.documents, key_column, corpus.term_counts(key_column), terms_df
        ),
    )


def explode_term_matrix(spark: SparkSession, key_column: str, output: str) -> DataFrame:
    """Return the non-zero entries of the matrix stored in ``output`` in long format, with their stems."""
    return to_long_form(
        read_output(spark, output, "matrix"),
        key_column,
        read_output(spark, output, "terms"),
    )


def encode_factors(spark: SparkSession, training: str, output: str) -> DataFrame:
    """Write the category ``levels`` of product, company, state and ZIP code, and return the label-encoded records."""
    training_df = read_parquet(spark, training, "training_complaints").select(
        "record_id", *CODE_COLUMNS
    )
    levels_df = write_table(
        output, "levels", level_codes(training_df, list(CODE_COLUMNS))
    )
    return encode_levels(training_df, levels_df, CODE_COLUMNS).drop(*CODE_COLUMNS)


def encode_indicators(
    spark: SparkSession, training: str, scoring: str, output: str
) -> DataFrame:
    """Write the ``indicators`` derived from the labelled rows, and return both datasets one-hot encoded with them."""
    training_df = read_parquet(spark, training, "training_complaints").filter(
        col("product").isNotNull()
    )
    scoring_df = read_parquet(spark, scoring, "scoring_complaints")
    indicators_df = write_table(
        output, "indicators", indicator_numbers(training_df, ALL_CATEGORIES)
    )
    datasets = {
        "training": training_df.select(col("record_id").alias("id"), *ALL_CATEGORIES),
        "scoring": scoring_df.select(col("problem_id").alias("id"), *ALL_CATEGORIES),
    }
    return one_hot(stack_tables(datasets, "dataset"), indicators_df, ALL_CATEGORIES)

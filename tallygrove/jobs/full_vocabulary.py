"""Jobs that use the full document-term matrix of the complaints, without vocabulary pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, size

from tallygrove.cluster import run_concurrently, kept_in_place, materialize
from tallygrove.functions.vectors import nonzero_entries, vector_size
from tallygrove.jobs.output import write_table
from tallygrove.models.features import ALL_CATEGORIES, FOLDS
from tallygrove.models.naive_bayes import predict_out_of_fold
from tallygrove.models.sparse_features import list_predictors, to_vectors
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.keywords import NO_FOLD
from tallygrove.operators.metrics import accuracy
from tallygrove.operators.ranking import latest_per_key
from tallygrove.operators.sampling import fold_number
from tallygrove.operators.sparse_correlation import MIN_CORRELATION, strong_correlations
from tallygrove.operators.terms import StemmedCorpus, count_stems
from tallygrove.sources.tables import read_parquet, read_stop_words
from tallygrove.sources.versioned import VersionedTable, read_output


def store_sparse_matrices(
    spark: SparkSession, training: str, scoring: str, stop_words: str, output: str
) -> None:
    """Write the complaints as MLlib vectors over all stems and category levels in the labelled data.

    Writes ``predictors`` (the name of each feature), ``training_matrix`` (labelled by product and
    partitioned by fold) and ``scoring_matrix``.
    """
    stop_list = read_stop_words(spark, stop_words)
    feature_cols = ["narrative", *ALL_CATEGORIES]
    labelled_df = read_parquet(spark, training, "training_complaints").dropna(
        subset="product"
    )
    training_df = labelled_df.select(
        "record_id",
        "product",
        fold_number(labelled_df, "record_id", FOLDS).alias("fold"),
        *feature_cols,
    )
    training_corpus = StemmedCorpus(training_df, "narrative", stop_list)
    predictors_df = write_table(
        output, "predictors", list_predictors(training_corpus, ALL_CATEGORIES)
    )

    def write_training_matrix() -> None:
        vectors_df = to_vectors(
            training_corpus, "record_id", ALL_CATEGORIES, predictors_df
        )
        VersionedTable(spark, f"{output}/training_matrix").replace(vectors_df, ["fold"])

    def write_scoring_matrix() -> None:
        scoring_df = read_parquet(spark, scoring, "scoring_complaints").select(
            "problem_id", *feature_cols
        )
        scoring_corpus = StemmedCorpus(scoring_df, "narrative", stop_list)
        write_table(
            output,
            "scoring_matrix",
            to_vectors(scoring_corpus, "problem_id", ALL_CATEGORIES, predictors_df),
        )

    run_concurrently(spark, write_training_matrix, write_scoring_matrix)


def classify_sparse_matrices(spark: SparkSession, output: str) -> DataFrame:
    """Fit naive Bayes on the matrices in the output folder. Writes ``predictions`` and ``held_out_accuracy``.

    Labelled rows get out-of-fold predictions. Unlabelled rows are scored by a model trained on all folds.
    """
    training_df, scoring_df = (
        read_output(spark, output, f"{name}_matrix") for name in ("training", "scoring")
    )
    datasets = {
        "training": training_df.selectExpr(
            "record_id AS id", "product AS label", "fold", "features"
        ),
        "scoring": scoring_df.selectExpr(
            "problem_id AS id",
            "string(NULL) AS label",
            f"{NO_FOLD} AS fold",
            "features",
        ),
    }
    features = col("features")
    size_cols = {
        "width": vector_size(features),
        "nonzero": size(nonzero_entries(features)),
    }
    matrix_df = stack_tables(datasets, "dataset").withColumns(size_cols)
    predictions_df = predict_out_of_fold(
        matrix_df, read_output(spark, output, "predictors").count(), FOLDS
    )
    output_df = predictions_df.withColumn(
        "fold", nullif("fold", lit(NO_FOLD))
    ).withColumnRenamed("label", "product")
    written_df = write_table(output, "predictions", output_df)
    held_out_df = written_df.filter("dataset = 'training'").withColumnRenamed(
        "product", "truth"
    )
    write_table(output, "held_out_accuracy", accuracy(held_out_df))
    return written_df


def classify_by_full_vocabulary(
    spark: SparkSession, training: str, scoring: str, stop_words: str, output: str
) -> DataFrame:
    """Write the sparse matrices, train a product classifier on them and score the unlabelled complaints."""
    store_sparse_matrices(spark, training, scoring, stop_words, output)
    return classify_sparse_matrices(spark, output)


def correlate_terms(
    spark: SparkSession,
    training: str,
    stop_words: str,
    output: str,
    threshold: float = MIN_CORRELATION,
) -> DataFrame:
    """Write ``term_correlations``: stem pairs whose counts have a strong positive or negative correlation."""
    documents_df = read_parquet(spark, training, "training_complaints")
    term_counts_df = StemmedCorpus(
        documents_df, "narrative", read_stop_words(spark, stop_words)
    ).term_counts("record_id")
    with kept_in_place(term_counts_df) as matrix_df:
        correlations_df = strong_correlations(
            matrix_df, "record_id", documents_df.count(), threshold
        )
    return write_table(output, "term_correlations", correlations_df)


def find_unseen_terms(
    spark: SparkSession, feed: str, training: str, stop_words: str, output: str
) -> DataFrame:
    """Write ``unseen_terms``: the out-of-vocabulary rate for the latest version of each complaint.

    A rising share of tokens missing from the training narratives indicates that the classifier needs retraining.
    """
    stop_list = read_stop_words(spark, stop_words)
    training_stems_df = count_stems(
        read_parquet(spark, training, "training_complaints"), "narrative", stop_list
    )
    versions_df = read_parquet(spark, feed, "complaints").select(
        "complaint_id", "exported_at", "narrative"
    )
    latest_df = latest_per_key(versions_df, "complaint_id", "exported_at").dropna(
        subset="narrative"
    )
    vocabulary_df, corpus = run_concurrently(
        spark,
        lambda: materialize(training_stems_df),
        lambda: StemmedCorpus(materialize(latest_df), "narrative", stop_list),
    )
    return write_table(
        output, "unseen_terms", corpus.coverage("complaint_id", vocabulary_df)
    )

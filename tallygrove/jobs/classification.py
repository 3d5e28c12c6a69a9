"""Jobs that train a complaint classifier and score new complaints."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, try_divide, when

from tallygrove.jobs.features import read_training_set
from tallygrove.jobs.output import ResumableStages, write_table, write_tables
from tallygrove.models.classifier import Classifier, ModelSettings
from tallygrove.models.features import COMPANY_ONLY, FOLDS, ColumnRoles, TrainingSet
from tallygrove.models.forest import ForestSettings
from tallygrove.models.tree import TreeSettings
from tallygrove.models.tuning import compare_candidates, forest_fold_metrics
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.profiling import profile_missing
from tallygrove.sources.deliveries import (
    number_accepted_records,
    quarantined,
    read_deliveries,
)
from tallygrove.sources.tables import PRODUCTS, read_parquet, read_stop_words

# State and ZIP code are not predictive of the product, so the classifier excludes them.
REDUCED_ROLES = ColumnRoles(categories=COMPANY_ONLY)


def train_classifier(
    spark: SparkSession,
    training: str,
    stop_words: str,
    model: str,
    settings: ForestSettings = ForestSettings(),
) -> Classifier:
    """Fit a random forest on the labelled complaints and save it with its feature recipe to ``model``."""
    return _fit_and_save(
        read_training_set(spark, training, stop_words, roles=REDUCED_ROLES),
        settings,
        model,
    )


def train_tree(
    spark: SparkSession,
    training: str,
    stop_words: str,
    model: str,
    settings: TreeSettings = TreeSettings(),
) -> Classifier:
    """Fit a pruned tree on all predictors of the labelled complaints and save it with its feature recipe to ``model``."""
    return _fit_and_save(
        read_training_set(spark, training, stop_words), settings, model
    )


def _fit_and_save(
    training: TrainingSet, settings: ModelSettings, model: str
) -> Classifier:
    classifier = Classifier.fit(training, settings)
    classifier.save(model)
    return classifier


def score_complaints(
    spark: SparkSession, model: str, scoring: str, output: str
) -> DataFrame:
    """Score complaints with a saved tree or forest and write ``predictions``."""
    scoring_df = read_parquet(spark, scoring, "scoring_complaints")
    predictions_df = Classifier.load(spark, model).predict(scoring_df, "problem_id")
    return write_table(output, "predictions", predictions_df)


def _tune_and_refit(
    stages: ResumableStages, training_set: TrainingSet, settings: ForestSettings
) -> Row:
    """Write ``fold_metrics``, ``tuning`` and the refitted ``model`` unless finished, and return the best candidate."""
    fold_metrics_df = stages.table(
        "fold_metrics", lambda: forest_fold_metrics(training_set, settings)
    )
    best_candidate = (
        stages.table("tuning", lambda: compare_candidates(fold_metrics_df))
        .filter("is_best")
        .first()
    )
    if not stages.is_finished("model"):
        Classifier.fit(training_set, replace(settings, mtry=best_candidate.mtry)).save(
            stages.path("model"), **stages.notes
        )
    return best_candidate


def tune_and_classify(
    spark: SparkSession,
    training: str,
    scoring: str,
    stop_words: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Tune a forest by cross-validation, refit the best candidate on all labelled rows and score new complaints.

    Writes ``input_profile``, ``fold_metrics``, ``tuning``, ``model`` and ``predictions``, and returns
    ``predictions``. Selects the forest with the highest validation AUC. Reruns skip finished stages.
    """
    stages = ResumableStages(spark, output, [training, stop_words], settings)
    scoring_stages = ResumableStages(
        spark, output, [training, stop_words, scoring], settings
    )
    scoring_df = read_parquet(spark, scoring, "scoring_complaints")
    inputs = {
        "training_complaints": read_parquet(spark, training, "training_complaints"),
        "scoring_complaints": scoring_df,
    }
    scoring_stages.table("input_profile", lambda: profile_missing(inputs))

    training_set = read_training_set(
        spark,
        training,
        stop_words,
        roles=REDUCED_ROLES,
        folds=FOLDS,
        seed=settings.seed,
    )
    best_candidate = _tune_and_refit(stages, training_set, settings)

    def predict() -> DataFrame:
        return (
            Classifier.load(spark, stages.path("model"))
            .predict(scoring_df, "problem_id")
            .select(
                "problem_id",
                "predicted",
                lit(best_candidate.mtry).alias("mtry"),
                lit(best_candidate.accuracy).cast("double").alias("cv_accuracy"),
                lit(settings.trees).alias("trees"),
            )
        )

    return scoring_stages.table("predictions", predict)


def estimate_scoring_error(
    spark: SparkSession,
    training: str,
    scoring: str,
    stop_words: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Tune and classify, then write the estimated error rate on the scoring data to ``expected_error``.

    The training and scoring data may have different class distributions, and error rates vary by product.
    The per-class out-of-bag errors are therefore weighted separately by each distribution.
    """
    predictions_df = tune_and_classify(
        spark, training, scoring, stop_words, output, settings
    )
    training_df = read_parquet(spark, training, "training_complaints")
    oob_df = Classifier.load(spark, f"{output}/model").predict_out_of_bag(
        training_df, REDUCED_ROLES.key, REDUCED_ROLES.label
    )
    class_errors_df = oob_df.groupBy(col("truth").alias("product")).agg(
        count("*").alias("training_rows"),
        expr("avg(int(truth != predicted))").alias("class_error"),
    )
    predicted_counts_df = predictions_df.groupBy(col("predicted").alias("product")).agg(
        count("*").alias("predicted_rows")
    )
    global_window = Window.partitionBy()
    class_error = col("class_error")
    distribution_columns, weighted_errors = [], []
    for prefix, dataset in (("training", "training"), ("predicted", "scoring")):
        row_count = col(f"{prefix}_rows")
        distribution_columns += [
            row_count,
            try_divide(row_count, F.sum(row_count).over(global_window)).alias(
                f"{prefix}_share"
            ),
        ]
        total_weight = F.sum(when(class_error.isNotNull(), row_count)).over(
            global_window
        )
        weighted_errors += [
            try_divide(
                F.sum(row_count * class_error).over(global_window), total_weight
            ).alias(f"{dataset}_mix_error")
        ]
    per_product_df = class_errors_df.join(
        predicted_counts_df, "product", "left"
    ).fillna(0, ["predicted_rows"])
    return write_table(
        output,
        "expected_error",
        per_product_df.select(
            "product", *distribution_columns, class_error, *weighted_errors
        ),
    )


def classify_deliveries(
    spark: SparkSession,
    training_inbox: str,
    scoring_inbox: str,
    stop_words: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    multi_line: bool = True,
) -> DataFrame:
    """Tune a forest on the CSV files in ``training_inbox``, then score both the training and scoring records.

    Records are numbered from 1 in each dataset, by file and position. Those with a narrative and one of the
    four products are ``usable`` for training; with fewer than one per fold, all predictions are null. Writes
    ``records``, ``quarantine``, ``input_profile``, ``fold_metrics``, ``tuning``, ``model`` and
    ``predictions``, and returns ``predictions``.
    """
    input_dirs = {"training": training_inbox, "scoring": scoring_inbox}
    raw_dfs = {
        dataset: read_deliveries(spark, [input_dir], multi_line)
        for dataset, input_dir in input_dirs.items()
    }
    records_df = write_tables(
        output,
        records=stack_tables(
            {
                dataset: number_accepted_records(df, "row_id")
                for dataset, df in raw_dfs.items()
            },
            "dataset",
        ),
        quarantine=stack_tables(
            {dataset: quarantined(df) for dataset, df in raw_dfs.items()}, "dataset"
        ),
    )["records"]
    datasets = {
        dataset: records_df.filter(col("dataset") == dataset).drop("dataset")
        for dataset in input_dirs
    }
    write_table(output, "input_profile", profile_missing(datasets))

    is_training = col("dataset") == "training"
    keyed_df = records_df.withColumns(
        {
            REDUCED_ROLES.key: when(is_training, col("row_id")).otherwise(
                -col("row_id")
            ),
            "usable": (
                isnotnull("narrative") & col("product").isin(*PRODUCTS.values())
            ).eqNullSafe(True),
        }
    )
    training_df = keyed_df.filter(is_training & col("usable"))
    mtry = None
    if training_df.count() < FOLDS:
        scored_df = keyed_df.withColumn("predicted", lit(None).cast("string"))
    else:
        stages = ResumableStages(
            spark, output, [training_inbox, stop_words], (settings, multi_line)
        )
        training_set = TrainingSet(
            training_df,
            read_stop_words(spark, stop_words),
            REDUCED_ROLES,
            FOLDS,
            settings.seed,
        )
        mtry = _tune_and_refit(stages, training_set, settings).mtry
        scored_df = keyed_df.join(
            Classifier.load(spark, stages.path("model")).predict(
                keyed_df, REDUCED_ROLES.key
            ),
            REDUCED_ROLES.key,
        )
    predictions_df = scored_df.select(
        "dataset", "row_id", "file_id", "complaint_id", "product", "usable", "predicted"
    )
    hyperparameters = {"mtry": lit(mtry).cast("int"), "trees": lit(settings.trees)}
    return write_table(
        output, "predictions", predictions_df.withColumns(hyperparameters)
    )

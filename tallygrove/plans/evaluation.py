"""Cross-validation folds, and evaluation metrics for class scores logged by other models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, when

from tallygrove.functions.numbers import is_finite
from tallygrove.models.features import FOLDS
from tallygrove.operators import metrics
from tallygrove.operators.joins import attach
from tallygrove.operators.sampling import fold_number
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import PRODUCTS, read_table

CLASSES = list(PRODUCTS.values())
SELECTION_METRIC = "roc_auc"

_SCORED_CTE = f"""scored AS (
    SELECT *, coalesce(truth IN ({sql.PRODUCT_LIST}) AND len([s FOR s IN scores IF isfinite(s)]) = 4, false) AS usable,
           products[list_position(scores, list_max(scores))] AS predicted
    FROM (SELECT *, [{sql.PRODUCT_LIST}] AS products,
                 [score_card, score_mortgage, score_student, score_vehicle] AS scores FROM holdout_scores))"""


def _read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged scores and derive the predicted class.

    Rows without a known product and four finite scores get a null ``truth``, so the metrics skip them.
    """
    score_cols = [col(f"score_{name}") for name in PRODUCTS]
    is_valid = reduce(
        lambda acc, score: acc & is_finite(score),
        score_cols,
        col("truth").isin(CLASSES),
    )
    return read_table(spark, data_dir, "holdout_scores").select(
        "config",
        "fold",
        when(is_valid, col("truth")).alias("truth"),
        array(*score_cols).alias("scores"),
        metrics.top_class(array(*score_cols), CLASSES).alias("predicted"),
    )


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled complaints to ten folds of nearly equal size."""
    training_df = read_table(spark, data_dir, "training_complaints").select(
        "record_id", "product"
    )
    labelled_df = training_df.filter(col("product").isNotNull())
    folds_df = labelled_df.withColumn(
        "fold", fold_number(labelled_df, "record_id", FOLDS)
    )
    return attach(
        folds_df, folds_df.groupBy("fold").agg(count("*").alias("fold_size")), ["fold"]
    )


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each logged model per fold."""
    return metrics.accuracy(
        _read_logged_predictions(spark, data_dir), ["config", "fold"]
    )


FOLD_ACCURACY_SQL = f"""WITH {_SCORED_CTE}
    SELECT config, fold, count(*) FILTER (usable) AS cases, count(*) FILTER (NOT usable) AS skipped,
           count(*) FILTER (usable AND truth = predicted) AS correct, correct / nullif(cases, 0) AS accuracy
    FROM scored GROUP BY config, fold"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual and predicted rows per product for each logged model."""
    counts_df = metrics.class_counts(
        _read_logged_predictions(spark, data_dir), CLASSES, ["config"]
    )
    return counts_df.select(
        "config", col("label").alias("product"), "actual_rows", "predicted_rows"
    )


CLASS_DISTRIBUTION_SQL = f"""WITH {_SCORED_CTE}
    SELECT config, product, count(*) FILTER (truth = product) AS actual_rows,
           count(*) FILTER (predicted = product) AS predicted_rows
    FROM (SELECT *, unnest(products) AS product FROM scored WHERE usable) GROUP BY config, product"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of each logged model, with per-class error rates."""
    return metrics.confusion_matrix(
        _read_logged_predictions(spark, data_dir), CLASSES, ["config"]
    )


CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_CTE}
    SELECT config, i AS truth, j AS predicted, count(*) FILTER (actual = i AND guess = j) AS cases,
           count(*) FILTER (actual = i AND guess <> i) / nullif(count(*) FILTER (actual = i), 0) AS class_error
    FROM (SELECT config, truth AS actual, predicted AS guess, i, unnest(products) AS j
          FROM (SELECT *, unnest(products) AS i FROM scored WHERE usable))
    GROUP BY config, i, j"""


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Hand-Till AUC of each logged model per fold."""
    return metrics.hand_till_auc(
        _read_logged_predictions(spark, data_dir), CLASSES, ["config", "fold"]
    )


MULTICLASS_AUC_SQL = f"""WITH {_SCORED_CTE},
    ranked AS (
        SELECT config, fold, i, j, truth = i AS own, rank() OVER pair + (count(*) OVER tied - 1) / 2 AS mid_rank
        FROM (SELECT *, scores[list_position(products, i)] AS score, unnest(products) AS j
              FROM (SELECT *, unnest(products) AS i FROM scored WHERE usable))
        WHERE i <> j AND truth IN (i, j)
        WINDOW pair AS (PARTITION BY config, fold, i, j ORDER BY score),
               tied AS (PARTITION BY config, fold, i, j, score)),
    pairs AS (
        SELECT config, fold, count(*) FILTER (own) AS n,
               (sum(mid_rank) FILTER (own) - n * (n + 1) / 2) / nullif(n * count(*) FILTER (NOT own), 0) AS chance
        FROM ranked GROUP BY config, fold, i, j)
    SELECT * FROM (
        SELECT config, fold, count(*) FILTER (usable) AS cases, count(DISTINCT truth) FILTER (usable)::INT AS classes
        FROM scored GROUP BY config, fold)
    LEFT JOIN (SELECT config, fold, avg(chance) AS roc_auc FROM pairs GROUP BY ALL) USING (config, fold)"""


def collect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each logged model's accuracy and AUC across folds, with standard errors."""
    fold_metrics_df = metrics.fold_metrics(
        _read_logged_predictions(spark, data_dir), CLASSES, ["config"]
    )
    return metrics.summarize_folds(fold_metrics_df, ["config"])


COLLECT_METRICS_SQL = f"""
    SELECT config, metric, count(value)::INT AS folds, avg(value) AS mean, stddev(value) / sqrt(count(value)) AS std_err
    FROM (SELECT config, 'accuracy' AS metric, accuracy AS value FROM ({FOLD_ACCURACY_SQL})
          UNION ALL SELECT config, 'roc_auc', roc_auc FROM ({MULTICLASS_AUC_SQL}))
    GROUP BY config, metric"""


def best_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five logged models per metric, marking the best by AUC as ``selected``."""
    top_configs_df = metrics.best_configurations(
        collect_metrics(spark, data_dir), ["config"]
    )
    is_selected = (col("metric") == SELECTION_METRIC) & (col("rank") == 1)
    return top_configs_df.select(
        "metric", "rank", "config", "mean", is_selected.alias("selected")
    )


BEST_CONFIGS_SQL = f"""
    SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY round(mean, 10) DESC, config) AS rank, config, mean,
           metric = 'roc_auc' AND rank = 1 AS selected
    FROM ({COLLECT_METRICS_SQL}) WHERE mean IS NOT NULL QUALIFY rank <= 5"""

"""Per-group classification metrics computed from a predictions table.

The table has the class label columns ``truth`` and ``predicted`` and, for the AUC, a ``scores`` array with one
entry per class. Rows with a null ``truth`` are skipped. An optional ``weight`` column gives the number of
cases each row represents.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.ranking import running_totals, top_per_group

# Mean metrics are compared at this many decimals, so that the order of summation cannot break a tie.
RANKING_DECIMALS = 10


def top_class(scores: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest score. Ties go to the first in ``classes``."""
    return lookup_by_index(classes, array_position(scores, array_max(scores)) - 1)


def _cases(predictions: DataFrame, condition: Column) -> Column:
    """Build an aggregate that counts the cases matching ``condition``, using ``weight`` if present."""
    if "weight" not in predictions.columns:
        return count_if(condition)
    return coalesce(F.sum(when(condition, col("weight"))), lit(0))


def _is_scored() -> Column:
    return col("truth").isNotNull() & col("predicted").isNotNull()


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(cases, skipped, correct, accuracy)`` per group. Accuracy is null if there are no cases."""
    counts = predictions.groupBy(*by).agg(
        _cases(predictions, _is_scored()).alias("cases"),
        _cases(predictions, ~_is_scored()).alias("skipped"),
        _cases(predictions, col("truth") == col("predicted")).alias("correct"),
    )
    return counts.withColumn("accuracy", try_divide("correct", "cases"))


def _per_class(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str], class_col: str
) -> DataFrame:
    """Return one row per class for each group with cases, carrying the group's counts for ``_confusion_count``."""
    pair_counts = predictions.groupBy(*by, "truth", "predicted").agg(
        _cases(predictions, _is_scored()).alias("cases")
    )
    # The collected list is bounded: at most one entry per pair of classes in each group.
    counts_by_pair = map_from_entries(
        collect_list(struct(array("truth", "predicted"), "cases"))
    )
    groups = (
        pair_counts.filter(col("cases") > 0)
        .groupBy(*by)
        .agg(counts_by_pair.alias("_pairs"))
    )
    return groups.withColumn(class_col, explode(array_literal(classes)))


def _confusion_count(truth: Column | str, predicted: Column | str) -> Column:
    return coalesce(try_element_at("_pairs", array(truth, predicted)), lit(0))


def _sum_over_classes(
    classes: Sequence[str], count_fn: Callable[[Column], Column]
) -> Column:
    return aggregate(
        array_literal(classes),
        lit(0).cast("long"),
        lambda total, label: total + count_fn(label),
    )


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(truth, predicted, cases, class_error)``, where ``class_error`` is the true class's error rate."""
    support = _sum_over_classes(
        classes, lambda predicted: _confusion_count("truth", predicted)
    )
    return (
        _per_class(predictions, classes, by, "truth")
        .withColumn(
            "class_error",
            try_divide(support - _confusion_count("truth", "truth"), support),
        )
        .withColumn("predicted", explode(array_literal(classes)))
        .select(
            *by,
            "truth",
            "predicted",
            _confusion_count("truth", "predicted").alias("cases"),
            "class_error",
        )
    )


def class_counts(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(label, actual_rows, predicted_rows, correct_rows)`` for every class."""
    return _per_class(predictions, classes, by, "label").select(
        *by,
        "label",
        _sum_over_classes(
            classes, lambda predicted: _confusion_count("label", predicted)
        ).alias("actual_rows"),
        _sum_over_classes(
            classes, lambda truth: _confusion_count(truth, "label")
        ).alias("predicted_rows"),
        _confusion_count("label", "label").alias("correct_rows"),
    )


def hand_till_auc(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact multiclass AUC of Hand and Till (2001) as ``(cases, classes, roc_auc)``.

    The AUC is null with fewer than two classes. For each class, cases are counted by their score for that
    class. A running total then gives the number of cases of every other class that each score outranks,
    which avoids a pairwise join of cases.
    """
    count_cols = [f"_truth_{index}" for index in range(len(classes))]
    if not count_cols:
        return accuracy(predictions, by).select(
            *by,
            "cases",
            lit(0).alias("classes"),
            lit(None).cast("double").alias("roc_auc"),
        )
    # Skipped rows are not counted, but are kept so that a group with only skipped rows still appears in the output.
    is_scored = _is_scored()
    scores = when(is_scored, col("scores")).otherwise(array(lit(0.0)))
    per_score = (
        predictions.withColumn("truth", when(is_scored, col("truth")))
        .select("*", posexplode(scores).alias("_class", "_score"))
        .groupBy(*by, "_class", "_score")
        .agg(
            *[
                _cases(predictions, col("truth") == label).alias(name)
                for label, name in zip(classes, count_cols)
            ]
        )
    )
    positives = get(array(*count_cols), col("_class"))
    u_statistics = [
        F.sum(positives * (col(f"{name}_before") + col(name) / 2))
        for name in count_cols
    ]
    per_class = (
        running_totals(per_score, [*by, "_class"], ["_score"], count_cols)
        .groupBy(*by, "_class")
        .agg(
            F.sum(positives).alias("_cases"),
            array(
                *[
                    try_divide(u, F.sum(name))
                    for u, name in zip(u_statistics, count_cols)
                ]
            ).alias("_wins"),
        )
    )
    class_pairs = per_class.select(
        "*", posexplode("_wins").alias("_rival", "_wins_per_rival")
    )
    is_same_class = col("_rival") == col("_class")
    return class_pairs.groupBy(*by).agg(
        coalesce(F.sum(when(is_same_class, col("_cases"))), lit(0)).alias("cases"),
        count_if(is_same_class & (col("_cases") > 0)).cast("int").alias("classes"),
        avg(when(~is_same_class, try_divide("_wins_per_rival", "_cases"))).alias(
            "roc_auc"
        ),
    )


def fold_metrics(
    predictions: DataFrame, classes: Sequence[str], config_cols: Sequence[str]
) -> DataFrame:
    """Return ``(fold, metric, value)`` per configuration, for the metrics ``accuracy`` and ``roc_auc``."""
    by = [*config_cols, "fold"]
    tables = {
        "accuracy": accuracy(predictions, by),
        "roc_auc": hand_till_auc(predictions, classes, by),
    }
    values = {
        metric: table.select(*by, col(metric).alias("value"))
        for metric, table in tables.items()
    }
    return stack_tables(values, "metric").select(*by, "metric", "value")


def summarize_folds(per_fold: DataFrame, config_cols: Sequence[str]) -> DataFrame:
    """Return ``(metric, folds, mean, std_err)`` per configuration, over the folds where the metric is not null."""
    return per_fold.groupBy(*config_cols, "metric").agg(
        count("value").cast("int").alias("folds"),
        avg("value").alias("mean"),
        try_divide(stddev_samp("value"), sqrt(count("value"))).alias("std_err"),
    )


def best_configurations(
    summary: DataFrame, config_cols: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the ``k`` configurations with the highest mean for each metric, ranked from 1."""
    order_by = [desc(F.round("mean", RANKING_DECIMALS)), *config_cols]
    return top_per_group(
        summary.filter(col("mean").isNotNull()), ["metric"], order_by, k
    )

"""Multinomial naive Bayes on sparse vectors of any size, with one model per held-out fold.

MLlib handles training and scoring when a model fits within the broadcast threshold. It stores a model as a dense matrix
of classes by predictors, so larger models are instead kept as a DataFrame of counts and joined to the vector entries.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    inline_outer,
    isnotnull,
    lit,
    log,
)

from tallygrove.cluster import (
    get_broadcast_threshold,
    collect_bounded,
    run_concurrently,
    materialize,
)
from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.functions.vectors import nonzero_entries
from tallygrove.models.features import MAX_MODEL_ROWS
from tallygrove.operators.columns import union_all
from tallygrove.operators.joins import Lookup
from tallygrove.operators.keywords import NO_FOLD
from tallygrove.operators.metrics import top_class

SMOOTHING = 1.0

# MLlib aggregates each class's vectors in a few dense arrays of doubles.
_BYTES_PER_WEIGHT = 32

type ClassRows = Sequence[Mapping[str, int]]


def predict_out_of_fold(
    matrix: DataFrame, num_features: int, num_folds: int, smoothing: float = SMOOTHING
) -> DataFrame:
    """Replace ``features`` with ``predicted``, using a model trained on the labelled rows of all other folds.

    ``matrix`` is a materialized DataFrame with a ``fold`` from 1 to ``num_folds``, a ``label``, count vectors of size
    ``num_features`` and columns that uniquely identify each row. Unlabelled rows have ``NO_FOLD`` and are scored by a
    model trained on all folds. The prediction is null when there are no training rows.
    """
    fold_counts = collect_bounded(
        matrix.dropna(subset="label").groupBy("fold", "label").count(),
        MAX_MODEL_ROWS,
        "classes",
    )
    class_counts = [
        sum(
            (
                Counter({label: count})
                for fold, label, count in fold_counts
                if fold != held_out
            ),
            Counter(),
        )
        for held_out in range(NO_FOLD, num_folds + 1)
    ]
    model_bytes = len(class_counts[NO_FOLD]) * num_features * _BYTES_PER_WEIGHT
    if not fold_counts:
        return matrix.drop("features").withColumn("predicted", lit(None).cast("string"))
    if all(class_counts) and 0 < model_bytes <= get_broadcast_threshold(
        matrix.sparkSession
    ):
        jobs = [
            partial(_predict_with_mllib, matrix, fold, sorted(counts), smoothing)
            for fold, counts in enumerate(class_counts)
        ]
        return union_all(run_concurrently(matrix.sparkSession, *jobs))
    return _predict_with_joins(matrix, num_features, class_counts, smoothing)


def _predict_with_mllib(
    matrix: DataFrame, held_out: int, labels: Sequence[str], smoothing: float
) -> DataFrame:
    label_index = (
        (array_position(array_literal(labels), col("label")) - 1)
        .cast("double")
        .alias("label")
    )
    train_df = matrix.filter(
        ~col("fold").isin(held_out, NO_FOLD) & isnotnull("label")
    ).select(label_index, "features")
    model = NaiveBayes(smoothing=smoothing, rawPredictionCol="", probabilityCol="").fit(
        train_df
    )
    scored_df = model.transform(matrix.filter(col("fold") == held_out))
    predictions_df = scored_df.withColumn(
        "predicted", lookup_by_index(labels, col("prediction"))
    ).drop("features", "prediction")
    # Materialize each fold separately so that its query plan contains only its own model.
    return materialize(predictions_df)


def _predict_with_joins(
    matrix: DataFrame, num_features: int, class_counts: ClassRows, smoothing: float
) -> DataFrame:
    labels = sorted(class_counts[NO_FOLD])
    fold = col("fold")
    value = col("value")
    count_columns = [f"_count_{class_index}" for class_index in range(len(labels))]
    key_columns = matrix.drop("features").columns
    entries_df = matrix.select(
        *key_columns, inline_outer(nonzero_entries(col("features")))
    )

    class_sums = [
        F.sum(value * (col("label") == label).cast("int")).alias(name)
        for label, name in zip(labels, count_columns)
    ]
    in_fold_df = (
        entries_df.dropna(subset=["label", "index"])
        .groupBy("index", fold.alias("own_fold"))
        .agg(*class_sums)
    )
    exploded_df = in_fold_df.withColumn(
        "fold", explode(array_literal(range(len(class_counts)), "int"))
    ).filter("fold != own_fold")
    out_of_fold_df = materialize(
        exploded_df.groupBy("index", "fold").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
    )
    totals = {
        held_out: sums
        for held_out, *sums in out_of_fold_df.groupBy("fold")
        .sum(*count_columns)
        .collect()
    }

    scores = []
    for class_index, (label, name) in enumerate(zip(labels, count_columns)):
        log_priors = [
            math.log(counts[label] + smoothing) if label in counts else None
            for counts in class_counts
        ]
        class_totals = [
            totals[held_out][class_index] if held_out in totals else 0
            for held_out in range(len(class_counts))
        ]
        likelihood = (coalesce(name, lit(0)) + smoothing) / (
            lookup_by_index(class_totals, fold, "double")
            + smoothing * max(num_features, 1)
        )
        # Decimal sums are order-independent, so identical rows get identical scores.
        log_likelihood = F.sum(
            coalesce(value * log(likelihood), lit(0)).cast("decimal(28, 12)")
        )
        scores.append(
            lookup_by_index(log_priors, fold, "double") + log_likelihood.cast("double")
        )
    scored_df = (
        Lookup(out_of_fold_df, ["index", "fold"])
        .attach(entries_df)
        .groupBy(*key_columns)
        .agg(array(*scores).alias("predicted"))
    )
    return scored_df.withColumn("predicted", top_class(col("predicted"), labels))

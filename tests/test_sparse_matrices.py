"""Validate the full document-term matrix (MLlib vectors), its classifier and its correlations against dense NumPy."""

import re
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql.functions import array, col, explode, expr, lit

from tallygrove.functions.vectors import sparse_vector
from tallygrove.jobs.full_vocabulary import (
    classify_by_full_vocabulary,
    correlate_terms,
    store_sparse_matrices,
)
from tallygrove.models.naive_bayes import predict_out_of_fold
from tallygrove.models.sparse_features import to_cells
from tallygrove.operators import sparse_correlation
from tallygrove.operators.categories import indicator_numbers, one_hot_vectors
from tallygrove.operators.correlation import correlation_matrix
from tallygrove.operators.sparse_correlation import strong_correlations
from tallygrove.operators.term_matrix import as_vectors, from_vectors
from tallygrove.plans.evaluation import kfold_split
from tallygrove.plans.features import SPARSE_VECTOR_CELLS_SQL, get_input_paths
from tallygrove.plans.models import full_vocabulary_classifier
from tallygrove.sources.tables import SCHEMAS, table_path
from tallygrove.sources.versioned import read_output
from tests.comparing import (
    assert_rows,
    get_executed_plan,
    run_sql,
    compute_unambiguous_accuracy,
)


def test_sparse_vectors_round_trip_without_python_udfs(spark, tmp_path):
    max_width = 2**31 - 1
    rows = [
        (1, 5, [0, 4], [2, 2**53]),
        (2, 5, [], []),
        (3, max_width, [max_width - 1], [1]),
        (4, 0, [], []),
    ]
    matrix = spark.createDataFrame(
        rows, "id int, width int, term_indices array<int>, counts array<long>"
    )
    assert "Python" not in get_executed_plan(from_vectors(as_vectors(matrix)))
    as_vectors(matrix).write.parquet(str(tmp_path / "vectors"))
    stored_df = spark.read.parquet(str(tmp_path / "vectors"))
    assert dict(stored_df.collect()) == {
        key: SparseVector(*vector_args) for key, *vector_args in rows
    }
    assert_rows(from_vectors(stored_df), rows)
    assert_rows(
        from_vectors(spark.createDataFrame([(Vectors.dense(0, 3, 0),)], ["features"])),
        [(3, [1], [3])],
    )


def test_mllib_trains_on_one_hot_vectors(spark):
    df = spark.createDataFrame(
        [("a", "x", 0.0), ("b", None, 1.0)] * 5,
        "company string, state string, label double",
    )
    vectors = one_hot_vectors(
        df, indicator_numbers(df, ["company", "state"]), ["company", "state"]
    )
    assert dict(vectors.collect()) == {
        0.0: SparseVector(3, {0: 1, 2: 1}),
        1.0: SparseVector(3, {1: 1}),
    }
    assert (
        LogisticRegression(maxIter=3)
        .fit(vectors)
        .transform(vectors)
        .filter("prediction != label")
        .isEmpty()
    )


def test_stored_matrices_contain_all_known_stems_and_category_levels(
    spark, either_size, awkward_dir, tmp_path
):
    store_sparse_matrices(spark, *get_input_paths(awkward_dir), str(tmp_path))
    predictors = read_output(spark, str(tmp_path), "predictors")
    assert sorted(row["index"] for row in predictors.collect()) == list(
        range(predictors.count())
    )
    for dataset, key in (("training", "record_id"), ("scoring", "problem_id")):
        expected_sql = f"SELECT * EXCLUDE (dataset) FROM ({SPARSE_VECTOR_CELLS_SQL}) WHERE dataset = '{dataset}'"
        matrix = read_output(spark, str(tmp_path), f"{dataset}_matrix")
        assert {type(row.features) for row in matrix.collect()} == {SparseVector}
        assert_rows(
            to_cells(matrix, key, predictors), run_sql(expected_sql, awkward_dir)[1]
        )


def test_mllib_and_join_based_naive_bayes_match_dense_reference(spark, either_size):
    rng = np.random.default_rng(8)
    labels = np.array(
        ["a"] * 4
        + rng.choice(["b", "c", "d"], 156, p=[0.5, 0.3, 0.2]).tolist()
        + [None] * 40
    )
    folds = np.array([1] * 4 + [n % 3 + 1 for n in range(156)] + [0] * 40)
    counts = rng.poisson(
        0.2
        + 2.0
        * (
            np.arange(30)
            == np.array([ord(label or "b") % 30 for label in labels])[:, None]
        )
    )
    counts[[10, 190]] = 0

    def predict(row_index: int) -> str:
        train_mask = (folds > 0) & (folds != folds[row_index])
        scores = {}
        for label in sorted(set(labels[train_mask])):
            class_rows = counts[train_mask & (labels == label)]
            scores[label] = np.log(len(class_rows) + 1) + counts[row_index] @ np.log(
                (class_rows.sum(axis=0) + 1) / (class_rows.sum() + 30)
            )
        return max(scores, key=scores.get)

    vectors = [SparseVector(30, np.flatnonzero(row), row[row > 0]) for row in counts]
    matrix = spark.createDataFrame(
        zip(range(200), folds.tolist(), labels, vectors),
        ["id", "fold", "label", "features"],
    )
    predictions = predict_out_of_fold(matrix.checkpoint(), 30, 3).select(
        "id", "predicted"
    )
    assert_rows(predictions, enumerate(map(predict, range(200))))


def test_high_dimensional_model_is_never_densified(spark):
    width = 2_000_000_000
    vector = sparse_vector(
        lit(width), array((col("id") % 2 * (width - 1)).cast("int")), array(lit(1))
    )
    matrix = spark.range(60).selectExpr(
        "id", "int(id % 3 + 1) AS fold", "string(id % 2) AS label"
    )
    predictions = predict_out_of_fold(
        matrix.withColumn("features", vector), width, 3
    ).collect()
    assert len(predictions) == 60 and all(
        row.predicted == row.label for row in predictions
    )


def test_full_vocabulary_classifier_predicts_held_out_complaints(
    spark, medium_dir, empty_dir, tmp_path
):
    predictions = classify_by_full_vocabulary(
        spark, *get_input_paths(medium_dir), str(tmp_path)
    )
    training, scoring = (
        predictions.filter(col("dataset") == name) for name in ("training", "scoring")
    )
    accuracy = fmean(row.predicted == row.product for row in training.collect())
    assert 0.78 <= accuracy <= 0.96
    assert read_output(
        spark, str(tmp_path), "held_out_accuracy"
    ).first().accuracy == pytest.approx(accuracy)
    assert_rows(
        training.select("id", "fold"),
        kfold_split(spark, medium_dir).select("record_id", "fold").collect(),
    )
    assert (
        compute_unambiguous_accuracy(
            scoring.withColumnRenamed("id", "problem_id").collect(), medium_dir
        )
        >= 0.85
    )
    stored_rows = read_output(spark, str(tmp_path), "scoring_matrix").collect()
    expected_sizes = [
        (key, None, vector.size, len(vector.indices)) for key, vector in stored_rows
    ]
    assert_rows(scoring.select("id", "fold", "width", "nonzero"), expected_sizes)
    assert full_vocabulary_classifier(spark, empty_dir).collect() == []


@pytest.mark.parametrize(("threshold", "block_terms"), [(0.5, 256), (0.2, 3)])
def test_strong_correlations_match_dense_reference(
    spark, either_size, threshold, block_terms
):
    rng = np.random.default_rng(6)
    doc_ids = np.arange(120)
    columns = [
        rng.poisson(rate, 120) * (doc_ids < 110) for rate in np.geomspace(0.005, 3, 60)
    ]
    anticorrelated = [
        doc_ids % 2 == 0,
        doc_ids % 2 == 1,
        doc_ids != 7,
        9 * (doc_ids == 7),
    ]
    at_threshold = [doc_ids % 3 == 0, doc_ids % 3 == 1]
    columns += [
        columns[40] + columns[45],
        1000 * columns[20],
        doc_ids * 0 + 2,
        *anticorrelated,
        *at_threshold,
    ]
    matrix = np.array(columns, int)
    expected = []
    for x, y in combinations(np.flatnonzero(matrix.std(axis=1)), 2):
        if round(abs(r := np.corrcoef(matrix[x], matrix[y])[0, 1]), 9) >= threshold:
            expected.append(
                (
                    f"{x:02}",
                    f"{y:02}",
                    float(r),
                    int(np.count_nonzero(matrix[x] * matrix[y])),
                )
            )
    assert (
        Counter((r > 0, cooccurrences > 0) for *_, r, cooccurrences in expected)[
            False, False
        ]
        >= 3
    )

    cells = [
        (int(key), f"{term:02}", int(matrix[term, key]))
        for term, key in np.argwhere(matrix)
    ]
    counts = spark.createDataFrame(
        cells, "id int, stem string, occurrences long"
    ).checkpoint()
    assert_rows(
        strong_correlations(counts, "id", 120, threshold, block_terms), expected
    )


def test_correlate_terms_shuffles_no_cells_and_only_integers_per_pair(
    spark, small_dir, tmp_path, monkeypatch
):
    materialized = {}

    def materialize_spy(df, materialize=sparse_correlation.materialize):
        materialized[df.columns[0]] = df
        return materialize(df)

    monkeypatch.setattr(sparse_correlation, "materialize", materialize_spy)
    training_path, _, stop_words_path = get_input_paths(small_dir)
    correlate_terms(spark, training_path, stop_words_path, str(tmp_path))
    final_plan = get_executed_plan(materialized["row"]).partition("== Initial Plan ==")[
        0
    ]
    assert "collect_list" in final_plan and not re.search(
        "Exchange hashpartitioning.*ENSURE_REQUIREMENTS", final_plan
    )
    assert {data_type for _, data_type in materialized["x"].dtypes} == {"bigint"}
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_correlations_count_blank_narratives_and_merge_duplicate_ids(
    spark, either_size, awkward_dir, tmp_path
):
    # The narratives are synthetic test data.
    texts = [
        (1, "bank loan"),
        (1, "bank loan"),
        (2, None),
        (3, ""),
        (None, "bank"),
        (None, "loan"),
        (4, "card"),
    ]
    rows = [(key, None, text, None, None, None, None) for key, text in texts]
    spark.createDataFrame(rows, SCHEMAS["training_complaints"]).write.parquet(
        training_path := str(tmp_path / "in")
    )
    pairs = correlate_terms(
        spark,
        training_path,
        table_path(awkward_dir, "stop_words"),
        str(tmp_path / "out"),
        0.2,
    )
    disjoint_corr = float(
        np.corrcoef([2, 1, 0, 0, 0, 0, 0], [0, 0, 1, 0, 0, 0, 0])[0, 1]
    )
    assert_rows(
        pairs,
        [
            ("bank", "loan", 1.0, 2),
            ("bank", "card", disjoint_corr, 0),
            ("card", "loan", disjoint_corr, 0),
        ],
    )


def test_correlates_sixty_thousand_terms_without_dense_matrix(spark):
    terms = explode(expr("array('a' || id, 'b' || id, 'common' || id % 7)")).alias(
        "stem"
    )
    pairs = strong_correlations(
        spark.range(30_000).select("id", terms, lit(1).alias("occurrences")),
        "id",
        30_000,
    )
    assert_rows(pairs, [(f"a{n}", f"b{n}", 1.0, 1) for n in range(30_000)])
    with pytest.raises(ValueError, match="too many for a dense matrix"):
        correlation_matrix(
            spark.range(1), dict.fromkeys(map(str, range(60_000)), col("id"))
        )

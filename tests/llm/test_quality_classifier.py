import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tallygrove.llm.attention import forward, compute_gradients, init_weights
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.passages import PASSAGE_WORDS, featurize_passages
from tallygrove.llm.quality_classifier import QualityClassifier, TrainingSettings
from tallygrove.llm.queries import quality_scores
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

SPAM = "buy cheap pills now win free cash today click here".split()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_text_with_spam(seed, n_passages, spam_index):
    """Generate synthetic text with spam words injected into the passage at ``spam_index``."""
    words = generate_words(seed, n_passages * PASSAGE_WORDS)
    words[spam_index * PASSAGE_WORDS : (spam_index + 1) * PASSAGE_WORDS : 2] = (
        random.Random(seed).choices(SPAM, k=16)
    )
    return " ".join(words)


def test_featurization_covers_all_words_and_is_batch_independent():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 33), generate_text(2, 1000)]
    bags = featurize_passages(pa.array(texts))
    assert bags.sizes.tolist() == [1, 1, 1, 1, 1, 1, 2, 32]
    assert np.count_nonzero(bags.words) == 4 + 33 + 1000
    for i in (0, 6):
        single_bag = featurize_passages(pa.array(texts)[i : i + 1])
        assert single_bag.pack() == [bags.pack()[i]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = featurize_passages(pa.array([make_text_with_spam(1, 3, 1), "A! B!", None]))
    labels = np.array([0, 1, 0.5])
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in init_weights(1).items()
    }

    def compute_loss(overrides):
        probability = forward(weights | overrides, bags).probability
        return -np.mean(
            labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
        )

    for name, gradient in compute_gradients(weights, bags, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4), name


def test_scores_match_unbatched_reference(spark):
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in init_weights(1).items()
    }

    def reference_score(text):
        bag = featurize_passages(pa.array([text], pa.string()))
        weighted_sum = 0
        normalizer = 0
        for features, words in zip(bag.features, bag.words):
            inputs = np.concatenate(
                [features, weights["embeddings"][words].mean(axis=0)]
            )
            hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
            gated = np.tanh(hidden @ weights["content"]) / (
                1 + np.exp(-hidden @ weights["gate"])
            )
            attention_weight = np.exp(gated @ weights["attention"])
            weighted_sum = weighted_sum + attention_weight * hidden
            normalizer = normalizer + attention_weight
        return 1 / (
            1
            + np.exp(
                -weighted_sum / normalizer @ weights["output"]
                - weights["output_bias"][0]
            )
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text_with_spam(n, n, 0) for n in range(1, 20)),
        make_text_with_spam(20, 2000, 1999),
    ]
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", QualityClassifier(weights).score(col("text"))
    )
    assert [score for _, score in sorted(scores_df.collect())] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-8
    )


def test_attention_identifies_spam_passage_from_document_labels(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 8 * PASSAGE_WORDS)
                if n % 2
                else make_text_with_spam(n, 8, n % 7)
            ),
        )
        for n in range(300)
    ]
    labels_df = make_labels_df(
        spark,
        [(n, n % 2) for n in range(300)] + [(1, 1), (2, None), (None, 0), (999, 0)],
    )
    classifier = QualityClassifier.fit(
        documents(spark, rows + rows[:5]),
        labels_df,
        TrainingSettings(max_passages=2000),
    )
    assert (
        forward(
            classifier.weights,
            featurize_passages(pa.array([make_text_with_spam(500, 20, 19)])),
        ).attention.argmax()
        == 19
    )

    held_out_rows = [
        (n, generate_text(n, 640) if n % 2 else make_text_with_spam(n, 20, 19))
        for n in range(500, 540)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, held_out_rows + [(None, held_out_rows[1][1])] * 2)
    )
    retained_rows = assert_columns_preserved(classifier.keep_good(docs_df), docs_df)
    assert sorted(row.doc_id or 0 for row in retained_rows) == [
        0,
        0,
        *range(501, 540, 2),
    ]

    edge_case_scores = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(classifier.score(col("text")))
        .collect()
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for (score,) in edge_case_scores
    )


def test_fit_without_labels_gives_neutral_scores(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = QualityClassifier.fit(docs_df.limit(0), make_labels_df(spark, []))
    assert docs_df.select(classifier.score(col("text"))).distinct().collect() == [
        (0.5,)
    ]
    assert classifier.keep_good(docs_df.limit(0)).collect() == []


def test_predicts_held_out_sample_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    scores_df = quality_scores(spark, medium_dir).checkpoint()
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").withColumn(
        "quality", expr("IF(held_out, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, medium_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_fit_collects_weights_but_not_passages_to_driver(spark, monkeypatch):
    docs_df = spark.createDataFrame(
        [(n, generate_text(n, 200)) for n in range(20)], "doc_id long, text string"
    )
    collected_blobs = []
    original_collect = type(docs_df).collect

    def spy_collect(df):
        rows = original_collect(df)
        collected_blobs.extend(
            value
            for row in rows
            for value in row
            if isinstance(value, (bytes, bytearray))
        )
        return rows

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    model = QualityClassifier.fit(
        docs_df,
        make_labels_df(spark, [(n, n % 2) for n in range(20)]),
        TrainingSettings(steps=5),
    )
    assert model.weights["output"].any()
    assert collected_blobs == [values.tobytes() for values in model.weights.values()]

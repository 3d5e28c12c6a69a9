import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr

from tallygrove.llm.corpus import create_literal_table, read_corpus_table
from tallygrove.llm.quality_rules import (
    OUTLIER_FEATURES,
    drop_outliers,
    evaluate_quality,
    compute_text_statistics,
)
from tallygrove.llm.queries import quality_outliers
from tallygrove.llm.robust_covariance import (
    chi_squared_cdf,
    chi_squared_quantile,
    fit_robust_covariance,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    tokens = ["a ", "b ", "A ", "é#", "\n", "\r\n", " ", "\t", "😀"]
    texts = [
        "".join(random.Random(seed).choices(tokens, k=seed)) for seed in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a a", generate_text(1, 20_000) * 2]
    stats_df = compute_text_statistics(
        documents(spark, enumerate(texts)), [col("doc_id")]
    ).orderBy("doc_id")
    counts_df = stats_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts_df.collect() == [reference_statistics(text or "") for text in texts]


def test_chi_squared_quantiles_match_published_tables():
    assert [
        chi_squared_quantile(0.975, 6),
        chi_squared_quantile(0.5, 1),
    ] == pytest.approx([14.449, 0.4549], abs=1e-3)


def test_robust_covariance_tolerates_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.3], [0.0, 0.3, 2.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 2000),
            rng.normal([6, -3, 3], 0.5, (1000, 3)),
        ]
    )
    records = [{"group": "large", "point": point} for point in points.tolist()]
    records.append({"group": "tiny", "point": [0, 0, 0]})
    points_df = (
        create_literal_table(spark, records, "group string, point array<double>")
        .repartition(3)
        .checkpoint()
    )
    (estimate,) = (
        fit_robust_covariance(points_df, [0.01] * 3).filter("group = 'large'").collect()
    )
    assert estimate.centre == pytest.approx([1, 2, 3], abs=0.1)
    assert np.linalg.inv(np.reshape(estimate.precision, (3, 3))) == pytest.approx(
        covariance, abs=0.3
    )


def test_outliers_are_detected_per_group(spark, either_size):
    rows = [(n, generate_text(n, 80), "en", None) for n in range(80)]
    rows += [(n, generate_text(n, 80).upper(), "en", "telex") for n in range(80, 115)]
    rows += [
        (200, generate_text(200, 80), None, "rare"),
        (200, generate_text(200, 80), None, "rare"),
        (None, generate_text(201, 80)),
    ]
    low_quality_texts = [
        generate_text(1, 80).upper(),
        generate_text(2, 80).replace(" ", " | "),
        "a b c " * 40,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            rows + [(n, text, "en", None) for n, text in enumerate(low_quality_texts)],
        )
    )
    retained_rows = assert_columns_preserved(drop_outliers(docs_df), docs_df)
    assert Counter(row[:2] for row in retained_rows) == Counter(row[:2] for row in rows)


def reference_mcd_estimate(points, ridge):
    """Compute the MCD estimate: run concentration steps on sorted distances until the support converges, then reweight once."""

    def compute_moments(indices, fraction):
        consistency_factor = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, len(ridge)), len(ridge) + 2
        )
        return (
            points[indices].mean(axis=0),
            np.cov(points[indices].T, bias=True) * consistency_factor,
        )

    support_size = (len(points) + len(ridge) + 1) // 2
    seen_supports = []
    estimate = (np.median(points, axis=0), 0)
    while (
        support := sorted(
            np.argsort(reference_squared_mahalanobis(points, *estimate, ridge))[
                :support_size
            ]
        )
    ) not in seen_supports:
        seen_supports.append(support)
        estimate = compute_moments(support, 0.5)
    inliers = np.flatnonzero(
        reference_squared_mahalanobis(points, *estimate, ridge)
        <= chi_squared_quantile(0.975, len(ridge))
    )
    return compute_moments(np.union1d(inliers, support), 0.975)


def reference_squared_mahalanobis(points, centre, scatter, ridge):
    return np.einsum(
        "ij,jk,ik->i", points - centre, np.linalg.inv(scatter + ridge), points - centre
    )


def test_distances_match_reference_across_group_sizes(spark):
    sizes = {"one": 1, "few": 8, "below": 29, "above": 30, "many": 200}
    rng = random.Random(1)
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            uppercase_prefix = generate_text(
                len(rows), rng.randrange(10) + (0 if source == "many" else 25)
            ).upper()
            rows.append(
                (
                    len(rows),
                    f"{uppercase_prefix} {generate_text(-len(rows) - 999, 90)}",
                    "en",
                    source,
                )
            )
    quality_df = evaluate_quality(documents(spark, rows)).orderBy("doc_id")
    points, distances = map(
        np.array,
        zip(
            *quality_df.select(
                array(*map(expr, OUTLIER_FEATURES)), "distance"
            ).collect()
        ),
    )
    ridge = np.diag(np.square(list(OUTLIER_FEATURES.values())))
    sources = np.array([row[3] for row in rows])
    global_centre, global_scatter = reference_mcd_estimate(points, ridge)
    for source, size in sizes.items():
        group_points = points[sources == source]
        weight = size**2 / (size**2 + 30**2)
        centre, scatter = reference_mcd_estimate(group_points, ridge)
        offset = centre - global_centre
        shrunk_scatter = (
            weight * scatter
            + (1 - weight) * global_scatter
            + weight * (1 - weight) * np.outer(offset, offset)
        )
        expected = np.sqrt(
            reference_squared_mahalanobis(
                group_points, global_centre + weight * offset, shrunk_scatter, ridge
            )
        )
        assert distances[sources == source] == pytest.approx(
            expected, rel=0.05, abs=0.05
        )
    assert distances[sources == "below"].mean() == pytest.approx(
        distances[sources == "above"].mean(), rel=0.1
    )


def test_line_or_ngram_repetition_alone_flags_outlier(spark):
    # The repetitive texts are synthetic test data.
    cases = {
        generate_text(100, 600) + "\nmenu" * 19: False,
        f"{generate_text(101, 135)} {generate_text(102, 330)} {generate_text(101, 135)}": False,
        f"menu\n{generate_text(103, 600)}\nmenu": True,
    }
    cases |= {generate_text(n, 600): True for n in range(60)}
    actual = (
        evaluate_quality(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert not any(row.base_failed for row in actual)
    assert [row.kept for row in actual] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_corpus_outliers_agree_with_labels(spark, medium_dir):
    quality_df = quality_outliers(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in quality_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]

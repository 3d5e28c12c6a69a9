import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.mixing import Mixture, allocate_capped_shares
from tallygrove.llm.queries import plan_source_mixture, source_mixture
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_shares([1, 10, 89, 0, 50], [3, 2, 1, 1, 0], 100, 3) == [
        3,
        30,
        67,
        0,
        0,
    ]
    assert allocate_capped_shares([5, 5], [1, 3], 100, 3) == [15, 15]


def test_two_column_rates_match_iterative_proportional_fitting(spark):
    sizes = np.array([[400, 100, 100], [30, 220, 150]])
    rows = [
        (3 * i + j, "w " * size, f"l{i}", f"s{j}")
        for (i, j), size in np.ndenumerate(sizes)
    ]
    weights = {"lang": {"l0": 2, "l1": 3}, "source": {"s0": 1, "s1": 1, "s2": 2}}
    scaled = sizes.astype(float)
    for _ in range(500):
        scaled *= np.array([[400], [600]]) / scaled.sum(axis=1, keepdims=True)
        scaled *= np.array([250, 250, 500]) / scaled.sum(axis=0)
    rates = [
        row.rate
        for row in Mixture.plan(documents(spark, rows), weights)
        .copies()
        .orderBy("doc_id")
        .collect()
    ]
    assert rates == pytest.approx((scaled / sizes).ravel().tolist(), 1e-6)

    capped_rows = (
        Mixture.plan(documents(spark, rows), weights, max_copies=2)
        .copies()
        .orderBy("doc_id")
        .collect()
    )
    word_counts = np.reshape([row.rate for row in capped_rows], sizes.shape) * sizes
    assert max(rates) > 2 == max(row.rate for row in capped_rows)
    assert [*word_counts.sum(axis=1), *word_counts.sum(axis=0)] == pytest.approx(
        [400, 600, 250, 250, 500], 1e-6
    )


def test_rejects_infeasible_targets(spark):
    rows = [(1, "a b", "en", "web"), (2, "c d", "fr", "books")]
    with pytest.raises(ValueError, match="meets all targets"):
        Mixture.plan(
            documents(spark, rows), {"lang": {"en": 1}, "source": {"books": 1}}
        )


def test_edge_case_mixture_meets_targets_regardless_of_partitioning(spark, either_size):
    rng = random.Random(5)
    rows = [
        (n, "w " * rng.randrange(1, 30), "en", rng.choice(["b", "b", "b", "B", None]))
        for n in range(10, 400)
    ]
    rows += [(n, text, None, "tiny") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (7, "", None, "void")
    ]
    rows += [(None, "no id", None, "tiny"), (3, "one", None, "tiny")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixture = plan_source_mixture(docs_df)
    assert [target.value for target in mixture.targets] == [
        "B",
        "b",
        "tiny",
        "void",
        None,
    ]
    assert [target.words for target in mixture.targets][2:4] == [21, 0]

    sampled_rows = assert_columns_preserved(mixture.apply(docs_df), docs_df)
    for target in mixture.targets:
        sampled_words = sum(
            len((row.text or "").encode().split())
            for row in sampled_rows
            if row.source == target.value
        )
        assert abs(sampled_words - target.words) <= 15
    repartitioned_counts = Counter()
    for row in plan_source_mixture(docs_df.repartition(7)).copies().collect():
        repartitioned_counts[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in sampled_rows) == repartitioned_counts


def test_empty_input_returns_empty_mixture(spark):
    empty_df = documents(spark, [])
    assert plan_source_mixture(empty_df).apply(empty_df).collect() == []


def test_each_sample_source_is_within_half_a_document_of_its_target(spark, medium_dir):
    rows = source_mixture(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_mixture_matches_reference_for_each_document(spark, medium_dir, tmp_path):
    long_doc_df = documents(spark, [(-1, "many words " * 100_000, "en", None)])
    docs_df = read_corpus_table(spark, medium_dir, "documents").union(long_doc_df)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_by_source = defaultdict(list)
    for row in docs_df.orderBy(xxhash64(lit(1), "doc_id", "text")).collect():
        docs_by_source[row.source].append((row.doc_id, len(row.text.encode().split())))
    sizes = {
        source: sum(size for _, size in rows) for source, rows in docs_by_source.items()
    }
    weights, targets = (
        dict(zip([*sorted(sizes.keys() - {None}), None], cycle((1, 2, 3)))),
        {},
    )
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3.0 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    expected = []
    for source, rows in docs_by_source.items():
        copies, remainder = divmod(round(targets[source]), sizes[source])
        for doc_id, size in rows:
            expected.append(
                (
                    doc_id,
                    size,
                    sizes[source],
                    targets[source],
                    size * (copies + (size / 2 < remainder)),
                )
            )
            remainder -= size
    assert_rows(
        source_mixture(spark, str(tmp_path)).drop("source", "rate", "copies"), expected
    )

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallygrove.llm.bitmaps import bitmap_of, fold_bitmaps, compute_overlap_upper_bounds
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.jaccard_join import MEMBER_WEIGHT, PARTITION_WEIGHT, join_similar
from tallygrove.llm.minhash import SimilaritySettings, build_shingle_sets
from tallygrove.llm.prefix_filter import assign_prefix_groups
from tallygrove.llm.queries import similar_document_groups
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def reference_groups(rows, similarity):
    """Return ``(doc_id, n_shingles, component_id)`` rows by comparing all pairs of shingle sets."""

    def build_shingles(text):
        words = (text or "").encode().lower().split()
        size = similarity.shingle_words
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = [(row[0], build_shingles(row[1])) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(set_a & set_b)
        if id_b not in groups[id_a] and 100 * overlap >= similarity.min_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = generate_words(rng.randrange(20), n_added)
    return words


def make_near_threshold_texts():
    """Generate texts with similarities near the threshold and sizes on both sides of a band boundary."""
    rng = random.Random(4)
    texts = [
        apply_edits(generate_words(size, size), rng.randrange(6), rng)
        for size in (12, 34, 68, 130)
        for _ in range(45)
    ]
    texts += [generate_words(1, 400)[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        generate_words(2, 80) + generate_words(1000 + n, n % 25) for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_bitmaps_give_tight_upper_bound_on_overlap():
    shingle_sets = build_shingle_sets(
        pa.array([text for _, text in make_near_threshold_texts()]), 5
    )
    large_sets = [shingles for shingles in shingle_sets if len(shingles) > 100]
    bitmaps = fold_bitmaps(list(map(bitmap_of, large_sets)))
    sizes = np.array(list(map(len, large_sets)))
    assert len({len(bitmap_of(shingles)) for shingles in large_sets}) == 2
    for i, shingles in enumerate(large_sets):
        overlaps = np.array(
            [len(np.intersect1d(shingles, other)) for other in large_sets]
        )
        bounds = compute_overlap_upper_bounds(bitmaps[i], sizes[i], bitmaps, sizes)
        assert (bounds >= overlaps).all()
        assert (bounds[overlaps == 0] < 0.8 * sizes[i]).all()


@pytest.mark.parametrize(
    ("similarity", "part_weight"),
    [
        (SimilaritySettings(), PARTITION_WEIGHT),
        (SimilaritySettings(), 4 * MEMBER_WEIGHT),
        (SimilaritySettings(2, 90), MEMBER_WEIGHT // 2),
    ],
    ids=["whole_blocks", "small_tiles", "tiny_tiles"],
)
def test_groups_match_all_pairs_reference(spark, similarity, part_weight):
    rows = make_near_threshold_texts()
    actual = join_similar(documents(spark, rows), similarity, part_weight).collect()
    assert_rows([row[:3] for row in actual], reference_groups(rows, similarity))
    linked_components = {
        row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert all(
        (row.n_links > 0) == (row.component_id in linked_components) for row in actual
    )


def test_low_threshold_links_sets_several_bands_apart(spark):
    rows = [(size, generate_text(1, size)) for size in (3, 15, 75, 376)]
    assert_rows(
        join_similar(documents(spark, rows), SimilaritySettings(2, 15)).drop("n_links"),
        reference_groups(rows, SimilaritySettings(2, 15)),
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark, as_if_large):
    long_text = generate_text(5, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "one"),
        (20, "ONE"),
        (21, long_text),
        (22, f"{long_text} x"),
    ]
    rows += [
        (30, generate_text(6, 104)),
        (31, generate_text(6, 84)),
        (32, generate_text(7, 104)),
        (33, generate_text(7, 83)),
    ]
    rows += [
        (-(2**63), generate_text(8, 50)),
        (40, generate_text(8, 51)),
        *[(40, generate_text(9, 50))] * 2,
        (41, generate_text(9, 51)),
    ]
    actual = (
        join_similar(with_conflicting_columns(documents(spark, rows)))
        .drop("n_links")
        .collect()
    )
    assert_rows(actual, reference_groups(rows, SimilaritySettings()))
    assert {(31, 80, 30), (33, 79, 33), (41, 47, -(2**63))} <= set(actual)


def test_empty_input_returns_no_groups(spark):
    assert join_similar(documents(spark, [])).collect() == []


def test_link_count_stays_linear_for_large_group(spark):
    rows = [(n, f"{generate_text(1, 200)} copy{n}") for n in range(1500)]
    actual = join_similar(documents(spark, rows)).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(row.n_links for row in actual) <= 6 * len(rows)


@pytest.mark.parametrize(("own_words", "has_circles"), [(30, False), (15, True)])
def test_prefix_filter_prunes_documents_sharing_only_a_template(
    spark, own_words, has_circles
):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(1, 80)} page{n} {generate_text(n + 2, own_words)}")
            for n in range(300)
        ],
    )
    sizes_df = docs_df.select("doc_id", lit(77 + own_words).alias("n_shingles"))
    prefix_groups = assign_prefix_groups(
        docs_df.select("doc_id", "text"),
        sizes_df,
        SimilaritySettings(),
        bucket_shingles=1000,
    ).collect()
    assert bool(prefix_groups) == has_circles
    assert all(row.reach < row.n_shingles for row in prefix_groups)


def test_sample_corpus_groups_match_all_pairs_reference(spark, medium_dir):
    rows = read_corpus_table(spark, medium_dir, "documents").collect()
    assert_rows(
        similar_document_groups(spark, medium_dir).drop("n_links"),
        reference_groups(rows, SimilaritySettings()),
    )

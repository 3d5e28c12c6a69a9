import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallygrove.llm.components import connected_components
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.minhash import (
    SimilaritySettings,
    estimate_similarity,
    compute_minhash_signatures,
    compute_odd_sketches,
)
from tallygrove.llm.near_duplicates import (
    MEMBER_WEIGHT,
    TILE_WEIGHT,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallygrove.llm.queries import near_duplicate_groups
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def reference_groups(rows, shingle_words):
    """Return ``(doc_id, n_shingles, component_id)`` rows by comparing all pairs of shingle sets."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_words]) for i in starts}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def replace_random_words(words, seed, n_edits):
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_odd_sketches_estimate_high_similarities(similarity):
    unions = np.random.default_rng(1).integers(2**64, size=(300, 400), dtype=np.uint64)
    n_exclusive = round(200 * (1 - similarity))
    sketches_a, sketches_b = (
        compute_odd_sketches(compute_minhash_signatures(list(sets), 1))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = estimate_similarity(
        np.bitwise_count(sketches_a ^ sketches_b).sum(axis=1)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 0.07 * (1 - similarity) ** 0.5
    assert estimates.min() > SimilaritySettings().lowest_estimate


def test_connected_components_on_long_shuffled_paths(spark, as_if_large):
    nodes = random.Random(1).sample(range(-200, 200), 120)
    paths = [nodes[:100], nodes[100:]]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [(999, 999)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(components_df.collect()) == {
        node: min(path) for path in paths for node in path if node != min(path)
    }


@pytest.mark.parametrize(
    ("shingle_words", "tile_weight"),
    [(2, MEMBER_WEIGHT), (2, TILE_WEIGHT), (5, TILE_WEIGHT)],
)
def test_groups_match_all_pairs_reference_with_tiled_buckets(
    spark, shingle_words, tile_weight
):
    base_words = generate_words(1, 100)
    chain_words = generate_words(2, 200)
    texts = [
        replace_random_words(base_words, seed, seed % 9)
        for seed in range(1, 120)
        if seed % 9
    ]
    texts += [
        " ".join(chain_words[offset : offset + 91]) for offset in range(0, 60, 10)
    ] + [" ".join(chain_words[61:152])]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 8 + n % 13)}"
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "ONE", "é É", "É É", None, "a b a b", "b a b"]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    groups_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(shingle_words), tile_weight
    )
    assert sorted(groups_df.drop("text_hash").collect()) == reference_groups(
        rows, shingle_words
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark, as_if_large):
    long_doc_words = generate_words(3, 30_000)
    unique_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " ".join(long_doc_words)),
        (None, "one"),
        (20, generate_text(4, 50)),
        (20, generate_text(5, 50)),
    ]
    duplicate_rows = [
        (11, replace_random_words(long_doc_words, 1, 100)),
        (12, " ONE\n"),
        (3, "one"),
        (1, ""),
        (21, generate_text(5, 50)),
    ]
    docs_df = with_conflicting_columns(documents(spark, unique_rows + duplicate_rows))
    assert Counter(
        row[:2]
        for row in assert_columns_preserved(drop_near_duplicates(docs_df), docs_df)
    ) == Counter(unique_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_all_pairs_reference(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[0] == row[2]) for row in reference_groups(rows, 2)]
    assert sorted(near_duplicate_groups(spark, small_dir).collect()) == expected


def test_deduplicates_sample_corpus_using_five_word_shingles(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    expected = {
        component_id
        for _, _, component_id in reference_groups(
            docs_df.select("doc_id", "text").collect(), 5
        )
    }
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs_df).collect()
    ) == sorted(expected)

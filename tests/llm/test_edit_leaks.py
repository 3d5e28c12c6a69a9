"""The benchmark items and their edited copies are synthetic test data."""

import random
import re
from itertools import product

import pytest

from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.edit_leaks import find_edited_copies
from tallygrove.llm.queries import benchmark_leaks
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)


def reference_edit_distance(item, words):
    """Return the minimum edit distance between ``item`` and any span of ``words``, evaluating the full DP table."""
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[i] + 1)
            )
    return min(row)


def reference_leaks(rows, items, words_per_edit=5):
    def tokenize_rows(records):
        return [
            (row[0], re.findall(r"[^\W_]+", (row[1] or "").lower())) for row in records
        ]

    tokenized_docs = [
        (doc_id, words, set(words)) for doc_id, words in tokenize_rows(rows)
    ]
    for (doc_id, words, vocabulary), (item_id, item) in product(
        tokenized_docs, tokenize_rows(items)
    ):
        if item and words_per_edit * sum(
            word not in vocabulary for word in item
        ) <= len(item):
            if words_per_edit * (edits := reference_edit_distance(item, words)) <= len(
                item
            ):
                yield doc_id, item_id, len(item), edits


@pytest.mark.parametrize("words_per_edit", [5, 3])
def test_leaks_and_edit_distances_match_reference(spark, either_size, words_per_edit):
    rng = random.Random(words_per_edit)
    items = [
        generate_words(length, length)
        for length in (1, 2, 4, 5, 6, 9, 10, 11, 15, 24, 40, 70)
    ]
    items += [rng.choices("abc", k=length) for length in (5, 10, 17)]
    copies = [
        apply_random_edits(item, edits, rng)
        for item in items
        for edits in range(len(item) // 3 + 2)
    ]
    copies += [
        ["changed" if i % 5 == 4 else word for i, word in enumerate(item)]
        for item in items
    ]
    texts = [
        generate_words(100 + n, n % 4) + copy + generate_words(500 + n, n % 3)
        for n, copy in enumerate(copies)
    ]
    texts += [rng.choices("abc", k=length) for length in range(3, 40)]
    rows = list(enumerate(", ".join(text).upper() for text in texts))
    item_texts = [" ".join(item) for item in items]
    leaks_df = find_edited_copies(
        documents(spark, rows), benchmark(spark, item_texts), words_per_edit
    )
    assert_rows(leaks_df, reference_leaks(rows, enumerate(item_texts), words_per_edit))


def test_handles_edge_case_rows_and_duplicate_items(spark):
    item = generate_text(1, 10)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        (7, item[3:]),
        *[(7, f"{generate_text(3, 30_000)} {item}")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (8, f"{item}. " * 500)])
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [item, item.upper(), *EDGE_CASE_TEXTS[:4]])
    )
    expected = [
        (doc_id, item_id, 10, 0) for doc_id in (None, 7, 8) for item_id in (0, 1)
    ]
    assert_rows(find_edited_copies(docs_df, benchmark_df), [*expected, (3, 5, 1, 0)])
    assert find_edited_copies(docs_df.limit(0), benchmark_df).collect() == []
    assert find_edited_copies(docs_df, benchmark_df.limit(0)).collect() == []


def test_sample_corpus_leaks_match_reference(spark, medium_dir):
    rows, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    assert_rows(benchmark_leaks(spark, medium_dir), reference_leaks(rows, items))

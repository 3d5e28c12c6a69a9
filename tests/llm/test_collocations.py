import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from tallygrove.llm.collocations import CollocationSettings, mine_collocations
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.queries import phrase_collocations
from tallygrove.llm.suffix_trees import (
    count_phrases,
    plan_groups,
    suffix_weights,
    extract_suffixes,
)
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(rows, depth):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + depth, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:end]))
                    for end in ends
                )
    return counts


def reference_collocations(rows, settings):
    counts = reference_counts(rows, settings.max_words)
    candidates = [
        key
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= settings.min_count
    ]
    subsumed_phrases = {
        (lang, words[start:end])
        for lang, words in candidates
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * counts[lang, words]
        >= settings.absorbing_percent * counts[lang, words[start:end]]
    }
    scored_phrases = []
    for lang, words in set(candidates) - subsumed_phrases:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (2_000_000 * count // sum(pair), split, *pair)
            for split, pair in enumerate(split_counts)
        )
        scored_phrases.append(
            (lang, -score, -count, " ".join(words).encode(), left_count, right_count)
        )
    ranks = Counter()
    for lang, score, count, phrase, left_count, right_count in sorted(scored_phrases):
        ranks[lang] += 1
        if ranks[lang] <= (settings.top or len(scored_phrases)):
            yield lang, ranks[
                lang
            ], phrase.decode(), -count, left_count, right_count, counts[
                lang, ()
            ], -score


def make_random_rows():
    fragments = [
        "a ",
        "A ",
        "b ",
        "c\t",
        "New York ",
        "é ",
        "É ",
        "😀 ",
        "� ",
        "x",
        " ",
        ".",
        "?",
        "\r\n",
        "\x0b",
        " ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "so " * 3000,
        f"{generate_text(1, 20_000)} in the long run",
    ]
    rows = [
        (n % 150 or None, text, ["en", None, "und", ""][n % 4])
        for n, text in enumerate(texts)
    ]
    return rows + [(7, "in the long run", "en")] * 5


@pytest.mark.parametrize("group_bytes", [200_000, 10**9])
@pytest.mark.parametrize(("depth", "min_count"), [(4, 1), (3, 5)])
def test_phrase_counts_match_reference_for_any_memory_budget(
    spark, group_bytes, depth, min_count
):
    rows = make_random_rows()
    texts_df = documents(spark, rows).select(
        coalesce("lang", lit("und")).alias("root"), "text"
    )
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, depth).items()
        if count >= min_count or not words
    ]
    assert_rows(count_phrases(texts_df, depth, min_count, group_bytes), expected)


def test_extends_skewed_prefixes_until_groups_fit_memory_budget(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_words(seed, 100))
        for seed in range(60)
    ]
    budget_bytes = 100_000
    table = pa.table({"root": ["en"] * len(texts), "text": texts})
    plan = plan_groups(spark.createDataFrame(table), 4, budget_bytes)
    suffixes = extract_suffixes(table.to_batches()[0], 4)
    group_ids, prefix_lengths, _ = plan.place(suffixes)
    assert set(prefix_lengths.tolist()) == {1, 2, 3}
    assert np.bincount(group_ids, suffix_weights(suffixes)).max() <= budget_bytes
    assert plan.groups <= 2 * suffix_weights(suffixes).sum() / budget_bytes


@pytest.mark.parametrize(
    "settings",
    [CollocationSettings(min_count=3, top=None), CollocationSettings(5, 2, 50, 25)],
)
def test_ranking_matches_reference_on_edge_cases(spark, either_size, settings):
    rows = make_random_rows()
    expected = list(reference_collocations(rows, settings))
    assert "new york" in {row[2] for row in expected}
    assert_rows(
        mine_collocations(with_conflicting_columns(documents(spark, rows)), settings),
        expected,
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_returns_no_phrases_for_input_without_words(spark, texts):
    assert mine_collocations(documents(spark, enumerate(texts))).collect() == []


def test_ranking_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = read_corpus_table(spark, medium_dir, "documents").collect()
    result_df = phrase_collocations(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert_rows(result_df, reference_collocations(rows, CollocationSettings()))

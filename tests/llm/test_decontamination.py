import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrove.llm.corpus import create_literal_table, read_corpus_table
from tallygrove.llm.decontamination import (
    WINDOW_SIZES,
    LeakSettings,
    decontaminate,
    find_leaks,
)
from tallygrove.llm.queries import similar_benchmark_passages
from tallygrove.llm.simhash import (
    join_within_radius,
    position_salt,
    window_fingerprints,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    benchmark,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)


def compute_simhash(window):
    salted_hashes = [
        word_hash ^ position_salt(position) for position, word_hash in enumerate(window)
    ]
    return sum(
        (2 * sum(salted_hash >> bit & 1 for salted_hash in salted_hashes) > len(window))
        << bit
        for bit in range(64)
    )


def test_fingerprints_match_reference_simhash(spark):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(60)]
    hashes_df = spark.range(1).select(lit(hashes).alias("hashes"))
    windows = [
        (start, size) for size in WINDOW_SIZES for start in range(0, 61 - size, 4)
    ]
    expected = {
        (start, size): compute_simhash(hashes[start : start + size])
        for start, size in windows
    }
    actual = window_fingerprints(hashes_df, WINDOW_SIZES, 4).collect()
    assert {
        (row.start, row.size): row.fingerprint % 2**64 for row in actual
    } == expected


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, (5, 23), (11,)])
def test_stride_applies_only_to_long_windows(spark, sizes):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(56)]
    hashes_df = spark.range(57).select(
        "id", F.slice(lit(hashes), 1, col("id").cast("int")).alias("hashes")
    )
    expected = [
        (length, start, size, compute_simhash(hashes[start : start + size]))
        for length, size in product(range(57), sizes)
        for start in range(0, length + 1 - size, 1 if size < 11 else 4)
    ]
    actual = window_fingerprints(hashes_df, sizes, 4, strided_from=11).collect()
    assert sorted(
        (row.id, row.start, row.size, row.fingerprint % 2**64) for row in actual
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_join_returns_exactly_the_fingerprints_within_hamming_radius(
    spark, either_size, radius
):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 10)) for n in range(2000)
    ]
    records = [
        {
            "n": n,
            "size": 3 + n // 1900,
            "fingerprint": (base_fingerprint ^ mask) - 2**63,
        }
        for n, mask in enumerate(flip_masks)
    ]
    windows_df = create_literal_table(
        spark, records, "n int, size int, fingerprint long"
    )
    actual = join_within_radius(
        windows_df, windows_df.filter("n = 0").drop("n"), {3: radius, 4: radius}
    ).collect()
    assert {row.n for row in actual} == {n for n in range(1900) if n % 10 <= radius}


def test_detects_leaks_across_lengths_offsets_and_single_edits(spark, either_size):
    items = [generate_words(length, length) for length in [*range(5, 64), 200]]
    rows, expected = [], set()
    for item_id, item in enumerate(items):
        for offset in range(5):
            reformatted_item = ",\n".join(item).upper()
            rows.append(
                (
                    len(rows),
                    f"{generate_text(-offset, offset)} {reformatted_item}! {generate_text(1000 + offset, offset * 3)}",
                )
            )
            expected.add((len(rows) - 1, item_id, offset, 1.0, False))
    edited_items = {
        1000 + n: [*item[:9], "changed", *item[10:]]
        for n, item in enumerate(items)
        if len(item) >= 20
    }
    rows += [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 7) + words))
        for doc_id, words in edited_items.items()
    ]
    rows += [(-1, " ".join(sorted(items[30]))), (-2, generate_text(999, 5000))]
    benchmark_df = benchmark(spark, map(" ".join, items))
    leaks = find_leaks(documents(spark, rows), benchmark_df).drop("text_hash").collect()
    assert {leak for leak in leaks if leak.doc_id < 1000} == expected
    assert len([leak for leak in leaks if leak.doc_id == 1000 + leak.item_id]) == len(
        edited_items
    )


def reference_leaks(texts, items, settings):
    def get_shingles(words):
        size = settings.shingle_words
        return {
            tuple(words[offset : offset + size])
            for offset in range(max(len(words) - size + 1, 1))
        }

    shingle_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )

    def compute_weighted_jaccard(item_shingles, passage_shingles):
        shared_weight, item_weight = (
            sum(1 / shingle_frequencies[shingle] for shingle in sorted(shingles))
            for shingles in (item_shingles & passage_shingles, item_shingles)
        )
        return shared_weight / (item_weight + len(passage_shingles - item_shingles))

    leaks = {}
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        item_shingles = get_shingles(item)
        if any(" ".join(shingle) in " ".join(words) for shingle in item_shingles):
            spans = [
                (max(start, 0), start + len(item))
                for start in range(1 - len(item), len(words))
            ]
            negated_similarity, first_word = min(
                (
                    -compute_weighted_jaccard(
                        item_shingles, get_shingles(words[start:end])
                    ),
                    start,
                )
                for start, end in spans
            )
            if -negated_similarity >= settings.min_similarity:
                leaks[doc_id, item_id, first_word] = -negated_similarity
    return leaks


@pytest.mark.parametrize(
    "settings", [LeakSettings(), LeakSettings(0.3, shingle_words=6)]
)
def test_leaks_match_reference_on_edited_copies(spark, either_size, settings):
    # The benchmark items and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    items = [generate_words(length, length) for length in (5, 8, 15, 20, 30, 45, 60)]
    items += [
        generate_words(1, 12) + generate_words(2, 9),
        generate_words(1, 12) + generate_words(3, 9),
        generate_words(4, 4) * 4,
    ]
    edited_copies = [
        apply_random_edits(item, num_edits, rng)
        for item in items
        for num_edits in range(6)
        for _ in range(2)
    ]
    texts = [
        generate_words(100 + n, n % 7) + copy + generate_words(500 + n, n % 5)
        for n, copy in enumerate(edited_copies)
    ]
    source_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks = (
        find_leaks(source_df, benchmark(spark, map(" ".join, items)), settings)
        .drop("text_hash")
        .collect()
    )
    assert {leak[:3]: leak.similarity for leak in leaks} == pytest.approx(
        reference_leaks(texts, items, settings)
    )


def test_shared_template_is_downweighted(spark):
    template = generate_text(1, 42)
    benchmark_df = benchmark(
        spark, [f"{template} {generate_text(10 + n, 4)}" for n in range(10)]
    )
    source_df = documents(
        spark,
        [
            (
                1,
                f"{generate_text(2, 20)} {template} {generate_text(10, 4)} {generate_text(3, 20)}",
            )
        ],
    )
    leaks = find_leaks(
        source_df, benchmark_df, LeakSettings(min_similarity=0.1)
    ).collect()
    expected = {0: 1} | dict.fromkeys(range(1, 10), 4 / 12)
    assert {leak.item_id: leak.similarity for leak in leaks} == pytest.approx(expected)


def test_flags_short_items_and_preserves_ids_of_duplicate_items(spark):
    item = generate_text(1, 12)
    benchmark_df = benchmark(spark, [item, item.upper(), "What is a qubit?", "to be"])
    texts = [
        f"so {item}",
        "so, WHAT IS A QUBIT",
        "what is a bit",
        "be to",
        "or not to be",
    ]
    source_df = documents(spark, enumerate(texts))
    leaks_df = find_leaks(source_df, benchmark_df).select(
        "doc_id", "item_id", "is_short"
    )
    assert sorted(leaks_df.collect()) == [
        (0, 0, False),
        (0, 1, False),
        (1, 2, True),
        (4, 3, True),
    ]
    for drop_short, expected_ids in ((False, {1, 2, 3, 4}), (True, {2, 3})):
        clean_df = decontaminate(
            source_df, benchmark_df, LeakSettings(drop_short=drop_short)
        )
        assert {row.doc_id for row in clean_df.collect()} == expected_ids


def test_detects_leaks_when_many_items_share_a_template(spark):
    items = [generate_words(1, 15) + generate_words(10 + n, 12) for n in range(40)]
    texts = [
        generate_words(1, 15),
        items[3],
        items[7][:20] + items[7][21:],
        items[9][15:],
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, map(" ".join, items)),
    )
    actual = {
        (leak.doc_id, leak.item_id, leak.first_word): leak.similarity
        for leak in leaks_df.collect()
    }
    assert (
        actual == pytest.approx(reference_leaks(texts, items, LeakSettings()))
        and len(actual) == 3
    )


def test_removes_only_contaminated_rows_on_edge_cases(spark, as_if_large):
    item = "Die Straße ist heute für alle gesperrt"
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    contaminated_rows = [
        (None, item),
        (7, f"{generate_text(3, 30_000)} {item.upper()}"),
        (8, f"{item}. " * 500),
    ]
    source_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = benchmark(spark, [item, item, *EDGE_CASE_TEXTS[:4]])
    assert Counter(
        row[:2]
        for row in assert_columns_preserved(
            decontaminate(source_df, benchmark_df), source_df
        )
    ) == Counter(clean_rows)
    assert decontaminate(source_df.limit(0), benchmark_df).collect() == []
    assert decontaminate(source_df, benchmark_df.limit(0)).count() == source_df.count()


def test_sample_corpus_leaks_match_quoted_benchmark_items(spark, medium_dir):
    items = read_corpus_table(spark, medium_dir, "benchmark").collect()
    texts = {
        row.doc_id: row.text.casefold()
        for row in read_corpus_table(spark, medium_dir, "documents").collect()
    }
    expected = {
        (doc_id, item_id)
        for item_id, item in items
        for doc_id in texts
        if item.casefold() in texts[doc_id]
    }
    assert (
        expected
        and {
            leak[:2] for leak in similar_benchmark_passages(spark, medium_dir).collect()
        }
        == expected
    )

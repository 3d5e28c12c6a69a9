"""Synthetic test documents. Every text, address, number and credential in this directory is fictitious."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygrove.llm.corpus import SCHEMAS, create_literal_table

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
VOCABULARY = [
    prefix + suffix for prefix in _SYLLABLES for suffix in ["", "n", "ler", *_SYLLABLES]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İß\u00a0é 😀\u2028x\x00y",
    "w" * 200_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    cell copies digest distance draw group host ids kept label license lines n_tokens n_words offset origin part path
    point rate row rule score shard size spans start text_hash verdict words bitmap block circle code count error key
    n_shingles phrase rank reach root suffix tile vector
""".split()


def generate_words(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=words)


def generate_text(seed: int, words: int) -> str:
    return " ".join(generate_words(seed, words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    records = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    return create_literal_table(spark, records, SCHEMAS["documents"]).repartition(3)


def benchmark(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_table(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in enumerate(texts)),
        SCHEMAS["benchmark"],
    )


def apply_random_edits(
    words: Iterable[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    words = list(words)
    for edit_index in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words) or 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = [f"edit{edit_index}"] * num_added
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> list:
    """Assert that the result preserves the source schema and conflicting column values, and return its rows."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

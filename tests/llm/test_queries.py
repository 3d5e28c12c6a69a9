"""Run every report on empty tables and on tables with duplicate rows and nulls in each column."""

import pytest

from tallygrove.llm import queries
from tallygrove.llm.corpus import SCHEMAS, read_corpus_table
from tallygrove.llm.url_filter import label_by_host_words
from tests.comparing import collect_plans_concurrently
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

ITEM = generate_text(1, 12)
DOCUMENTS = [(-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
DOCUMENTS += [(2**63 - 1, f"{generate_text(2, 60)} {ITEM}", "en", "web", 0)] * 2 + [
    (None, generate_text(3, 60), "en", "", 0)
]
TABLES = {
    "documents": DOCUMENTS,
    "labels": [
        (0, 0, None),
        (-1, None, 0),
        (None, 1, 0),
        (2**63 - 1, 1, 0),
        (2**63 - 1, 1, 0),
        (-3, 1, 0),
    ],
    "benchmark": [(None, ITEM), (1, None)],
    "pages": [(None, None, None), *[(1, "http://casino.example/", None)] * 2],
    "embeddings": [
        (None, [0.5] * 8, None),
        (1, None, 1),
        (2, [None] * 8, 1),
        *[(3, [-1.0] * 8, 1)] * 2,
    ],
    "package_files": [(None, None), *[(1, "MIT License")] * 2],
    "license_catalog": [(None, "one"), ("Blank", None), *[("Own", ITEM)] * 2],
}


def crawl_verdicts(spark, data_dir):
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return queries.get_url_verdicts(pages_df, label_by_host_words(pages_df))


EXPECTED_ROW_COUNTS = {
    queries.source_mixture: len(DOCUMENTS),
    queries.near_duplicate_groups: len(DOCUMENTS),
    queries.token_file_index: len(DOCUMENTS),
    queries.quality_scores: len(DOCUMENTS),
    queries.benchmark_leaks: 1,
    queries.similar_benchmark_passages: 1,
    crawl_verdicts: 3,
    queries.stated_licenses: len(DOCUMENTS) - 1,
    queries.document_licenses: len(DOCUMENTS) + 1,
    queries.quality_outliers: len(DOCUMENTS),
    queries.personal_data_report: len(DOCUMENTS),
    queries.secret_report: len(DOCUMENTS),
    queries.phrase_collocations: 0,
    queries.similar_document_groups: len(DOCUMENTS),
    queries.embedding_codes: 3,
}
ID_COLUMNS = "doc_id page_id item_id vec_id component_id".split()
NULLABLE_COLUMNS = (
    ID_COLUMNS + "held_out source rule licenses fragments digest distance".split()
)


@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_reports_have_expected_row_counts_and_no_unexpected_nulls(
    spark, tmp_path, filled
):
    for name, rows in TABLES.items():
        df = spark.createDataFrame(rows if filled else [], SCHEMAS[name])
        with_conflicting_columns(df).coalesce(2).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for report, rows in collect_plans_concurrently(
        spark, str(tmp_path), *EXPECTED_ROW_COUNTS
    ).items():
        assert len(rows) == (EXPECTED_ROW_COUNTS[report] if filled else 0), report
        assert {
            name
            for row in rows
            for name, value in row.asDict().items()
            if value is None
        } <= set(NULLABLE_COLUMNS)

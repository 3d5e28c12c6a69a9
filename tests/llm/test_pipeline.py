import os
from collections import Counter

import pytest

import corpus_pipeline
from tallygrove.llm import token_files
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.queries import TOKENIZER_FILE
from tallygrove.llm.token_files import read_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def test_each_stage_handles_injected_and_edge_case_rows(spark, medium_dir, tmp_path):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    labelled_df = read_corpus_table(spark, medium_dir, "documents").join(
        labels_df, "doc_id"
    )
    benchmark_items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    high_quality_texts = [
        row.text
        for row in labelled_df.filter("quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
        .collect()
    ]
    words = " ".join(
        text
        for text in high_quality_texts
        if not any(item in text for item in benchmark_items)
    ).split()
    clean_rows = [
        (100 + n, " ".join(words[n::40][:300]), "en", f"source{n % 3}")
        for n in range(40)
    ]
    injected_rows = [
        (200, clean_rows[0][1].upper().replace(" ", "!! ")),
        (201, clean_rows[1][1]),
        (202, clean_rows[2][1] + " more"),
        (203, " ".join(words[:3000:7]) + " " + benchmark_items[0]),
    ]
    rows = [
        *clean_rows,
        clean_rows[3],
        *injected_rows,
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(words[:3000:11])),
    ]
    input_df = docs_df = with_conflicting_columns(documents(spark, rows))
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, medium_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        result = (
            docs_df.collect()
            if name == "token_files"
            else assert_columns_preserved(docs_df, input_df)
        )
        stage_counts.append(
            Counter(
                row.doc_id for row in result if row.doc_id is None or row.doc_id >= 100
            )
        )

    clean_counts = Counter([None, *range(100, 140)])
    assert stage_counts[0] == clean_counts + Counter([103, 201, 202, 203])
    assert stage_counts[1] == clean_counts + Counter([203])
    assert stage_counts[2] == clean_counts
    assert (
        stage_counts[4] == stage_counts[3] != clean_counts
        and max(stage_counts[3].values()) <= 3
    )


@pytest.mark.parametrize("share", [0, 1], ids=["empty", "sample"])
def test_pipeline_produces_contiguous_token_stream(spark, small_dir, tmp_path, share):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, small_dir, name).filter(f"{share} = 1").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert bool(rows) == bool(share)
    assert [row.start for row in rows] == [
        0,
        *(row.start + len(row.ids) for row in rows),
    ][:-1]
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)


def test_rebuild_reuses_completed_stages(spark, small_dir, tmp_path, monkeypatch):
    stage_calls = []

    def keep_first_three(session, docs_df, data_dir):
        stage_calls.append(data_dir)
        return docs_df.filter("doc_id < 3")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("three", keep_first_three), corpus_pipeline.STAGES[-1]],
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        corpus_pipeline.build_corpus(
            spark, small_dir, str(tmp_path / "work"), output_dir, tokenizer_path, 50256
        )
        rows = read_tokens(spark, output_dir).orderBy("start").collect()
        assert [(row.doc_id, row.ids[-1], len(row.metadata)) for row in rows] == [
            (n, 50256, 2) for n in range(3)
        ]
    assert stage_calls == [small_dir]


def test_resumed_build_indexes_shards_without_rewriting_tokens(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    output_dir = tmp_path / "out"

    def run_build():
        corpus_pipeline.build_corpus(
            spark,
            small_dir,
            str(tmp_path / "work"),
            str(output_dir),
            tokenizer_path,
            50256,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_files, "index_shards", lambda *_: 1 / 0)
        run_build()
    token_paths = sorted((output_dir / "tokens").iterdir())
    run_build()
    assert sorted((output_dir / "tokens").iterdir()) == token_paths
    assert (
        read_tokens(spark, str(output_dir)).count()
        == read_corpus_table(spark, small_dir, "documents").count()
    )

import os
import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.encoder import Encoder
from tallygrove.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, token_file_index
from tallygrove.llm.token_files import (
    ParquetLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("cached_ids", [10, 1_000_000])
def test_cached_encoding_matches_full_text_tokenization(name, cached_ids, monkeypatch):
    monkeypatch.setattr("tallygrove.llm.encoder.MAX_CACHED_IDS", cached_ids)
    fragments = [
        *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u3000à×😀中1.!'  \n",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(2000)
    ] + EDGE_CASE_TEXTS
    with open(get_tokenizer_path(name), encoding="utf-8") as tokenizer_file:
        encoder = Encoder(tokenizer_file.read())
    for batch in (
        pa.array(texts)[:900],
        pa.array(texts)[500:],
        pa.array([None, ""], pa.string()),
    ):
        assert encoder.encode(batch, EOS_TOKEN_ID).to_pylist() == reference_token_ids(
            batch.to_pylist(), name
        )


def test_round_trip_preserves_edge_case_rows_and_order(spark, tmp_path, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "again")] * 30,
        *[(n, generate_text(n, 40)) for n in range(10, 200)],
        (None, "last"),
    ]
    source_df = with_conflicting_columns(documents(spark, rows))
    write_tokens(
        source_df, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID, ["ids", "start"]
    )
    sequences = reference_token_ids(text for _, text in rows)
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], ("mine", "mine"), len(token_ids), token_ids, offset)
        for row, token_ids, offset in zip(rows, sequences, offsets)
    ]
    assert read_tokens(spark, str(tmp_path)).orderBy("start").collect() == expected
    assert len(list(tmp_path.glob("tokens/*.parquet"))) > 3
    for start, end in ((expected[50][-1], expected[150][-1]), (2, 4), (10**9, 10**10)):
        range_df = read_token_range(spark, str(tmp_path), start, end).orderBy("start")
        assert range_df.collect() == [row for row in expected if start <= row[-1] < end]


def test_parquet_layout_supports_selective_reads(spark, tmp_path):
    source_df = documents(spark, [(n, generate_text(n, 100)) for n in range(600)])
    write_tokens(
        source_df,
        str(tmp_path),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        layout=ParquetLayout(32_000, 16_000, 16),
    )
    metadata = pq.read_metadata(
        max(tmp_path.glob("tokens/*.parquet"), key=os.path.getsize)
    )
    columns = {
        column["path_in_schema"]: column
        for column in metadata.row_group(0).to_dict()["columns"]
    }
    assert metadata.num_row_groups > 1
    assert "RLE_DICTIONARY" in columns["ids.list.element"]["encodings"]
    assert "DELTA_BINARY_PACKED" in columns["doc_id"]["encodings"]
    assert (
        metadata.row_group(0).column(0).has_column_index
        and metadata.row_group(0).column(3).has_offset_index
    )
    assert "ids" not in get_executed_plan(
        read_tokens(spark, str(tmp_path)).select("doc_id", "start")
    )


def test_empty_table_writes_empty_token_files(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_token_file_index_matches_reference_on_sample_corpus(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    sequences = reference_token_ids(row.text for row in rows)
    expected = [
        (
            row.doc_id,
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for row, token_ids, offset in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert sorted(token_file_index(spark, small_dir).collect()) == expected

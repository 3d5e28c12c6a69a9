"""Test that streaming jobs recover from injected failures and still match the batch results."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallygrove import cli
from tallygrove.jobs.classification import train_classifier
from tallygrove.models.forest import ForestSettings
from tallygrove.plans import sql_parts as sql
from tallygrove.plans.complaints import COMPLAINTS_UPSERT_SQL
from tallygrove.plans.features import get_input_paths
from tallygrove.plans.text import CLASS_KEYWORDS_SQL
from tallygrove.sources.tables import read_table, load_default_stop_words
from tallygrove.sources.versioned import VersionedTable, read_output
from tallygrove.streaming.complaints import (
    track_current_counts,
    track_recent_counts,
    track_weekly_delay,
)
from tallygrove.streaming.ingest import ingest_deliveries
from tallygrove.streaming.runner import read_stream
from tallygrove.streaming.samples import track_daily_moments
from tallygrove.streaming.scoring import classify_stream
from tallygrove.streaming.words import track_keywords, track_word_counts
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up_tables import (
    CSV_FILES,
    BASE_TIMESTAMP,
    build_edge_case_tables,
    write_table,
)


def write_micro_batch(base_dir: Path, table: str, batch_id: int) -> str:
    """Write one third of a table as a micro-batch. Rows are shuffled so duplicates and versions arrive out of order."""
    rows = build_edge_case_tables()[table]
    random.Random(0).shuffle(rows)
    write_table(base_dir / "in" / f"{batch_id}.parquet", table, rows[batch_id::3])
    return str(base_dir / "in")


@pytest.fixture
def run_with_stops(monkeypatch) -> Callable:
    """Run a stream to completion, injecting a failure and restarting after its first commit to each table."""

    def run(start_query: Callable) -> None:
        original_publish = VersionedTable._publish
        failed_tables = set()

        def publish_and_fail_once(table, *args):
            original_publish(table, *args)
            if str(table._root) not in failed_tables:
                failed_tables.add(str(table._root))
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_publish", publish_and_fail_once)
            while True:
                try:
                    start_query().awaitTermination()
                except StreamingQueryException as error:
                    assert "power cut" in str(error)
                else:
                    break
        assert failed_tables

    return run


@pytest.fixture
def replay(spark, tmp_path, run_with_stops) -> Callable:
    """Stream a table through a job in three micro-batches and return the requested output table."""

    def run(input_table: str, job: Callable, output_table: str):
        input_dir = write_micro_batch(tmp_path, input_table, 0)
        output = str(tmp_path / "out")

        def start_query():
            return job(
                read_stream(spark, input_dir, input_table, files_per_batch=1),
                output=output,
            )

        start_query().awaitTermination()
        assert (
            VersionedTable(spark, f"{output}/{output_table}").commit().notes["batch"]
            == 0
        )
        for batch_id in (1, 2):
            write_micro_batch(tmp_path, input_table, batch_id)
        run_with_stops(start_query)
        assert VersionedTable(spark, f"{output}/{output_table}").commit().version == 3
        return read_output(spark, output, output_table)

    return run


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_df = read_stream(
        spark, write_micro_batch(tmp_path, "complaints", 0), "complaints"
    )
    query = track_weekly_delay(stream_df, str(tmp_path / "out"))
    query.awaitTermination()
    assert all(
        "rocksdbPutCount" in operator["customMetrics"]
        for operator in query.lastProgress["stateOperators"]
    )
    assert spark.conf.getAll == original_conf


def test_recent_counts(replay, awkward_dir):
    expected = f"""WITH {sql.PARSED_DATES_CTE} SELECT product, state, count(*) AS complaints FROM dated
                   WHERE date_received > DATE '2018-01-01' GROUP BY ALL"""
    assert_matches_sql(
        replay("complaints", track_recent_counts, "recent_counts"),
        expected,
        awkward_dir,
    )


def test_weekly_delay_ignores_redelivered_rows(replay, awkward_dir):
    expected = f"""WITH {sql.PARSED_DATES_CTE}
        SELECT date_trunc('week', date_received)::DATE AS week_start, submitted_via, count(*) AS complaints,
               avg(days) AS mean_days
        FROM (SELECT DISTINCT * FROM dated) WHERE days IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        replay("complaints", track_weekly_delay, "weekly_delay"), expected, awkward_dir
    )


def test_duplicates_are_dropped_before_state_store_lookup(spark, tmp_path):
    row = (1, "1/2/18", "1/5/18", *[None] * 6, "Web", BASE_TIMESTAMP)
    write_table(
        tmp_path / "in" / "flood.parquet",
        "complaints",
        [row] * 30_000 + [(2, "undated", *row[2:])],
    )
    query = track_weekly_delay(
        read_stream(spark, str(tmp_path / "in"), "complaints"), str(tmp_path / "out")
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert (
        state_operator["customMetrics"]["rocksdbGetCount"] < 10
        and state_operator["numRowsTotal"] == 1
    )
    assert_rows(
        read_output(spark, str(tmp_path / "out"), "weekly_delay"),
        [(BASE_TIMESTAMP.date(), "Web", 1, 3.0)],
    )


def test_updates_move_complaints_between_groups(replay, awkward_dir):
    expected = f"SELECT company, product, count(*) AS complaints FROM ({COMPLAINTS_UPSERT_SQL}) GROUP BY ALL"
    assert_matches_sql(
        replay("complaints", track_current_counts, "current_counts"),
        expected,
        awkward_dir,
    )


def test_word_counts(spark, replay, awkward_dir):
    def job(stream_df, output):
        return track_word_counts(
            stream_df, load_default_stop_words(spark, awkward_dir, "short"), output
        )

    expected = f"""WITH {sql.cleaned("complaints")} SELECT product, word, count(*) AS occurrences
        FROM (SELECT product, unnest(words) AS word FROM cleaned WHERE NOT contains(narrative, 'XX')) GROUP BY ALL"""
    assert_matches_sql(replay("complaints", job, "word_counts"), expected, awkward_dir)


def test_keywords(spark, replay, awkward_dir):
    def job(stream_df, output):
        return track_keywords(
            stream_df, load_default_stop_words(spark, awkward_dir), output
        )

    assert_matches_sql(
        replay("training_complaints", job, "keywords"), CLASS_KEYWORDS_SQL, awkward_dir
    )


def test_keyword_counts_accumulate_for_stems_outside_top_k(spark, tmp_path):
    batches = [
        ("bank " * 5 + "card " * 4 + "fee", ("bank", 5)),
        ("fee fee", ("bank", 5)),
        ("fee fee fee", ("fee", 6)),
    ]
    for batch_id, (narrative, top_keyword) in enumerate(batches):
        write_table(
            tmp_path / "in" / f"{batch_id}.parquet",
            "training_complaints",
            [(batch_id, "Mortgage", narrative)],
        )
        stream_df = read_stream(spark, str(tmp_path / "in"), "training_complaints")
        track_keywords(stream_df, [], str(tmp_path / "out"), k=1).awaitTermination()
        assert_rows(
            read_output(spark, str(tmp_path / "out"), "keywords"),
            [("Mortgage", *top_keyword, 1)],
        )


def test_samples_accumulate_draws_across_batches(replay, awkward_dir):
    expected = f"""WITH {sql.MEANS_CTE}
        SELECT experiment, sample_day, count(*) AS samples, avg(sample_mean) AS mean_of_means,
               var_samp(sample_mean) AS variance_of_means
        FROM means NATURAL JOIN (SELECT experiment, sample_id, min(drawn_at)::DATE AS sample_day
                                 FROM sample_draws GROUP BY ALL) GROUP BY ALL"""
    assert_matches_sql(
        replay("sample_draws", track_daily_moments, "daily_moments"),
        expected,
        awkward_dir,
    )


def test_late_draw_updates_sample_day_and_excess_draw_retracts_sample(spark, tmp_path):
    earlier_timestamp = BASE_TIMESTAMP.replace(year=2017)
    batches = [
        (
            [(n, "e", 1, 2.0, BASE_TIMESTAMP) for n in range(40)],
            [("e", BASE_TIMESTAMP.date(), 1, 2.0, None)],
        ),
        (
            [(40, "e", 1, None, earlier_timestamp)],
            [("e", earlier_timestamp.date(), 1, 2.0, None)],
        ),
        ([(41, "e", 1, 2.0, BASE_TIMESTAMP)], []),
    ]
    for batch_id, (draws, expected) in enumerate(batches):
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "sample_draws", draws)
        stream_df = read_stream(spark, str(tmp_path / "in"), "sample_draws")
        track_daily_moments(stream_df, str(tmp_path / "out")).awaitTermination()
        assert_rows(
            read_output(spark, str(tmp_path / "out"), "daily_moments"), expected
        )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_retracted_outlier_does_not_affect_moments_at_any_batch_size(
    spark, tmp_path, files_per_batch
):
    means = [4.0, 5.0, 6.0, 999_999_999.0]
    draws = [(n, "e", n // 40, means[n // 40], BASE_TIMESTAMP) for n in range(160)]
    for file_id, rows in enumerate([draws, [(160, "e", 3, 1.0, BASE_TIMESTAMP)]]):
        os.utime(
            write_table(tmp_path / "in" / f"{file_id}.parquet", "sample_draws", rows),
            (file_id, file_id),
        )
    stream_df = read_stream(
        spark, str(tmp_path / "in"), "sample_draws", files_per_batch
    )
    track_daily_moments(stream_df, str(tmp_path / "out")).awaitTermination()
    assert_rows(
        read_output(spark, str(tmp_path / "out"), "daily_moments"),
        [("e", BASE_TIMESTAMP.date(), 3, 5.0, 1.0)],
    )


def test_classify_stream_keeps_original_model_after_retraining(
    spark, awkward_dir, tmp_path, run_with_stops
):
    (training_path, _, stop_words_path), model_dir, output = (
        get_input_paths(awkward_dir),
        str(tmp_path / "model"),
        str(tmp_path / "out"),
    )
    original_model = train_classifier(
        spark, training_path, stop_words_path, model_dir, ForestSettings(trees=5)
    )
    input_dir = write_micro_batch(tmp_path, "scoring_complaints", 0)

    def start_query():
        return classify_stream(
            read_stream(spark, input_dir, "scoring_complaints", files_per_batch=1),
            model_dir,
            output,
        )

    start_query().awaitTermination()
    train_classifier(
        spark,
        training_path,
        stop_words_path,
        model_dir,
        ForestSettings(trees=3, seed=9),
    )
    for batch_id in (1, 2):
        write_micro_batch(tmp_path, "scoring_complaints", batch_id)
    run_with_stops(start_query)
    expected = original_model.predict(
        read_table(spark, awkward_dir, "scoring_complaints"), "problem_id"
    ).collect()
    assert_rows(read_output(spark, output, "predictions"), expected)


def test_each_file_name_is_ingested_once(spark, tmp_path, run_with_stops):
    input_dir = tmp_path / "in box"
    log_dir = tmp_path / "log"
    output = str(tmp_path / "out")
    input_dir.mkdir()

    def write_delivery(file_id, name, hour, text):
        write_table(
            log_dir / f"{file_id}.parquet",
            "complaint_files",
            [(file_id, name, BASE_TIMESTAMP.replace(hour=hour))],
        )
        (input_dir / f"{file_id}.csv").write_bytes(text.encode())

    def start_query():
        return ingest_deliveries(
            spark, str(input_dir), str(log_dir), output, files_per_batch=2
        )

    write_delivery(1, "a.csv", 2, CSV_FILES[2])
    write_delivery(2, "a.csv", 1, CSV_FILES[0])
    start_query().awaitTermination()
    write_delivery(3, "b.csv", 3, CSV_FILES[1])
    write_delivery(4, "header only.csv", 4, CSV_FILES[3])
    run_with_stops(start_query)
    write_delivery(5, "b.csv", 0, CSV_FILES[0])
    cli.main(
        [
            "ingest-deliveries",
            "--inbox",
            str(input_dir),
            "--delivery-log",
            str(log_dir),
            "--output",
            output,
        ]
    )
    assert VersionedTable(spark, f"{output}/ledger").commit().notes["batch"] == 2

    assert_rows(
        read_output(spark, output, "ledger"),
        [("a.csv", 2, 2, 0), ("b.csv", 3, 1, 2), ("header only.csv", 4, 0, 0)],
    )
    assert_rows(
        read_output(spark, output, "complaints").select("file_id", "complaint_id"),
        [(2, 1), (2, 1), (3, 2)],
    )
    assert_rows(
        read_output(spark, output, "quarantine").select("file_id", "record_number"),
        [(3, 2), (3, 3)],
    )

    (input_dir / "6.csv").write_text(CSV_FILES[0])
    with pytest.raises(StreamingQueryException, match="is not in the delivery log"):
        start_query().awaitTermination()

"""Tests for CSV I/O, versioned tables, and the batch jobs that write them."""

import datetime
import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, udf

from tallygrove import cli
from tallygrove.cluster import BROADCAST_CONFIG_KEY, get_shared_dir
from tallygrove.functions import csv_text
from tallygrove.jobs import classification, complaints, features, imports
from tallygrove.jobs.output import ResumableStages
from tallygrove.jobs.restaurants import CONTROL_COLUMNS, write_chart_tables
from tallygrove.models.forest import ForestSettings
from tallygrove.operators.versions import RangeUpsert
from tallygrove.plans.complaints import COMPLAINTS_UPSERT_SQL
from tallygrove.plans.features import get_input_paths
from tallygrove.sources import csv_files
from tallygrove.sources.csv_files import CsvFiles, read_csv, write_csv
from tallygrove.sources.deliveries import accepted, quarantined, read_deliveries
from tallygrove.sources.tables import read_parquet, read_table, table_path
from tallygrove.sources.versioned import VersionedTable, read_output
from tests.comparing import assert_matches_sql, assert_rows, get_executed_plan
from tests.conftest import LARGE_DATA_CONF
from tests.made_up_tables import CSV_FILES, CSV_HEADER

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def write_input_files(input_dir: Path, contents) -> str:
    input_dir.mkdir()
    for file_id, text in enumerate(contents):
        (input_dir / f"{file_id}.csv").write_bytes(text.encode())
    return str(input_dir)


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text(
        'ZIP code,ZIP code,1st,,Note\n01234,1,TRUE,2018-01-31,"two\nlines"\nNA, 2.5 ,"",NA," NA "\n'
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [
        ("ZIP_code", "string"),
        ("ZIP_code_1", "double"),
        ("X1st", "boolean"),
        ("X", "date"),
        ("Note", "string"),
    ]
    assert_rows(
        df,
        [
            ("01234", 1.0, True, datetime.date(2018, 1, 31), "two\nlines"),
            (None, 2.5, None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(path), "Note string, State string")


def test_read_csv_uses_per_file_headers_and_rejects_wrong_field_counts(spark, tmp_path):
    files = [
        "item,calories,sodium\nsoup,100,900\n",
        "\r\nitem,sodium,fat,calories\r\npie,3000,7,400\r\n",
    ]
    input_dir = write_input_files(tmp_path / "in", files)
    assert_rows(
        read_csv(spark, input_dir),
        [("soup", 100.0, 900.0, None), ("pie", 400.0, 3000.0, 7.0)],
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, input_dir, "item string, fat double")
    for record in ("tea,1", "tea,1,2,3,4"):
        Path(input_dir, "2.csv").write_text(f"item,calories,sodium\n{record}\n")
        with pytest.raises(
            SPARK_ERRORS, match=f"malformed record in .*2.csv.*{record}"
        ):
            read_csv(spark, input_dir, "item string").count()


def test_inferred_tables_are_stored_and_profiled(spark, tmp_path):
    files = [
        "at,n,code,none\n2018-01-31T05:00:00.250,1,10,\n",
        "at,n,code,none\n2018-02-01 06:30,2,07😡,NA\nNA,,,\n",
    ]
    profile_df = imports.load_with_inferred_schema(
        spark, {"t": write_input_files(tmp_path / "in", files)}, str(tmp_path / "out")
    )
    assert_rows(
        profile_df.select(
            "column_name",
            "position",
            "inferred_type",
            "missing",
            "filled",
            "mean",
            "characters",
        ),
        [
            ("at", 1, "timestamp", 1, 2, None, None),
            ("n", 2, "double", 1, 2, 1.5, None),
            ("code", 3, "string", 1, 2, None, 5),
            ("none", 4, "boolean", 3, 0, None, None),
        ],
    )
    assert (
        read_output(spark, str(tmp_path / "out"), "t")
        .agg(F.min("at"))
        .first()[0]
        .microsecond
        == 250_000
    )


def test_single_line_csv_is_split_into_multiple_partitions(spark, configured, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text("n,twice n\n" + "".join(f"{n},{2 * n}\n" for n in range(500)))
    with configured({"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv(spark, str(path), "twice_n long", multi_line=False)
        assert_rows(df, [(2 * n,) for n in range(500)])
        assert df.rdd.getNumPartitions() > 1


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    texts = [
        '"',
        '""',
        'a,"b"',
        "back\\",
        '\\"',
        "#1",
        "\nx\n",
        "a\r\nb",
        "a\rb",
        "😡",
        "\x0bv",
        None,
    ]
    rows = list(
        zip(texts, [0.1 + 0.2, 1e-300, -1e300, float("inf"), float("nan"), None] * 2)
    )
    schema = "text string, number double"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert_rows(read_csv(spark, str(tmp_path / "csv"), schema), rows)


def test_load_deliveries_casts_or_quarantines_records_and_is_idempotent(
    spark, tmp_path
):
    input_dir = write_input_files(tmp_path / "in box", CSV_FILES)
    output = str(tmp_path / "out")
    for _ in range(2):
        complaints.load_deliveries(spark, input_dir, output)
    loaded_df = read_output(spark, output, "complaints")
    assert loaded_df.count() == 8
    assert_rows(
        loaded_df.filter("file_id IN (1, 7)").select(
            "complaint_id", "date_received", "narrative", "state", "submitted_via"
        ),
        [
            (2, datetime.date(1969, 1, 2), 'a "student",\r\n\r\nb\\', None, "Web"),
            (None, None, None, "TX", None),
            (-5, None, None, "TX", None),
        ],
    )
    assert_rows(
        read_output(spark, output, "quarantine"),
        [
            (1, 2, 2, 7, "3,too short"),
            (1, 3, 8, 7, "4,,,,,,,"),
            (2, 2, 1, 7, " "),
        ],
    )


def test_unescaped_quote_does_not_corrupt_records_in_split_or_unsplit_files(
    spark, configured, tmp_path
):
    lines = [
        f'{n},,,a 5" screen,,,' if n == 4 else f"{n},,,,,," for n in range(1, 1001)
    ]
    lines[499], lines[899] = "500,short", "900,,,,,,,long"
    input_dir = write_input_files(tmp_path / "in", ["\n".join([CSV_HEADER, *lines])])
    expected = [
        (n, 'a 5" screen' if n == 4 else None)
        for n in range(1, 1001)
        if n not in (500, 900)
    ]
    with configured({"spark.sql.files.maxPartitionBytes": "700"}):
        for multi_line in (True, False):
            records_df = read_deliveries(spark, [input_dir], multi_line)
            assert_rows(
                accepted(records_df).select("complaint_id", "narrative"), expected
            )
            assert_rows(
                quarantined(records_df),
                [(0, 500, 2, 7, lines[499]), (0, 900, 8, 7, lines[899])],
            )


def test_parses_padded_quotes_multiline_headers_and_carriage_returns(spark, tmp_path):
    files = [
        'Complaint ID,Company,State\n2, "Acme",CA\n1,\t"Acme, Inc." ,CA\n',
        '\ufeff"a\r\nnote",Complaint ID\r\nx,3\r\n',
        "Company,State,Complaint ID\r\n\r\n\rAcme,\x0bNY\x0c,4\r\n#5,\0,5",
        'Complaint ID,Company\n6,"Acme\r"\n7,"Acme\r"\r\n8, "two\nlines\n"',
    ]
    records_df = read_deliveries(spark, [write_input_files(tmp_path / "in", files)])
    assert quarantined(records_df).collect() == []
    assert_rows(
        accepted(records_df).select("complaint_id", "company", "state"),
        [
            (2, "Acme", "CA"),
            (1, "Acme, Inc.", "CA"),
            (3, None, None),
            (4, "\rAcme", "\x0bNY\x0c"),
            (5, "#5", "\0"),
            (6, "Acme\r", None),
            (7, "Acme\r", None),
            (8, "two\nlines\n", None),
        ],
    )


def test_random_csv_fields_round_trip(spark, tmp_path):
    rng, files, expected = random.Random(1), [], []

    def encode_field(text: str) -> str:
        is_unquoted = (
            not set(text) & set(',"\n')
            and not text.endswith("\r")
            and rng.random() < 0.6
        )
        field = text if is_unquoted else '"{}"'.format(text.replace('"', '""'))
        return rng.choice(["", "", " ", "\t "]) + field + rng.choice(["", "", " \t"])

    for file_id in range(120):
        line_end, fragments = rng.choice(["\n", "\r\n"]), [
            *'ab,"\\ \t\r\n\x0b#é😡',
            "long " * 60_000 * (file_id < 2),
        ]
        rows = [
            ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "xyz"]
            for _ in range(30)
        ]
        lines = [
            ",".join(map(encode_field, row)) + line_end * rng.choice([1, 1, 2])
            for row in ["xyz", *rows]
        ]
        files.append(
            rng.choice(["", "\ufeff", line_end])
            + "".join(lines).removesuffix(rng.choice(["", line_end]))
        )
        expected += [[text.strip(" \t") or None for text in row] for row in rows]
    assert_rows(
        read_csv(
            spark,
            write_input_files(tmp_path / "in", files),
            "x string, y string, z string",
        ),
        expected,
    )


def test_records_are_unchanged_when_file_count_exceeds_broadcast_threshold(
    spark, configured, tmp_path
):
    input_dir = write_input_files(tmp_path / "in", CSV_FILES)
    expected = read_deliveries(spark, [input_dir]).collect()
    with configured(LARGE_DATA_CONF):
        assert_rows(read_deliveries(spark, [input_dir]), expected)


def test_header_join_does_not_shuffle_records(spark, tmp_path):
    records_df = CsvFiles(
        spark, [write_input_files(tmp_path / "in", CSV_FILES)]
    ).records(["State"])
    assert (
        "partitioning" not in records_df._jdf.queryExecution().executedPlan().toString()
    )


def test_non_numeric_file_names_get_distinct_ids(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "in", [])
    for name in ("march.csv", "april 2018.csv"):
        Path(input_dir, name).write_text(CSV_FILES[0])
    loaded_df = complaints.load_deliveries(spark, input_dir, str(tmp_path / "out"))
    assert_rows(loaded_df.groupBy("file_id").count().select("count"), [(2,), (2,)])


def test_model_inputs_are_imported_from_csv_with_or_without_ids(spark, tmp_path):
    csv_template = "Consumer complaint narrative,Company,State,ZIP code,Submitted via\n"
    csv_template += '{},"a\nb",C,NY,01234,Web\n{},NA,C,,1,Web'
    (tmp_path / "train.csv").write_text(
        "Product," + csv_template.format("Mortgage", "Student loan")
    )
    (tmp_path / "test.csv").write_text("problem_id," + csv_template.format(7, 3))
    paths = [str(tmp_path / name) for name in ("train.csv", "test.csv", "tables")]
    for _ in range(2):
        imports.import_csv_inputs(spark, *paths)
    training_df, scoring_df = (
        read_parquet(spark, f"{paths[2]}/{name}", name)
        for name in ("training_complaints", "scoring_complaints")
    )
    first_row = ("a\nb", "C", "NY", "01234", "Web")
    second_row = (None, "C", None, "1", "Web")
    assert_rows(
        training_df, [(1, "Mortgage", *first_row), (2, "Student loan", *second_row)]
    )
    assert_rows(scoring_df, [(7, *first_row), (3, *second_row)])


def test_classify_deliveries_assigns_row_ids_and_predicts_with_enough_training_data(
    spark, awkward_dir, tmp_path
):
    header = "Complaint ID,Product,Consumer complaint narrative\n"
    training_dir = write_input_files(
        tmp_path / "training", [header + "9,Mortgage,\nbroken\n8,mortgage,escrow\n"]
    )
    scoring_dir = write_input_files(
        tmp_path / "scoring",
        ["Consumer complaint narrative,Complaint ID\ncollege,2\nescrow,1\n"],
    )
    stop_words_path = table_path(awkward_dir, "stop_words")
    output = str(tmp_path / "out")
    settings = ForestSettings(trees=5)

    def classify():
        df = classification.classify_deliveries(
            spark, training_dir, scoring_dir, stop_words_path, output, settings
        )
        return df.filter("complaint_id != 9").select(
            "dataset", "row_id", "complaint_id", "usable", "predicted"
        )

    unusable_rows = [
        ("training", 2, 8, False),
        ("scoring", 1, 2, False),
        ("scoring", 2, 1, False),
    ]
    assert_rows(classify(), [(*row, None) for row in unusable_rows])
    examples = [("Mortgage", "escrow"), ("Student loan", "college")] * 20
    Path(training_dir, "10.csv").write_text(
        header + "".join(f"{-n},{','.join(row)}\n" for n, row in enumerate(examples))
    )
    training_rows = [
        ("training", n + 3, -n, True, product)
        for n, (product, _) in enumerate(examples)
    ]
    assert_rows(
        classify(),
        [(*row, product) for row, (product, _) in zip(unusable_rows, examples)]
        + training_rows,
    )
    assert_rows(
        read_output(spark, output, "quarantine"), [("training", 0, 2, 1, 3, "broken")]
    )


def test_analyse_deliveries_cli_writes_answers_table(spark, awkward_dir, tmp_path):
    input_dir = write_input_files(tmp_path / "in", CSV_FILES)
    output = str(tmp_path / "out")
    stop_words_path = table_path(awkward_dir, "stop_words")
    cli.main(
        [
            "analyse-deliveries",
            "--inbox",
            input_dir,
            "--stop-words",
            stop_words_path,
            "--output",
            output,
        ]
    )
    assert_rows(
        read_output(spark, output, "answers").drop("product"),
        [
            ("recent_counts_by_state", "NY", 2.0, 1),
            ("mean_phone_delay", None, 2.0, 1),
            ("narratives_mentioning", None, 1.0, 1),
            ("total_mentions", None, 1.0, 1),
            ("word_frequencies", "card", 1.0, 1),
            ("word_frequencies", "student", 1.0, 2),
        ],
    )


def test_chart_tables_from_csv_files_with_extra_columns(spark, tmp_path):
    sales_path = tmp_path / "sales.csv"
    menu_path = tmp_path / "menu.csv"
    output = str(tmp_path / "out")
    sales_path.write_text(
        "restaurant,average_sales,us_sales,owner,num_franchised_stores,unit_count\n A ,2.5,100,x,1,4\n"
    )
    menu_path.write_text(
        "restaurant,item,calories,fat,sodium,sugar\nA,Soup,10,1,2400,3\nA,Salad,1000,2,NA,5\n"
    )
    totals_df = write_chart_tables(spark, str(sales_path), str(menu_path), output)
    assert_rows(
        totals_df,
        [
            (chart, "A", 1, total)
            for chart, total in zip(CONTROL_COLUMNS, [0.25, 2.5, 2400.0, 505.0, 4.0])
        ],
    )
    assert_rows(
        read_output(spark, output, "ranked_average_sales"),
        [("A", 2.5, "$ 2", "$2", 2.5, 1)],
    )


def test_store_typed_feed_partitions_by_year_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        complaints.store_typed_feed(
            spark, table_path(awkward_dir, "complaints"), str(tmp_path)
        )
    stored_df = read_output(spark, str(tmp_path), "typed_complaints")
    feed_df = read_table(spark, awkward_dir, "complaints")
    assert stored_df.count() == feed_df.count() and set(feed_df.columns) < set(
        stored_df.columns
    )
    partition_dirs = {Path(file).parent.name for file in stored_df.inputFiles()}
    assert {
        "received_year=1969",
        "received_year=2068",
        "received_year=__HIVE_DEFAULT_PARTITION__",
    } < partition_dirs


def test_merge_resumes_after_failure_and_handles_out_of_order_and_duplicate_exports(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "complaints")
    output = str(tmp_path)
    late_df = feed_df.filter("exported_at >= '2018-06-01'")
    early_df = feed_df.filter("exported_at < '2018-06-01'")
    table = VersionedTable(spark, f"{output}/current_complaints")

    failing_df = early_df.withColumn(
        "issue", raise_error("disk on fire").cast("string")
    )
    with pytest.raises(SPARK_ERRORS, match="disk on fire"):
        complaints.merge_exports(
            spark, {"late": late_df, "early": failing_df}, output, 50
        )
    assert table.read().count() == late_df.select("complaint_id").distinct().count()

    merged_df = complaints.merge_exports(
        spark,
        {"late": failing_df, "early": early_df, "late again": late_df},
        output,
        50,
    )
    assert table.commit().version == 3
    assert_matches_sql(merged_df, COMPLAINTS_UPSERT_SQL, awkward_dir)


@pytest.mark.parametrize("spacing", [1, 10**12])
def test_upsert_rewrite_volume_is_independent_of_table_size(spark, tmp_path, spacing):
    def make_batch(start: int, end: int, version: int):
        return spark.range(start * spacing, end * spacing, spacing).withColumn(
            "version", lit(version)
        )

    def count_rewritten_rows(table_size: int) -> int:
        table = VersionedTable(spark, str(tmp_path / str(table_size)))
        RangeUpsert(table, make_batch(-table_size, 0, 1), "id", "version", 200).commit()
        initial_dirs = table.folders()
        RangeUpsert(table, make_batch(-5, 500, 2), "id", "version").commit()
        assert_rows(
            table.read(),
            [(n * spacing, 1 + (n >= -5)) for n in range(-table_size, 500)],
        )
        assert len(initial_dirs) == pytest.approx(table_size / 200, abs=2)
        return spark.read.parquet(*set(table.folders()) - set(initial_dirs)).count()

    assert [count_rewritten_rows(1000), count_rewritten_rows(10_000)] == pytest.approx(
        [700, 700], abs=2
    )


def test_table_read_tolerates_unrelated_files_and_deleted_commits(spark, tmp_path):
    for num_rows in (1, 2, 3):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(num_rows))
    (tmp_path / "commits" / "_keep").touch()
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3
    for version in (1, 2):
        (tmp_path / "commits" / f"{version:010d}.json").unlink()
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3


def test_append_does_not_rewrite_existing_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert table.folders()[:1] == table.folders(version=1)
    assert_rows(table.read(), [(i,) for i in range(5)])


def test_table_instance_vacuums_only_its_own_versions(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    reopened_table = VersionedTable(spark, str(tmp_path))
    for num_rows in range(2, 6):
        reopened_table.replace(spark.range(num_rows))
    assert [reopened_table.read(version).count() for version in (1, 4, 5)] == [1, 4, 5]
    assert (
        len(list(tmp_path.glob("data-*"))) == 3
        and (tmp_path / "unrelated.txt").exists()
    )


def test_stage_is_recomputed_only_when_input_or_settings_change(spark, tmp_path):
    input_path = tmp_path / "input.txt"

    def run_stage(setting, num_rows):
        stages = ResumableStages(
            spark, str(tmp_path / "out"), [str(input_path)], setting
        )
        return stages.table("stage", lambda: spark.range(num_rows)).count()

    input_path.write_text("first")
    assert [run_stage("a", 1), run_stage("a", 2), run_stage("b", 3)] == [1, 1, 3]
    input_path.write_text("second")
    assert run_stage("b", 4) == 4


def test_validation_lists_failing_rows_and_rejects_schema_mismatch(
    spark, awkward_dir, tmp_path
):
    training_path, scoring_path, _ = get_input_paths(awkward_dir)
    summary_df = features.validate_inputs(
        spark, training_path, scoring_path, str(tmp_path)
    )
    failure_counts_df = (
        read_output(spark, str(tmp_path), "failures")
        .distinct()
        .groupBy("dataset", "rule")
        .count()
    )
    assert_rows(
        failure_counts_df,
        summary_df.filter("NOT passed")
        .select("dataset", "rule", "failed_rows")
        .collect(),
    )

    invalid_path = str(tmp_path / "altered")
    spark.read.parquet(scoring_path).drop("state").withColumn(
        "zip_code", lit(1)
    ).write.parquet(invalid_path)
    with pytest.raises(
        ValueError, match="column state is absent; column zip_code is int, not string"
    ):
        features.validate_inputs(spark, training_path, invalid_path, str(tmp_path))


def test_training_and_scoring_feature_columns_match_stored_vocabulary(
    spark, awkward_dir, tmp_path
):
    (training_path, scoring_path, stop_words_path), output = get_input_paths(
        awkward_dir
    ), str(tmp_path)
    training_df = features.store_training_features(
        spark, training_path, stop_words_path, output
    )
    scoring_df = features.store_scoring_features(
        spark, scoring_path, stop_words_path, output
    )
    vocabulary = (
        read_output(spark, output, "vocabulary").orderBy("term_index").collect()
    )
    assert (
        training_df.dtypes[5:]
        == scoring_df.dtypes[2:]
        == [(row.column_name, "bigint") for row in vocabulary]
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_csv_tokenizes_each_record_once(spark, tmp_path):
    df = read_csv(
        spark, write_input_files(tmp_path / "in", ['a,b\n1, x\t\n2," y,""z"" "\n-3,\n'])
    )
    assert get_executed_plan(df).count("regexp_extract_all") == 1
    assert_rows(df, [(1.0, "x"), (2.0, 'y,"z"'), (-3.0, None)])


def test_header_detection_scans_materialized_records_twice(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    def materialize_spy(df, materialize=csv_files.materialize):
        return (
            materialize(df).filter(count_row())
            if "record" in df.columns
            else materialize(df)
        )

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    assert CsvFiles(
        spark, [write_input_files(tmp_path / "in", ["a,b\n1,x\n", "a,b\n2,y\n3,z\n"])]
    ).headers == [("a", "b")]
    assert rows_read.value == 2 * 5


def test_type_inference_avoids_interpreted_higher_order_functions(
    spark, tmp_path, monkeypatch
):
    plans = []

    def infer_types_spy(cells_df, *args, infer=csv_files.infer_types, **kwargs):
        plans.append(get_executed_plan(cells_df))
        return infer(cells_df, *args, **kwargs)

    monkeypatch.setattr(csv_files, "infer_types", infer_types_spy)
    df = read_csv(spark, write_input_files(tmp_path / "in", ["a,b\n1,x\n"]))
    assert [
        (plan.count("lambdafunction"), plan.count("regexp_extract_all"))
        for plan in plans
    ] == [(0, 1)]
    assert df.dtypes == [("a", "double"), ("b", "string")]


@pytest.mark.parametrize("multi_line", [True, False])
def test_types_are_inferred_across_edge_case_files(
    spark, either_size, tmp_path, multi_line
):
    files = [
        'n,at,n\n1, "2018-01-31",NA\n1, "2018-01-31",NA\n',
        'flag,n\n" true ",\n,"2 "\n',
        "only\n",
        "\n",
    ]
    input_dir = write_input_files(tmp_path / "in", files)
    df = read_csv(spark, input_dir, multi_line=multi_line)
    assert dict(df.dtypes) == {
        "n": "double",
        "at": "date",
        "n_1": "boolean",
        "flag": "boolean",
        "only": "boolean",
    }
    duplicate_row = (1.0, datetime.date(2018, 1, 31), None)
    assert_rows(
        df.select("n", "at", "flag"),
        [duplicate_row, duplicate_row, (None, None, True), (2.0, None, None)],
    )

    Path(input_dir, "long.csv").write_text("n\n3,beyond the header\n")
    assert dict(read_csv(spark, input_dir, multi_line=multi_line).dtypes) == dict(
        df.dtypes
    )


def test_field_parsing_fast_path_matches_parse_field(spark):
    raw_values = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('a" \t', repeat=length)
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*raw_values, None]], "raw string"
    )
    raw_col = col("raw")
    assert (
        df.filter(
            ~csv_text.quick_field_text(raw_col).eqNullSafe(
                csv_text.parse_field(raw_col)
            )
        ).collect()
        == []
    )


def test_upsert_above_broadcast_threshold_shuffles_once(
    spark, configured, tmp_path, monkeypatch
):
    def make_batch(start: int, end: int, version_expr: str):
        return spark.range(start, end).selectExpr(
            "id", f"{version_expr} AS version", f"'from {start}' AS text"
        )

    table = VersionedTable(spark, str(tmp_path))
    plans = []
    RangeUpsert(table, make_batch(0, 1000, "1"), "id", "version").commit()

    def replace_partitions_spy(
        partitions, merged_df, write=table.replace_partitions, **metadata
    ):
        plans.append(get_executed_plan(merged_df))
        write(partitions, merged_df, **metadata)

    monkeypatch.setattr(table, "replace_partitions", replace_partitions_spy)
    with configured(LARGE_DATA_CONF | {BROADCAST_CONFIG_KEY: "1000"}):
        RangeUpsert(
            table, make_batch(990, 2000, "int(id % 3)"), "id", "version"
        ).commit()
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    upserted = {
        n: (n % 3, "from 990") for n in range(990, 2000) if n >= 1000 or n % 3 > 1
    }
    assert_rows(
        table.read(), [(n, *upserted.get(n, (1, "from 0"))) for n in range(2000)]
    )

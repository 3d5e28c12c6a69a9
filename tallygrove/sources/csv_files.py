"""Read CSV files with headers, using Spark's CSV source to split records and each file's own header to map columns.

Only spaces and tabs are trimmed from fields, both outside and inside their quotes. Empty and ``NA`` fields are
null. Lines end in LF or CRLF. A quote is an opening quote only at the start of a field, so stray quotes are harmless.

Spark's built-in trimming also strips control characters, and it assumes one column count for all files in a scan.
Each record is therefore read as raw text and split into fields by the expressions in ``functions.csv_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    assert_true,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tallygrove.cluster import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    get_shuffle_partitions,
)
from tallygrove.functions import csv_text
from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.operators.joins import Lookup
from tallygrove.operators.profiling import infer_types

# Only distinct headers are collected to the driver. The file-to-header mapping stays in a DataFrame.
MAX_HEADERS = 10_000

# Quotes inside a field are escaped by doubling.
_CSV_OPTIONS = {"escape": '"', "ignoreTrailingWhiteSpace": False}
# Spark keeps a record's raw text only if it does not match the schema, so use an improbable column count.
_SENTINEL_COLUMN_COUNT = 1009
_BYTE_ORDER_MARK = "\ufeff"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, with nulls as ``NA`` and timestamps in ISO format."""
    writer = rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(
        path, header=True, nullValue=csv_text.NULL_MARKER, ignoreLeadingWhiteSpace=False
    )


class CsvFiles:
    """CSV files or directories, each read once and materialized to shared storage, and their distinct ``headers``.

    In multiline mode each file is read by a single task. Pass ``multi_line=False`` if no field spans lines.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], multi_line: bool = True
    ):
        self._records, block_stats = (_read_records if multi_line else _read_lines)(
            spark, list(paths)
        )
        blocks = materialize(_get_block_metadata(self._records, block_stats))
        header_hash = xxhash64(to_json("header"))
        header_counts = collect_bounded(
            blocks.groupBy("header", header_hash).count(),
            MAX_HEADERS,
            "different CSV headers",
        )
        by_frequency = sorted(header_counts, key=lambda row: (-row[2], row.header))
        self.headers = [tuple(header) for header, _, _ in by_frequency]
        layout_index = (
            array_position(
                array_literal(
                    [hash_value for _, hash_value, _ in by_frequency], "long"
                ),
                header_hash,
            )
            - 1
        )
        self._blocks = Lookup(
            blocks.select("block", "shift", layout_index.alias("layout")), ["block"]
        )

    def records(
        self, names: Sequence[str], headers: Sequence[Sequence[str]] | None = None
    ) -> DataFrame:
        """Return ``(file, place, texts, malformed)`` for each data record. ``place`` is its 1-based position in the file.

        ``texts`` holds one field per entry in ``names``: the first with that name, or null if the file has none.
        ``headers`` overrides the files' own headers. A record whose field count differs from its header's has
        ``malformed = (fields, header_fields, record)``. Records are shuffled only if the file list is too
        large to broadcast.
        """
        positions = [
            [header.index(name) if name in header else None for name in names]
            for header in headers or self.headers
        ]
        layout, record = col("layout"), col("record")
        # Without the explode, Spark would inline this expression into every downstream filter and split each record again.
        split_df = self._after_headers().withColumn(
            "fields", explode(array(csv_text.split_raw_fields(record)))
        )
        expected_count = lookup_by_index(list(map(len, self.headers)), layout, "int")
        error_details = struct(
            size("fields").alias("fields"),
            expected_count.alias("header_fields"),
            record,
        )
        selected_fields = transform(
            lookup_by_index(positions, layout, "array<int>"),
            lambda position: get("fields", position),
        )
        return split_df.select(
            "file",
            "place",
            transform(
                csv_text.parse_fields(selected_fields), csv_text.null_if_missing
            ).alias("texts"),
            when(size("fields") != expected_count, error_details).alias("malformed"),
        )

    def cells(
        self, names: Sequence[str], headers: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Return ``(column, text)`` for each data field. ``column`` is the index of its column name in ``names``.

        ``headers`` overrides the files' headers and may contain only ``names``. Extra fields have a null ``column``.
        Spark uses code generation for one row per field, but interprets the array expressions in ``records``.
        """
        column_indices = lookup_by_index(
            [[names.index(name) for name in header] for header in headers],
            col("layout"),
            "array<int>",
        )
        # With an inner explode, Spark would infer a non-empty filter that splits each record two more times.
        fields = posexplode_outer(csv_text.split_raw_fields(col("record")))
        raw_df = self._after_headers().select(column_indices.alias("columns"), fields)
        cells_df = raw_df.select(
            get("columns", "pos"), csv_text.quick_field_text(col("col"))
        ).toDF("column", "text")
        return cells_df.withColumn("text", csv_text.null_if_missing(col("text")))

    def _after_headers(self) -> DataFrame:
        return (
            self._blocks.attach(self._records)
            .withColumn("place", col("row") + col("shift"))
            .filter("place > 0")
        )


def _read_lines(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    records = materialize(
        _with_record_positions(
            spark.read.text(paths, lineSep="\n"), regexp_replace("value", r"\r\z", "")
        )
    )
    return records, _aggregate_block_stats(records)


def _read_records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read multiline CSV records and return them with their block statistics.

    Spark recognizes an opening quote after whitespace only with ``ignoreLeadingWhiteSpace``, which also treats
    whitespace-only lines as empty. Only files that contain such a quote are therefore read with that option.
    """
    schema = "record string, " + ", ".join(
        f"_{position} string" for position in range(_SENTINEL_COLUMN_COUNT)
    )
    error_message = concat_ws(
        " ",
        lit(f"cannot read a record of exactly {_SENTINEL_COLUMN_COUNT} fields:"),
        "_0",
    )

    def scan(skip_blanks: bool) -> DataFrame:
        # Setting lineSep explicitly preserves CRLF inside quoted fields.
        reader = spark.read.options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=skip_blanks,
            lineSep="\n",
            columnPruning=False,
        )
        rows = reader.csv(
            paths, schema, multiLine=True, columnNameOfCorruptRecord="record"
        )
        return _with_record_positions(
            rows, coalesce("record", raise_error(error_message))
        )

    records = materialize(scan(skip_blanks=False))
    is_padded = csv_text.has_padded_quote(col("record"))
    block_stats = _aggregate_block_stats(records, bool_or(is_padded).alias("is_padded"))
    if block_stats.filter("is_padded").coalesce(1).isEmpty():
        return records, block_stats.drop("is_padded")
    padded_files = broadcast_if_small(
        materialize(records.filter(is_padded).select("file").distinct())
    )
    corrected_df = records.join(padded_files, "file", "anti").union(
        materialize(scan(skip_blanks=True).join(padded_files, "file", "semi"))
    )
    return corrected_df, _aggregate_block_stats(corrected_df)


def _with_record_positions(rows: DataFrame, record: Column) -> DataFrame:
    """Return ``(file, start, block, record, row)``. A block is one file split; its row IDs are consecutive."""
    file = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    records = rows.select(file, start, xxhash64(file, start), record).toDF(
        "file", "start", "block", "record"
    )
    # Coalesce, or Spark would create a task for every few small files and each task would write a tiny output file.
    non_empty_df = records.filter(~col("record").isin("", _BYTE_ORDER_MARK)).coalesce(
        get_shuffle_partitions(rows.sparkSession)
    )
    return non_empty_df.withColumn("row", monotonically_increasing_id())


def _aggregate_block_stats(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each block's first row ID (``row``), row count (``rows``) and any ``extra_aggs`` in one pass."""
    return materialize(
        records.groupBy("block").agg(
            F.min("row").alias("row"), count("*").alias("rows"), *extra_aggs
        )
    )


def _get_block_metadata(records: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Return each block's file ``header`` and the offset (``shift``) from a row ID to its position in the file."""
    file_window = Window.partitionBy("file").orderBy("start")
    # Join to get the first record's text, since aggregating it would make Spark sort all records.
    blocks = records.join(broadcast_if_small(block_stats), ["block", "row"])
    header = regexp_replace(
        first("record").over(file_window), f"^{_BYTE_ORDER_MARK}", ""
    )
    row_offset = F.sum("rows").over(file_window) - col("rows") - col("row")
    return blocks.select(
        "block", row_offset.alias("shift"), csv_text.fields(header).alias("header")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = True,
    order: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as a typed DataFrame. A record with the wrong field count fails at query time.

    Header names are sanitized and made unique (``ZIP code`` becomes ``ZIP_code``) and may appear in any order. An
    explicit ``schema`` selects columns by those names; every file must have them, and values that cannot be cast
    become null. Without a schema, the result has the union of all files' columns, and an extra pass infers each
    column's type from all of its values. ``order`` names an extra column that sorts by file and record position.
    """
    files = CsvFiles(spark, [path], multi_line)
    headers = _normalize_headers(spark, files.headers)
    if schema is None:
        column_types = _infer_column_types(files, headers)
    else:
        column_types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        for header in headers:
            if missing_columns := [name for name in column_types if name not in header]:
                raise ValueError(
                    f"a file in {path} lacks the columns {missing_columns}; its header has {header}"
                )
    error_message = concat_ws(
        " ", lit("malformed record in"), "file", to_json("malformed")
    )
    records = files.records(list(column_types), headers).filter(
        assert_true(isnull("malformed"), error_message).isNull()
    )
    typed_columns = [
        get("texts", position).try_cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(column_types.items())
    ]
    return records.select(
        *typed_columns, *([struct("file", "place").alias(order)] if order else [])
    )


def _normalize_headers(
    spark: SparkSession, headers: Sequence[Sequence[str]]
) -> list[list[str]]:
    raw_df = spark.range(1, numPartitions=1).select(
        explode(array_literal(headers, "array<string>")).alias("names")
    )
    sanitized_df = raw_df.select(transform("names", csv_text.valid_name).alias("names"))
    return [
        names
        for (names,) in sanitized_df.select(
            csv_text.make_names_unique(col("names"))
        ).collect()
    ]


def _infer_column_types(
    files: CsvFiles, headers: Sequence[Sequence[str]]
) -> dict[str, DataType | str]:
    names = list(dict.fromkeys(name for header in headers for name in header))
    cells_df = files.cells(names, headers)
    inferred_types = dict(
        infer_types(cells_df, ["column"], col("text"), with_times=True)
        .drop("filled")
        .collect()
    )
    return {
        name: inferred_types.get(position, "boolean")
        for position, name in enumerate(names)
    }

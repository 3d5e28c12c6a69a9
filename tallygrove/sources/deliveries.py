"""Parse complaint deliveries: CSV files named ``<file_id>.csv`` whose headers vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    posexplode,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallygrove.cluster import materialize
from tallygrove.functions import csv_text
from tallygrove.functions.dates import parse_short_date
from tallygrove.functions.numbers import parse_integer
from tallygrove.operators.ranking import number_rows
from tallygrove.sources.csv_files import CsvFiles

# The declared schema of a delivery, as (column name, source header, data type).
DELIVERY_SCHEMA = (
    ("complaint_id", "Complaint ID", "bigint"),
    ("date_received", "Date received", "date"),
    ("date_sent_to_company", "Date sent to company", "date"),
    ("product", "Product", "string"),
    ("issue", "Issue", "string"),
    ("narrative", "Consumer complaint narrative", "string"),
    ("company", "Company", "string"),
    ("state", "State", "string"),
    ("zip_code", "ZIP code", "string"),
    ("submitted_via", "Submitted via", "string"),
)
_PARSERS = {
    "bigint": parse_integer,
    "date": parse_short_date,
    "string": lambda text: text,
}


def extract_file_id(path: Column) -> Column:
    """Parse the numeric ID from a file name, falling back to a hash of the name."""
    file_name = substring_index(path, "/", -1)
    return coalesce(
        parse_integer(regexp_replace(file_name, r"\.csv\z", "")), xxhash64(file_name)
    )


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Parse files or directories once into the declared schema, to be split by ``accepted`` and ``quarantined``.

    Columns are matched by header name, using the first of any duplicates. Columns missing from a file are null.
    """
    records_df = CsvFiles(spark, paths, multi_line).records(
        [header for _, header, _ in DELIVERY_SCHEMA]
    )
    typed_columns = [
        _PARSERS[data_type](get("texts", position)).alias(name)
        for position, (name, _, data_type) in enumerate(DELIVERY_SCHEMA)
    ]
    return materialize(
        records_df.select(
            extract_file_id(col("file")).alias("file_id"),
            *typed_columns,
            "place",
            "malformed"
        )
    )


def accepted(deliveries: DataFrame) -> DataFrame:
    """Return the well-formed records as typed complaints with their ``file_id``."""
    return deliveries.filter(isnull("malformed")).drop("place", "malformed")


def number_accepted_records(deliveries: DataFrame, output_column: str) -> DataFrame:
    """Return the ``accepted`` records with a 1-based row number, ordered by ``file_id`` and position in the file."""
    return accepted(
        number_rows(
            deliveries.filter(isnull("malformed")), ["file_id", "place"], output_column
        )
    )


def quarantined(deliveries: DataFrame) -> DataFrame:
    """Return the raw records whose field count differs from their header's, with their position in the file."""
    malformed_df = deliveries.filter(isnotnull("malformed"))
    return malformed_df.select(
        "file_id", col("place").alias("record_number"), "malformed.*"
    )


def get_header_names(files_df: DataFrame) -> DataFrame:
    """Return ``(file_id, position, raw_name, clean_name)``, mapping each header field to a sanitized, unique name."""
    headers_df = files_df.select(
        "file_id",
        csv_text.fields(csv_text.extract_header(col("csv_text"))).alias("raw"),
    )
    sanitized_df = headers_df.withColumn("valid", transform("raw", csv_text.valid_name))
    unique_names_df = sanitized_df.select(
        "file_id", "raw", posexplode(csv_text.make_names_unique(col("valid")))
    )
    return unique_names_df.select(
        "file_id",
        (col("pos") + 1).alias("position"),
        get("raw", col("pos")).alias("raw_name"),
        col("col").alias("clean_name"),
    )


def cells(files_df: DataFrame) -> DataFrame:
    """Explode the file contents in ``csv_text`` into ``(header, is_data, value)`` per field of each well-formed record.

    Missing values are null. Header records are included without values, so that a column with no data still appears.
    """
    file_content = col("csv_text")
    with_header_df = files_df.select(
        file_content,
        csv_text.fields(csv_text.extract_header(file_content)).alias("header"),
    )
    records_df = with_header_df.select(
        "header", posexplode(csv_text.records(file_content)).alias("number", "record")
    )
    split_df = records_df.withColumn("fields", csv_text.split_raw_fields(col("record")))
    header_value_pairs = when(
        size("fields") == size("header"), arrays_zip("header", "fields")
    )
    is_data = col("number") > 0
    raw_df = split_df.select(
        is_data.alias("is_data"), inline(header_value_pairs).alias("header", "value")
    )
    parsed_df = raw_df.withColumn("value", csv_text.parse_field(col("value")))
    return parsed_df.withColumn(
        "value", when(col("is_data"), csv_text.null_if_missing(col("value")))
    )

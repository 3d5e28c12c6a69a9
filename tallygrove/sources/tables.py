"""Declared schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallygrove.cluster import collect_bounded
from tallygrove.sources.versioned import resolve_parquet_paths

CARD = "Credit card or prepaid card"
MORTGAGE = "Mortgage"
STUDENT_LOAN = "Student loan"
VEHICLE_LOAN = "Vehicle loan or lease"
# The four products covered by the analyses, keyed by the short names used in column names.
PRODUCTS = {
    "card": CARD,
    "mortgage": MORTGAGE,
    "student": STUDENT_LOAN,
    "vehicle": VEHICLE_LOAN,
}

MAX_STOP_WORDS = 100_000

_COMMON_COMPLAINT_SCHEMA = "narrative string, company string, state string, zip_code string, submitted_via string"
SCHEMAS = {
    "complaints": (
        "complaint_id bigint, date_received string, date_sent_to_company string, product string, "
        f"issue string, {_COMMON_COMPLAINT_SCHEMA}, exported_at timestamp_ntz"
    ),
    "complaint_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string",
    "training_complaints": f"record_id bigint, product string, {_COMMON_COMPLAINT_SCHEMA}",
    "scoring_complaints": f"problem_id bigint, {_COMMON_COMPLAINT_SCHEMA}",
    "holdout_scores": (
        "case_id bigint, config string, fold int, truth string, score_card double, score_mortgage double, "
        "score_student double, score_vehicle double"
    ),
    "stop_words": "word string, lexicon string",
    "restaurant_sales": (
        "restaurant string, us_sales double, average_sales double, unit_count bigint, "
        "num_franchised_stores bigint"
    ),
    "menu_items": "restaurant string, item string, calories double, sodium double, sugar double",
    "experiments": "experiment string, distribution string, rate double, lower_bound double, upper_bound double",
    "sample_draws": (
        "draw_id bigint, experiment string, sample_id bigint, draw_value double, drawn_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file, directory or job output at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        *resolve_parquet_paths(spark, path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def require_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns of ``table_name``. Raise ``ValueError`` for missing columns or type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    errors = [
        (
            f"column {column} is {actual_types[column]}, not {expected}"
            if column in actual_types
            else f"column {column} is absent"
        )
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*expected_types)


def read_stop_words(
    spark: SparkSession, path: str, lexicon: str | None = None
) -> tuple[str, ...]:
    """Return the distinct stop words of one lexicon, or of all lexicons, sorted by code point.

    The words are collected to the driver because the text jobs embed them in expressions and saved models.
    """
    stop_words_df = read_parquet(spark, path, "stop_words")
    if lexicon is not None:
        stop_words_df = stop_words_df.filter(col("lexicon") == lexicon)
    word_rows = collect_bounded(
        stop_words_df.select("word"), MAX_STOP_WORDS, "stop words"
    )
    return tuple(sorted({row.word for row in word_rows}))


def load_default_stop_words(
    spark: SparkSession, data_dir: str, lexicon: str | None = None
) -> tuple[str, ...]:
    """Load the stop words from the ``stop_words`` table in ``data_dir``."""
    return read_stop_words(spark, table_path(data_dir, "stop_words"), lexicon)

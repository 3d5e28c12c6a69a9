"""Row-level derived columns: dates, lengths, flags, labels and individual text cleaning steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    regexp_count,
    trim,
    try_divide,
    when,
)

from tallygrove.analyses.complaints import (
    DATE_COLUMNS,
    WORD_COUNT_LEXICON,
    typed_feed,
    parse_date_columns,
)
from tallygrove.cluster import spread
from tallygrove.functions import numbers, text
from tallygrove.operators.columns import map_columns
from tallygrove.operators.terms import StemmedCorpus, remove_noise_tokens, tokenize
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table, load_default_stop_words


def _derive_narrative_columns(
    spark: SparkSession, data_dir: str, *derived_cols: Column
) -> DataFrame:
    return spread(read_table(spark, data_dir, "training_complaints")).select(
        "record_id", *derived_cols
    )


def complaint_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both complaint date columns, returning null for invalid dates."""
    return parse_date_columns(read_table(spark, data_dir, "complaints")).select(
        "complaint_id", *DATE_COLUMNS
    )


COMPLAINT_DATES_SQL = f"WITH {sql.PARSED_DATES_CTE} SELECT complaint_id, date_received, date_sent_to_company FROM dated"


def forwarding_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint's signed delay from receipt to forwarding, in days and in seconds."""
    typed_df = typed_feed(read_table(spark, data_dir, "complaints"))
    return typed_df.select("complaint_id", "delay_days", "delay_seconds")


FORWARDING_DELAYS_SQL = f"""WITH {sql.PARSED_DATES_CTE}
    SELECT complaint_id, days::INT AS delay_days, days * 86400 AS delay_seconds FROM dated"""


def sales_with_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table with a flag for chains that have company-operated stores."""
    runs_own_stores = col("unit_count") > col("num_franchised_stores")
    return read_table(spark, data_dir, "restaurant_sales").withColumn(
        "runs_own_stores", runs_own_stores
    )


SALES_WITH_OWNERSHIP_SQL = "SELECT *, unit_count > num_franchised_stores AS runs_own_stores FROM restaurant_sales"


def trimmed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the categorical training columns so that leading or trailing spaces do not create extra levels."""
    categorical_cols = ["product", "company", "state", "zip_code"]
    training_df = read_table(spark, data_dir, "training_complaints").select(
        "record_id", *categorical_cols
    )
    return map_columns(training_df, categorical_cols, trim)


TRIMMED_ATTRIBUTES_SQL = "SELECT record_id, trim(COLUMNS('product|company|state|zip')) FROM training_complaints"


def sales_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sales per store (in thousands) from the totals, and the ratio of the stated average to it."""
    implied_average = try_divide(
        numbers.finite_or_null(col("us_sales")) * 1000, "unit_count"
    )
    return read_table(spark, data_dir, "restaurant_sales").select(
        "restaurant",
        implied_average.alias("implied_average"),
        try_divide(numbers.finite_or_null(col("average_sales")), implied_average).alias(
            "stated_over_implied"
        ),
    )


SALES_RATIOS_SQL = f"""
    SELECT restaurant, {sql.finite("us_sales")} * 1000 / nullif(unit_count, 0) AS implied_average,
           {sql.finite("average_sales")} / nullif(implied_average, 0) AS stated_over_implied
    FROM restaurant_sales"""


def sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each restaurant's sales (in millions) as a bar label and an axis label."""
    sales = col("us_sales")
    return read_table(spark, data_dir, "restaurant_sales").select(
        "restaurant",
        numbers.money_label(sales).alias("label"),
        numbers.dollar_label(sales).alias("dollar_label"),
    )


SALES_LABELS_SQL = f"""
    SELECT restaurant, '$ ' || whole AS label, format('${{:,}}', whole) AS dollar_label
    FROM (SELECT *, round_even({sql.finite("us_sales")}, 0)::BIGINT AS whole FROM restaurant_sales)"""


def rounded_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round average sales to whole thousands, using half-even rounding to avoid biasing totals."""
    rounded_sales = numbers.round_even(numbers.finite_or_null(col("average_sales")), 0)
    return read_table(spark, data_dir, "restaurant_sales").select(
        "restaurant", rounded_sales.alias("average_sales")
    )


ROUNDED_AVERAGE_SALES_SQL = f"""
    SELECT restaurant, round_even({sql.finite("average_sales")}, 0) AS average_sales FROM restaurant_sales"""


def log_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log10 transform to each menu item's calories, sodium and sugar for log-scale plots."""
    menu_df = read_table(spark, data_dir, "menu_items")
    return map_columns(menu_df, ["calories", "sodium", "sugar"], numbers.log10_positive)


LOG_NUTRIENTS_SQL = f"""
    SELECT restaurant, item, {sql.log10_positive("COLUMNS('calories|sodium|sugar')")} FROM menu_items"""


def narrative_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each complaint's narrative in code points."""
    return read_table(spark, data_dir, "complaints").select(
        "complaint_id", length("narrative").alias("length")
    )


NARRATIVE_LENGTHS_SQL = (
    "SELECT complaint_id, length(narrative)::INT AS length FROM complaints"
)


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training narratives that contain ``fraud`` (case-insensitive) and add a chart legend label."""
    mentions_fraud = text.contains_ignoring_case(col("narrative"), "fraud")
    flagged_df = _derive_narrative_columns(
        spark, data_dir, mentions_fraud.alias("is_fraud")
    )
    return flagged_df.withColumn(
        "label", when(col("is_fraud"), "Fraud").when(~col("is_fraud"), "Other")
    )


FRAUD_FLAGS_SQL = """
    SELECT record_id, contains(lower(narrative), 'fraud') AS is_fraud,
           CASE is_fraud WHEN true THEN 'Fraud' WHEN false THEN 'Other' END AS label
    FROM training_complaints"""


def redaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redacted spans in each training narrative."""
    return _derive_narrative_columns(
        spark, data_dir, regexp_count("narrative", lit("XX+")).alias("redactions")
    )


REDACTION_COUNTS_SQL = """
    SELECT record_id, len(regexp_extract_all(narrative, 'XX+'))::INT AS redactions FROM training_complaints"""


def lower_case_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the training narratives to lowercase."""
    return _derive_narrative_columns(
        spark, data_dir, lower("narrative").alias("narrative")
    )


LOWER_CASE_NARRATIVES_SQL = (
    "SELECT record_id, lower(narrative) AS narrative FROM training_complaints"
)


def narratives_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip ASCII punctuation from the training narratives."""
    return _derive_narrative_columns(
        spark, data_dir, text.strip_punctuation(col("narrative")).alias("narrative")
    )


NARRATIVES_WITHOUT_PUNCTUATION_SQL = """
    SELECT record_id, regexp_replace(narrative, '[[:punct:]]', '', 'g') AS narrative FROM training_complaints"""


def narratives_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard cleaning pipeline, ending with stop word removal, to the training narratives."""
    transforms = text.build_cleaning_transforms(
        load_default_stop_words(spark, data_dir, WORD_COUNT_LEXICON)
    )
    return _derive_narrative_columns(
        spark,
        data_dir,
        text.apply_transforms(col("narrative"), transforms).alias("narrative"),
    )


NARRATIVES_WITHOUT_STOP_WORDS_SQL = f"""WITH {sql.cleaned("training_complaints")}
    SELECT record_id, cleaned AS narrative FROM training_complaints LEFT JOIN cleaned USING (record_id)"""


def narrative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training narratives on whitespace into one token per row, without normalization."""
    return _derive_narrative_columns(
        spark, data_dir, explode(text.split_words(col("narrative"))).alias("word")
    )


NARRATIVE_WORDS_SQL = f"""
    SELECT record_id, unnest(regexp_extract_all(narrative, '[^{sql.WHITE_SPACE}]+')) AS word
    FROM training_complaints"""


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the scoring narratives and filter out stop words, redactions and numbers."""
    documents_df = read_table(spark, data_dir, "scoring_complaints").select(
        "problem_id", "narrative"
    )
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return remove_noise_tokens(tokenize(documents_df, "narrative"), stop_words_df).drop(
        "position"
    )


FILTERED_TOKENS_SQL = f"""
    SELECT * FROM (SELECT problem_id, unnest({sql.TOKENS_EXPR}) AS word FROM scoring_complaints) WHERE {sql.TOKEN_FILTER}"""


def stemmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem the tokens that remain in the scoring narratives after noise filtering."""
    documents_df = read_table(spark, data_dir, "scoring_complaints")
    return StemmedCorpus(
        documents_df, "narrative", load_default_stop_words(spark, data_dir)
    ).stems("problem_id")


STEMMED_TOKENS_SQL = f"WITH {sql.STEMS_CTE} SELECT id AS problem_id, stem FROM stems WHERE dataset = 'scoring'"

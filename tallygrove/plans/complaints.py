"""Analytical queries and derived tables built on the raw complaint feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_date, when

from tallygrove.analyses import complaints as questions
from tallygrove.cluster import new_scratch_path
from tallygrove.functions.numbers import parse_number
from tallygrove.jobs.complaints import merge_exports, store_typed_feed
from tallygrove.operators.columns import pivot_wide
from tallygrove.operators.ranking import number_rows
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import (
    PRODUCTS,
    read_table,
    load_default_stop_words,
    table_path,
)

BACKFILL_STEPS = 3


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def recent_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by descending count of student loan complaints received after 1 January 2018."""
    return questions.recent_counts(
        questions.parse_date_columns(_read_complaints(spark, data_dir))
    )


RECENT_COUNTS_BY_STATE_SQL = f"""WITH {sql.PARSED_DATES_CTE}
    SELECT state, count(*) AS complaints, row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST) AS rank
    FROM dated WHERE product = 'Student loan' AND date_received > DATE '2018-01-01' GROUP BY state"""


def mean_phone_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay between receiving a phone complaint and sending it to the company."""
    return questions.compute_mean_delay(
        questions.parse_date_columns(_read_complaints(spark, data_dir))
    )


MEAN_PHONE_DELAY_SQL = f"""WITH {sql.PARSED_DATES_CTE}
    SELECT count(days) AS complaints, avg(days) AS mean_days, avg(days) * 86400 AS mean_seconds
    FROM dated WHERE submitted_via = 'Phone'"""


def narratives_mentioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mortgage narratives that contain ``student``."""
    return questions.count_narratives_with_word(_read_complaints(spark, data_dir))


NARRATIVES_MENTIONING_SQL = """
    SELECT count(narrative) AS searched, count(*) FILTER (contains(narrative, 'student')) AS narratives
    FROM complaints WHERE product = 'Mortgage'"""


def total_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of ``student`` across all card narratives."""
    return questions.count_word_mentions(_read_complaints(spark, data_dir))


TOTAL_MENTIONS_SQL = """
    SELECT count(narrative) AS searched,
           coalesce(sum(len(string_split(narrative, 'student')) - 1), 0)::BIGINT AS mentions
    FROM complaints WHERE product = 'Credit card or prepaid card'"""


def mean_length_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle and student loan issues by mean narrative length within each product."""
    return questions.narrative_length_by_issue(_read_complaints(spark, data_dir))


MEAN_LENGTH_BY_ISSUE_SQL = """
    SELECT product, issue, count(*) AS narratives, avg(length(narrative)) AS mean_length,
           row_number() OVER (PARTITION BY product ORDER BY mean_length DESC, issue NULLS LAST) AS rank
    FROM complaints WHERE product IN ('Vehicle loan or lease', 'Student loan') AND narrative IS NOT NULL
    GROUP BY product, issue"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned words in the unredacted card narratives by descending frequency."""
    return questions.word_ranking(
        _read_complaints(spark, data_dir),
        load_default_stop_words(spark, data_dir, questions.WORD_COUNT_LEXICON),
    )


WORD_FREQUENCIES_SQL = f"""WITH {sql.cleaned("complaints")}
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
    FROM (SELECT unnest(words) AS word FROM cleaned
          WHERE product = 'Credit card or prepaid card' AND NOT contains(narrative, 'XX'))
    GROUP BY word"""


def state_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot complaint counts by state and product, grouping unlisted products under ``other_products``."""
    short_name_exprs = [
        when(col("product") == product, name) for name, product in PRODUCTS.items()
    ]
    counts_df = _read_complaints(spark, data_dir).groupBy("state", "product").count()
    mapped_df = counts_df.withColumn(
        "column", coalesce(*short_name_exprs, lit("other_products"))
    )
    return pivot_wide(
        mapped_df, ["state"], "column", "count", [*PRODUCTS, "other_products"]
    )


_PRODUCT_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (product = '{product}') AS {name}"
    for name, product in PRODUCTS.items()
)
STATE_PRODUCT_PIVOT_SQL = f"""
    SELECT state, {_PRODUCT_COUNT_EXPRS}, count(*) - count(*) FILTER (product IN ({sql.PRODUCT_LIST})) AS other_products
    FROM complaints GROUP BY state"""


def top_companies_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 15 companies by complaint count, with their share of the state's complaints."""
    return questions.rank_top_companies(_read_complaints(spark, data_dir))


TOP_COMPANIES_PER_STATE_SQL = """
    SELECT state, company, count(*) AS complaints, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, company) AS rank
    FROM complaints WHERE company IS NOT NULL GROUP BY state, company QUALIFY rank <= 15"""


def delay_boxplot_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of forwarding delay per company, ranked by ascending median."""
    return questions.compute_delay_boxplot_stats(
        questions.parse_date_columns(_read_complaints(spark, data_dir))
    )


DELAY_BOXPLOT_BY_COMPANY_SQL = f"""WITH {sql.PARSED_DATES_CTE}, delays AS (SELECT company, days::DOUBLE AS x FROM dated),
    {sql.boxes("delays", "company")}
    SELECT * RENAME (n AS complaints), row_number() OVER (ORDER BY q2, company NULLS LAST) AS rank FROM boxes"""


def consecutive_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs from 1 to N, ordered by export time and complaint ID."""
    complaints_df = _read_complaints(spark, data_dir).select(
        "complaint_id", "exported_at"
    )
    return number_rows(complaints_df, ["exported_at", "complaint_id"], "row_id").select(
        "row_id", *complaints_df.columns
    )


CONSECUTIVE_ROW_IDS_SQL = """
    SELECT row_number() OVER (ORDER BY exported_at, complaint_id) AS row_id, complaint_id, exported_at
    FROM complaints"""


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ZIP codes to numbers and flag non-null values that fail to parse."""
    zip_codes_df = _read_complaints(spark, data_dir).select("complaint_id", "zip_code")
    parsed_df = zip_codes_df.withColumn("zip_number", parse_number(col("zip_code")))
    return parsed_df.withColumn(
        "failed", col("zip_code").isNotNull() & col("zip_number").isNull()
    )


CAST_NUMERIC_SQL = f"""
    SELECT complaint_id, zip_code, {sql.finite("parsed")} AS zip_number,
           zip_code IS NOT NULL AND zip_number IS NULL AS failed
    FROM (SELECT *, try_cast(regexp_extract(
              zip_code, '^[{sql.WHITE_SPACE}]*({sql.NUMBER_PATTERN})[{sql.WHITE_SPACE}]*$', 1) AS DOUBLE) AS parsed
          FROM complaints)"""


def complaints_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed with parsed dates, partitioned by year received, and read back its dates and delays."""
    typed_df = store_typed_feed(
        spark, table_path(data_dir, "complaints"), new_scratch_path(spark, "typed-feed")
    )
    derived_cols = ["received_year", "delay_days", "delay_seconds", "unreadable_date"]
    return typed_df.select(
        "complaint_id", "exported_at", *questions.DATE_COLUMNS, *derived_cols
    )


COMPLAINTS_TYPED_TABLE_SQL = f"""WITH {sql.PARSED_DATES_CTE}
    SELECT complaint_id, exported_at, date_received, date_sent_to_company,
           year(date_received)::INT AS received_year, days::INT AS delay_days, days * 86400 AS delay_seconds,
           (received_text IS NOT NULL AND date_received IS NULL)
           OR (sent_text IS NOT NULL AND date_sent_to_company IS NULL) AS unreadable_date
    FROM dated"""


def complaints_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current complaints table by upserting the feed in batches covering equal date ranges."""
    complaints_df = _read_complaints(spark, data_dir)
    export_day = unix_date(col("exported_at").cast("date"))
    min_day, max_day = (
        complaints_df.agg(F.min(export_day), F.max(export_day)).fillna(0).first()
    )
    batch_index = floor(
        (export_day - min_day) * BACKFILL_STEPS / (max_day - min_day + 1)
    )
    batches = {
        f"period {i + 1}": complaints_df.filter(batch_index == i)
        for i in range(BACKFILL_STEPS)
    }
    return merge_exports(spark, batches, new_scratch_path(spark, "current-complaints"))


COMPLAINTS_UPSERT_SQL = """
    SELECT * FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY exported_at DESC) = 1"""

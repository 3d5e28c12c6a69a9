"""Plans that project, filter and sort individual tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, length

from tallygrove.analyses.complaints import (
    RECENT_CUTOFF_DATE,
    is_unredacted,
    parse_date_columns,
)
from tallygrove.analyses.restaurants import SUGAR_CHART_EXCLUDED_RESTAURANT
from tallygrove.functions.numbers import is_finite
from tallygrove.operators.columns import align_schema, drop_columns, select_numeric
from tallygrove.operators.ranking import descending_order, number_rows, top_per_group
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import CARD, MORTGAGE, STUDENT_LOAN, read_table


def complaint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the complaint feed columns needed for text analysis."""
    return read_table(spark, data_dir, "complaints").select(
        "complaint_id", "product", "narrative"
    )


COMPLAINT_TEXTS_SQL = "SELECT complaint_id, product, narrative FROM complaints"


def training_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the narrative and the near-constant submission channel from the training complaints."""
    return drop_columns(
        read_table(spark, data_dir, "training_complaints"), "narrative", "submitted_via"
    )


TRAINING_ATTRIBUTES_SQL = (
    "SELECT * EXCLUDE (narrative, submitted_via) FROM training_complaints"
)


def sales_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all numeric columns from the sales table."""
    return select_numeric(read_table(spark, data_dir, "restaurant_sales"))


SALES_FIGURES_SQL = "SELECT us_sales, average_sales, unit_count, num_franchised_stores FROM restaurant_sales"


def scoring_with_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the scoring table's ``problem_id`` to ``record_id`` to match the training table."""
    return read_table(spark, data_dir, "scoring_complaints").withColumnsRenamed(
        {"problem_id": "record_id"}
    )


SCORING_WITH_RECORD_ID_SQL = (
    "SELECT * RENAME (problem_id AS record_id) FROM scoring_complaints"
)


def scoring_with_training_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring complaints to the training schema so that one job can process both tables."""
    target_schema = read_table(spark, data_dir, "training_complaints").schema
    return align_schema(scoring_with_record_id(spark, data_dir), target_schema)


SCORING_WITH_TRAINING_SCHEMA_SQL = """
    SELECT problem_id AS record_id, NULL::VARCHAR AS product, * EXCLUDE (problem_id) FROM scoring_complaints"""


def student_loan_phone_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student loan complaints submitted by phone."""
    complaints_df = read_table(spark, data_dir, "complaints")
    filtered_df = complaints_df.filter(
        (col("product") == STUDENT_LOAN) & (col("submitted_via") == "Phone")
    )
    return filtered_df.select("complaint_id", "issue", "company", "state")


STUDENT_LOAN_PHONE_COMPLAINTS_SQL = """
    SELECT complaint_id, issue, company, state FROM complaints
    WHERE product = 'Student loan' AND submitted_via = 'Phone'"""


def sugar_chart_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu items for the sugar chart, filtering out the excluded chain and null restaurants."""
    return read_table(spark, data_dir, "menu_items").filter(
        col("restaurant") != SUGAR_CHART_EXCLUDED_RESTAURANT
    )


SUGAR_CHART_DISHES_SQL = "SELECT * FROM menu_items WHERE restaurant <> 'Taco Velorum'"


def recent_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints received strictly after 1 January 2018."""
    recent_df = parse_date_columns(read_table(spark, data_dir, "complaints")).filter(
        col("date_received") > RECENT_CUTOFF_DATE
    )
    return recent_df.select("complaint_id", "date_received", "product", "state")


RECENT_COMPLAINTS_SQL = f"""WITH {sql.PARSED_DATES_CTE}
    SELECT complaint_id, date_received, product, state FROM dated WHERE date_received > DATE '2018-01-01'"""


def complaints_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints with a non-null narrative."""
    return complaint_texts(spark, data_dir).filter(col("narrative").isNotNull())


COMPLAINTS_WITH_TEXT_SQL = f"{COMPLAINT_TEXTS_SQL} WHERE narrative IS NOT NULL"


def mortgages_mentioning_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortgage narratives that mention students or colleges and may have the wrong product label."""
    mentions_education = col("narrative").rlike("[Ss]tudent|[Cc]ollege")
    return complaint_texts(spark, data_dir).filter(
        (col("product") == MORTGAGE) & mentions_education
    )


MORTGAGES_MENTIONING_EDUCATION_SQL = f"""{COMPLAINT_TEXTS_SQL}
    WHERE product = 'Mortgage' AND regexp_matches(narrative, '[Ss]tudent|[Cc]ollege')"""


def unredacted_card_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card complaint narratives that contain no redactions."""
    return complaint_texts(spark, data_dir).filter(
        (col("product") == CARD) & is_unredacted()
    )


UNREDACTED_CARD_NARRATIVES_SQL = f"""{COMPLAINT_TEXTS_SQL}
    WHERE product = 'Credit card or prepaid card' AND NOT contains(narrative, 'XX')"""


def issues_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product and issue."""
    return (
        read_table(spark, data_dir, "complaints").select("product", "issue").distinct()
    )


ISSUES_BY_PRODUCT_SQL = "SELECT DISTINCT product, issue FROM complaints"


def numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers from 1 to N to the training complaints, ordered by ``record_id``."""
    return number_rows(
        read_table(spark, data_dir, "training_complaints").select("record_id"),
        ["record_id"],
        "row_id",
    )


NUMBERED_RECORDS_SQL = "SELECT record_id, row_number() OVER (ORDER BY record_id) AS row_id FROM training_complaints"


def narratives_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all training complaints by descending narrative length, with nulls last."""
    training_df = read_table(spark, data_dir, "training_complaints")
    lengths_df = training_df.select("record_id", length("narrative").alias("length"))
    return number_rows(lengths_df, descending_order("length", "record_id"))


NARRATIVES_BY_LENGTH_SQL = """
    SELECT record_id, length(narrative)::INT AS length,
           row_number() OVER (ORDER BY length(narrative) DESC NULLS LAST, record_id) AS rank
    FROM training_complaints"""


def top_sodium_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 menu items by sodium."""
    items_df = read_table(spark, data_dir, "menu_items").select(
        "restaurant", "item", "sodium"
    )
    sort_order = [*descending_order("sodium", "restaurant"), asc_nulls_last("item")]
    return items_df.filter(is_finite(col("sodium"))).orderBy(*sort_order).limit(15)


TOP_SODIUM_ITEMS_SQL = """
    SELECT restaurant, item, sodium FROM menu_items WHERE isfinite(sodium)
    ORDER BY sodium DESC, restaurant NULLS LAST, item NULLS LAST LIMIT 15"""


def top_sugar_items_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three menu items by sugar for each restaurant."""
    items_df = read_table(spark, data_dir, "menu_items").select(
        "restaurant", "item", "sugar"
    )
    return top_per_group(
        items_df.filter(is_finite(col("sugar"))),
        ["restaurant"],
        descending_order("sugar", "item"),
        3,
    )


TOP_SUGAR_ITEMS_PER_RESTAURANT_SQL = """
    SELECT restaurant, item, sugar,
           row_number() OVER (PARTITION BY restaurant ORDER BY sugar DESC, item NULLS LAST) AS rank
    FROM menu_items WHERE isfinite(sugar) QUALIFY rank <= 3"""

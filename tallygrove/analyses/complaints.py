"""Consumer complaint queries. Aggregates do not deduplicate rows, and text is compared without normalization.

Time-based queries expect date-typed columns, as returned by ``parse_date_columns`` and the CSV loader.
"""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    regexp_count,
    weekday,
    when,
    year,
)

from tallygrove.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    parse_short_date,
)
from tallygrove.operators.columns import map_columns
from tallygrove.operators.joins import natural_join
from tallygrove.operators.quantiles import box_statistics
from tallygrove.operators.ranking import (
    descending_order,
    latest_per_key,
    number_rows,
    number_rows_within,
    ascending_order,
    top_per_group,
)
from tallygrove.operators.terms import count_cleaned_words
from tallygrove.sources.tables import CARD, MORTGAGE, STUDENT_LOAN, VEHICLE_LOAN

DATE_COLUMNS = ("date_received", "date_sent_to_company")
INTAKE_COLUMNS = ("product", "issue", "company", "state", "zip_code", "submitted_via")
RECENT_CUTOFF_DATE = datetime.date(2018, 1, 1)
SEARCH_WORD = "student"
# Word counts use the short stop word list; modelling uses all lists combined.
WORD_COUNT_LEXICON = "short"


def parse_date_columns(feed: DataFrame) -> DataFrame:
    """Parse the raw feed's two date columns from strings to dates."""
    return map_columns(feed, DATE_COLUMNS, parse_short_date)


def delay_days() -> Column:
    """Return the signed number of days from receiving a complaint to sending it to the company."""
    return datediff("date_sent_to_company", "date_received")


def is_unredacted() -> Column:
    return ~col("narrative").contains("XX")


def typed_feed(feed: DataFrame) -> DataFrame:
    """Parse the raw feed's dates and add the year received, the delay and a flag for unparseable dates."""
    raw_date_columns = {f"_{column}_text": col(column) for column in DATE_COLUMNS}
    received_invalid, sent_invalid = (
        col(raw_name).isNotNull() & date.isNull()
        for raw_name, date in raw_date_columns.items()
    )
    derived_columns = {
        "received_year": year("date_received"),
        "delay_days": delay_days(),
        "delay_seconds": seconds_between(
            col("date_received"), col("date_sent_to_company")
        ),
        "unreadable_date": received_invalid | sent_invalid,
    }
    return (
        parse_date_columns(feed.withColumns(raw_date_columns))
        .withColumns(derived_columns)
        .drop(*raw_date_columns)
    )


def label_late_forwarding(feed: DataFrame) -> DataFrame:
    """Return the latest record for each complaint with its intake features and a ``forwarded_late`` label.

    The label is true if the complaint was sent after the day it was received, and null if either date is
    unparseable or the dates are out of order. The narrative is dropped before the shuffle.
    """
    labelled_df = parse_date_columns(feed).select(
        "complaint_id",
        "exported_at",
        *INTAKE_COLUMNS,
        "date_received",
        weekday("date_received").alias("weekday"),
        length("narrative").alias("narrative_length"),
        when(delay_days() >= 0, delay_days() > 0).alias("forwarded_late"),
    )
    return latest_per_key(labelled_df, "complaint_id", "exported_at").drop(
        "exported_at"
    )


def recent_counts(
    complaints: DataFrame,
    product: str = STUDENT_LOAN,
    after: datetime.date = RECENT_CUTOFF_DATE,
) -> DataFrame:
    """Return ``(state, complaints, rank)`` for a product's complaints received strictly after the cutoff date."""
    recent_df = complaints.filter(
        (col("product") == product) & (col("date_received") > after)
    )
    counts = recent_df.groupBy("state").agg(count("*").alias("complaints"))
    return number_rows(counts, descending_order("complaints", "state"))


def compute_mean_delay(complaints: DataFrame, channel: str = "Phone") -> DataFrame:
    """Return one row of ``(complaints, mean_days, mean_seconds)`` for a channel's complaints that have both dates."""
    delays = complaints.filter(col("submitted_via") == channel).select(
        delay_days().alias("days")
    )
    summary = delays.agg(
        count("days").alias("complaints"), avg("days").alias("mean_days")
    )
    return summary.withColumn("mean_seconds", col("mean_days") * SECONDS_PER_DAY)


def _filter_narratives(complaints: DataFrame, *products: str) -> DataFrame:
    return complaints.filter(
        col("product").isin(*products) & col("narrative").isNotNull()
    )


def count_narratives_with_word(
    complaints: DataFrame, word: str = SEARCH_WORD, product: str = MORTGAGE
) -> DataFrame:
    """Return one row counting a product's narratives (``searched``) and those containing the word (``narratives``)."""
    contains_word = col("narrative").contains(word)
    return _filter_narratives(complaints, product).agg(
        count("*").alias("searched"), count_if(contains_word).alias("narratives")
    )


def count_word_mentions(
    complaints: DataFrame, word: str = SEARCH_WORD, product: str = CARD
) -> DataFrame:
    """Return one row counting a product's narratives (``searched``) and the word's occurrences (``mentions``)."""
    narrative = col("narrative")
    # Prefilter with a substring check, which rules out most narratives much faster than the regex.
    mentions = F.sum(
        when(narrative.contains(word), regexp_count(narrative, lit(re.escape(word))))
    )
    return _filter_narratives(complaints, product).agg(
        count("*").alias("searched"), coalesce(mentions, lit(0)).alias("mentions")
    )


def narrative_length_by_issue(
    complaints: DataFrame, products: Sequence[str] = (VEHICLE_LOAN, STUDENT_LOAN)
) -> DataFrame:
    """Return ``(product, issue, narratives, mean_length, rank)``, ranked per product by descending mean length."""
    lengths = (
        _filter_narratives(complaints, *products)
        .groupBy("product", "issue")
        .agg(
            count("*").alias("narratives"),
            avg(length("narrative")).alias("mean_length"),
        )
    )
    return number_rows_within(
        lengths, ["product"], descending_order("mean_length", "issue")
    )


def word_ranking(
    complaints: DataFrame, stop_words: Sequence[str], product: str = CARD
) -> DataFrame:
    """Return ``(word, occurrences, rank)`` for each cleaned word in a product's unredacted narratives."""
    counts = count_cleaned_words(
        _filter_narratives(complaints, product).filter(is_unredacted()),
        "narrative",
        stop_words,
    )
    return number_rows(counts, descending_order("occurrences", "word"))


def rank_top_companies(complaints: DataFrame, k: int = 15) -> DataFrame:
    """Return ``(state, company, complaints, share, rank)`` for each state's top ``k`` companies by complaint count."""
    with_company_df = complaints.filter(col("company").isNotNull())
    counts = with_company_df.groupBy("state", "company").agg(
        count("*").alias("complaints")
    )
    state_totals = counts.groupBy("state").agg(F.sum("complaints").alias("total"))
    top_companies = natural_join(
        top_per_group(counts, ["state"], descending_order("complaints", "company"), k),
        state_totals,
    )
    share = col("complaints") / col("total")
    return top_companies.select(
        "state", "company", "complaints", share.alias("share"), "rank"
    )


def compute_delay_boxplot_stats(
    complaints: DataFrame, group_column: str = "company"
) -> DataFrame:
    """Compute exact box plot statistics of the delay per group, ranked by ascending median."""
    box_stats = box_statistics(
        complaints, delay_days(), [group_column]
    ).withColumnRenamed("n", "complaints")
    return number_rows(box_stats, ascending_order("q2", group_column))

"""Plans that join, union, pivot or unpivot tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tallygrove.analyses.experiments import MOMENT_COLUMNS, compare_moments
from tallygrove.cluster import materialize, new_scratch_path
from tallygrove.functions.literals import array_literal
from tallygrove.jobs.complaints import store_count_pivot
from tallygrove.operators.columns import pivot_wide
from tallygrove.operators.joins import attach, natural_join
from tallygrove.operators.keywords import top_keywords
from tallygrove.operators.membership import anti_join
from tallygrove.operators.quantiles import medians
from tallygrove.operators.terms import StemmedCorpus, tokenize
from tallygrove.plans import sql_parts as sql
from tallygrove.plans.experiments import sample_means
from tallygrove.plans.text import class_keywords
from tallygrove.sources.tables import (
    CARD,
    MORTGAGE,
    read_table,
    load_default_stop_words,
    table_path,
)
from tallygrove.sources.versioned import read_output

CHANNELS = ("Web", "Referral", "Phone", "Letter", "Fax", "Email")
OTHER_CHANNELS = "other_channels"


def median_calories_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join median calories with median sales for the restaurants that have both."""
    calories = medians(
        read_table(spark, data_dir, "menu_items"),
        col("calories"),
        "calories",
        ["restaurant"],
    )
    sales = medians(
        read_table(spark, data_dir, "restaurant_sales"),
        col("us_sales"),
        "sales",
        ["restaurant"],
    )
    return natural_join(calories, sales)


MEDIAN_CALORIES_AND_SALES_SQL = """
    SELECT m.restaurant, calories, sales
    FROM (SELECT restaurant, median(calories) AS calories FROM menu_items WHERE isfinite(calories) GROUP BY 1) m
    JOIN (SELECT restaurant, median(us_sales) AS sales FROM restaurant_sales WHERE isfinite(us_sales) GROUP BY 1) s
    ON m.restaurant IS NOT DISTINCT FROM s.restaurant"""


def scoring_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scoring complaint with its company's training complaint count, or null if there are none."""
    training_counts = (
        read_table(spark, data_dir, "training_complaints").groupBy("company").count()
    )
    complaints = read_table(spark, data_dir, "scoring_complaints").select(
        "problem_id", "company"
    )
    return attach(
        complaints,
        training_counts.withColumnRenamed("count", "training_rows"),
        ["company"],
    )


SCORING_COMPANY_HISTORY_SQL = """
    SELECT problem_id, s.company, training_rows FROM scoring_complaints s
    LEFT JOIN (SELECT company, count(*) AS training_rows FROM training_complaints GROUP BY 1) t
    ON s.company IS NOT DISTINCT FROM t.company"""


def card_and_mortgage_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the keyword rankings of the two largest products to show their overlap."""
    keywords = materialize(class_keywords(spark, data_dir))
    card_ranks, mortgage_ranks = (
        keywords.filter(col("product") == product).select(
            "stem", col("rank").alias(rank_col)
        )
        for product, rank_col in ((CARD, "card_rank"), (MORTGAGE, "mortgage_rank"))
    )
    return natural_join(card_ranks, mortgage_ranks, "full")


CARD_AND_MORTGAGE_KEYWORDS_SQL = f"""WITH {sql.KEYWORDS_CTE}
    SELECT stem, card_rank, mortgage_rank
    FROM (SELECT stem, rank AS card_rank FROM keywords WHERE product = 'Credit card or prepaid card')
    FULL JOIN (SELECT stem, rank AS mortgage_rank FROM keywords WHERE product = 'Mortgage') USING (stem)"""


def keyword_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts for the training narratives, filtered to stems that are a keyword of any product."""
    documents = read_table(spark, data_dir, "training_complaints")
    corpus = StemmedCorpus(
        documents, "narrative", load_default_stop_words(spark, data_dir), ["product"]
    )
    keywords = top_keywords(
        corpus.totals().filter(col("product").isNotNull()), ["product"]
    ).select("stem")
    return corpus.listed_term_counts("record_id", materialize(keywords))


KEYWORD_TERM_COUNTS_SQL = f"""WITH {sql.KEYWORDS_CTE}
    SELECT id AS record_id, stem, count(*) AS occurrences FROM stems SEMI JOIN keywords USING (stem)
    WHERE dataset = 'training' GROUP BY ALL"""


def tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the scoring narratives and remove tokens that appear in any stop word list."""
    documents = read_table(spark, data_dir, "scoring_complaints").select(
        "problem_id", "narrative"
    )
    return anti_join(
        tokenize(documents, "narrative"),
        read_table(spark, data_dir, "stop_words"),
        "word",
    )


TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
    SELECT * FROM (SELECT problem_id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
                   FROM (SELECT *, {sql.TOKENS_EXPR} AS words FROM scoring_complaints))
    ANTI JOIN stop_words USING (word)"""


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct companies across the training and scoring complaints."""
    training = read_table(spark, data_dir, "training_complaints").select("company")
    scoring = read_table(spark, data_dir, "scoring_complaints").select("company")
    return training.unionByName(scoring).distinct()


DISTINCT_COMPANIES_SQL = "SELECT company FROM training_complaints UNION SELECT company FROM scoring_complaints"

_CHANNEL_COUNT_EXPRS = ", ".join(
    [
        *(
            f"count(*) FILTER (submitted_via = '{channel}') AS {channel}"
            for channel in CHANNELS
        ),
        f"count(*) - {' - '.join(CHANNELS)} AS {OTHER_CHANNELS}",
    ]
)


def channels_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each company's complaint counts by channel, grouping unknown channels into the last column."""
    complaints = read_table(spark, data_dir, "complaints").withColumn(
        "complaints", lit(1)
    )
    return pivot_wide(
        complaints, ["company"], "submitted_via", "complaints", CHANNELS, OTHER_CHANNELS
    )


CHANNELS_BY_COMPANY_SQL = (
    f"SELECT company, {_CHANNEL_COUNT_EXPRS} FROM complaints GROUP BY company"
)


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot complaint counts by channel into a single report summary row, grouping unknown channels together."""
    counts = read_table(spark, data_dir, "complaints").groupBy("submitted_via").count()
    return pivot_wide(counts, [], "submitted_via", "count", CHANNELS, OTHER_CHANNELS)


CHANNEL_TOTALS_SQL = f"SELECT {_CHANNEL_COUNT_EXPRS} FROM complaints"


def states_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot with a count column per distinct state, and return each company's states and counts as arrays."""
    output_dir = new_scratch_path(spark, "state-pivot")
    pivoted = store_count_pivot(spark, table_path(data_dir, "complaints"), output_dir)
    states = [
        entry.value
        for entry in sorted(read_output(spark, output_dir, "legend").collect())
    ]
    counts = array(*pivoted.drop("company").columns).cast("array<bigint>")
    return pivoted.select(
        "company", array_literal(states).alias("states"), counts.alias("counts")
    )


STATES_BY_COMPANY_SQL = """
    SELECT c.company, list(s.state ORDER BY s.state NULLS LAST) AS states,
           list(coalesce(n, 0) ORDER BY s.state NULLS LAST) AS counts
    FROM (SELECT DISTINCT company FROM complaints) c CROSS JOIN (SELECT DISTINCT state FROM complaints) s
    LEFT JOIN (SELECT company, state, count(*) AS n FROM complaints GROUP BY ALL) cells
    ON c.company IS NOT DISTINCT FROM cells.company AND s.state IS NOT DISTINCT FROM cells.state
    GROUP BY c.company"""


def unpivoted_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each experiment's two observed and two theoretical moments to one row each, without rounding."""
    moments = compare_moments(
        sample_means(spark, data_dir), read_table(spark, data_dir, "experiments")
    )
    return moments.unpivot("experiment", list(MOMENT_COLUMNS), "stat", "stat_value")


UNPIVOTED_MOMENTS_SQL = f"""WITH {sql.MOMENTS_CTE}
    SELECT experiment, stat, stat_value
    FROM moments UNPIVOT INCLUDE NULLS (stat_value FOR stat IN (COLUMNS('mean|variance')))"""

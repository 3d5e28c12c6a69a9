"""Basic aggregations over the complaint, restaurant and sampling tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, var_samp

from tallygrove.functions.numbers import finite_or_null
from tallygrove.operators.columns import select_numeric
from tallygrove.operators.correlation import correlation_matrix
from tallygrove.operators.quantiles import box_statistics, medians
from tallygrove.operators.summaries import frequency_table, rank_levels, strict
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table


def feed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the complaint feed."""
    return read_table(spark, data_dir, "complaints").agg(count("*").alias("complaints"))


FEED_SIZE_SQL = "SELECT count(*) AS complaints FROM complaints"


def complaints_per_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by product and issue."""
    complaints = read_table(spark, data_dir, "complaints")
    return complaints.groupBy("product", "issue").agg(count("*").alias("complaints"))


COMPLAINTS_PER_ISSUE_SQL = (
    "SELECT product, issue, count(*) AS complaints FROM complaints GROUP BY ALL"
)


def menu_sugar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sugar per restaurant. ``known_sugar`` skips missing values; ``total_sugar`` is null if any are missing."""
    sugar = finite_or_null(col("sugar"))
    by_restaurant = read_table(spark, data_dir, "menu_items").groupBy("restaurant")
    return by_restaurant.agg(
        F.sum(sugar).alias("known_sugar"), strict(F.sum, sugar).alias("total_sugar")
    )


MENU_SUGAR_TOTALS_SQL = f"""
    SELECT restaurant, sum(x) AS known_sugar, if(count(x) = count(*), sum(x), NULL) AS total_sugar
    FROM (SELECT *, {sql.finite("sugar")} AS x FROM menu_items) GROUP BY restaurant"""


def _aggregate_by_experiment(
    spark: SparkSession, data_dir: str, **aggregates
) -> DataFrame:
    value = finite_or_null(col("draw_value"))
    by_experiment = read_table(spark, data_dir, "sample_draws").groupBy("experiment")
    return by_experiment.agg(
        *[agg_fn(value).alias(name) for name, agg_fn in aggregates.items()]
    )


_BY_EXPERIMENT_SQL = f"FROM (SELECT *, {sql.finite('draw_value')} AS x FROM sample_draws) GROUP BY experiment"


def draw_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each experiment's raw draws."""
    return _aggregate_by_experiment(spark, data_dir, mean=avg)


DRAW_MEANS_SQL = f"SELECT experiment, avg(x) AS mean {_BY_EXPERIMENT_SQL}"


def draw_dispersion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance and standard deviation of each experiment's raw draws."""
    return _aggregate_by_experiment(spark, data_dir, variance=var_samp, sd=stddev_samp)


DRAW_DISPERSION_STATS_SQL = f"SELECT experiment, var_samp(x) AS variance, stddev_samp(x) AS sd {_BY_EXPERIMENT_SQL}"


def draw_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each experiment's raw draws."""
    return _aggregate_by_experiment(spark, data_dir, smallest=F.min, largest=F.max)


DRAW_RANGES_SQL = (
    f"SELECT experiment, min(x) AS smallest, max(x) AS largest {_BY_EXPERIMENT_SQL}"
)


def draw_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each experiment's raw draws, regardless of group size."""
    return medians(
        read_table(spark, data_dir, "sample_draws"),
        col("draw_value"),
        "median",
        ["experiment"],
    )


DRAW_MEDIANS_SQL = (
    f"SELECT experiment, median(x) AS median {_BY_EXPERIMENT_SQL} HAVING count(x) > 0"
)


def draw_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for each experiment's raw draws."""
    return box_statistics(
        read_table(spark, data_dir, "sample_draws"), col("draw_value"), ["experiment"]
    )


DRAW_BOXPLOT_STATS_SQL = f"""WITH draws AS (SELECT experiment, {sql.finite("draw_value")} AS x FROM sample_draws),
    {sql.boxes("draws", "experiment")} SELECT * FROM boxes"""


def company_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by complaint count."""
    return frequency_table(read_table(spark, data_dir, "complaints"), "company")


COMPANY_FREQUENCIES_SQL = """
    SELECT company, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, company) AS rank
    FROM complaints WHERE company IS NOT NULL GROUP BY company"""


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between calories, sodium and sugar, using pairwise-complete observations."""
    nutrients = select_numeric(read_table(spark, data_dir, "menu_items"))
    return correlation_matrix(
        nutrients, {name: col(name) for name in nutrients.columns}
    )


NUTRIENT_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, {sql.finite(f"corr({x}, {y})")} AS r
        FROM menu_items WHERE isfinite({x}) AND isfinite({y})"""
    for x in ("calories", "sodium", "sugar")
    for y in ("calories", "sodium", "sugar")
)


def restaurants_by_sodium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by the mean sodium of their menu items, for ordering a chart axis."""
    return rank_levels(
        read_table(spark, data_dir, "menu_items"), "restaurant", "sodium"
    ).drop("total")


RESTAURANTS_BY_SODIUM_SQL = f"""
    SELECT restaurant, avg({sql.finite("sodium")}) AS mean,
           row_number() OVER (ORDER BY round(mean, 6) NULLS LAST, restaurant NULLS LAST) AS rank
    FROM menu_items GROUP BY restaurant"""

"""Datasets for the five charts in the restaurant study. Names are compared without normalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnull, lit, try_divide, when

from tallygrove.cluster import run_concurrently
from tallygrove.functions.numbers import (
    dollar_label,
    finite_or_null,
    is_finite,
    log10_positive,
    money_label,
)
from tallygrove.functions.text import contains_ignoring_case
from tallygrove.operators.joins import Lookup, attach, natural_join, salted_join
from tallygrove.operators.quantiles import box_statistics, medians
from tallygrove.operators.ranking import number_rows, ascending_order
from tallygrove.operators.summaries import rank_levels

DAILY_SODIUM_MG = 2300
SUGAR_CHART_EXCLUDED_RESTAURANT = "Taco Velorum"


def franchise_shares(sales: DataFrame) -> DataFrame:
    """Return log sales, log store count and the share of franchised stores for each sales row."""
    return sales.select(
        "restaurant",
        log10_positive(col("us_sales")).alias("log10_sales"),
        log10_positive(col("unit_count")).alias("log10_units"),
        try_divide("num_franchised_stores", "unit_count").alias("franchised_share"),
    )


def average_sales_bars(sales: DataFrame) -> DataFrame:
    """Return sales rows with currency labels. A restaurant's rows sum to one bar and share its rank."""
    amount = col("average_sales")
    valid_sales = sales.select("restaurant", amount).filter(is_finite(amount))
    totals_lookup = Lookup(
        rank_levels(valid_sales, "restaurant", "average_sales"), ["restaurant"]
    )
    return totals_lookup.attach(valid_sales).select(
        "restaurant",
        amount,
        money_label(amount).alias("label"),
        dollar_label(amount).alias("dollar_label"),
        col("total").alias("bar_height"),
        "rank",
    )


def sodium_points(menu: DataFrame, limit: float = DAILY_SODIUM_MG) -> DataFrame:
    """Return menu items with finite calories and sodium, labelled by name if sodium is strictly above ``limit``."""
    over_limit = col("sodium") > limit
    return menu.filter(is_finite(col("calories")) & is_finite(col("sodium"))).select(
        "restaurant",
        "item",
        "calories",
        "sodium",
        over_limit.alias("over_limit"),
        when(over_limit, col("item")).alias("label"),
    )


def calorie_boxes(menu: DataFrame) -> DataFrame:
    """Compute box plot statistics of log calories per restaurant, ranked by median raw calories.

    The log transform is applied first, as on a logarithmic axis, so outliers are also detected on the log scale.
    """
    calories = col("calories")
    box_stats, median_calories = run_concurrently(
        menu.sparkSession,
        lambda: box_statistics(
            menu, log10_positive(calories), ["restaurant"]
        ).withColumnRenamed("n", "dishes"),
        lambda: medians(menu, calories, "median_calories", ["restaurant"]),
    )
    return number_rows(
        natural_join(box_stats, median_calories),
        ascending_order("median_calories", "restaurant"),
    )


def build_salad_plot_data(menu: DataFrame) -> DataFrame:
    """Return each menu item with its log calories and a flag for whether its name contains "salad"."""
    is_salad = contains_ignoring_case(col("item"), "salad")
    return menu.select(
        "restaurant",
        "item",
        is_salad.alias("is_salad"),
        when(is_salad, "Salad").when(~is_salad, "Not a salad").alias("salad_label"),
        log10_positive(col("calories")).alias("log10_calories"),
    )


def sugar_by_sales(
    menu: DataFrame, sales: DataFrame, left_out: str = SUGAR_CHART_EXCLUDED_RESTAURANT
) -> DataFrame:
    """Return sales rows for restaurants that have a menu, with their median sugar and sales rank."""
    menu_items = menu.filter(col("restaurant") != left_out)
    # Aggregate sales to one row per restaurant before joining, so skewed keys add no join cost.
    mean_sales = sales.groupBy("restaurant").agg(
        avg(finite_or_null(col("us_sales"))).alias("us_sales")
    )
    matched_sales = mean_sales.join(
        menu_items.select("restaurant").distinct(), "restaurant", "semi"
    )
    ranks = rank_levels(matched_sales, "restaurant", "us_sales").select(
        "restaurant", "rank"
    )
    restaurant_stats = ranks.join(
        medians(menu_items, col("sugar"), "median_sugar", ["restaurant"]),
        "restaurant",
        "left",
    )
    return (
        attach(sales.select("restaurant", "us_sales"), restaurant_stats, ["restaurant"])
        .filter(col("rank").isNotNull())
        .select(
            "restaurant",
            "median_sugar",
            finite_or_null(col("us_sales")).alias("us_sales"),
            "rank",
        )
    )


def coverage(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each restaurant's row count per table and whether it appears in ``both`` tables or only one."""
    menu_counts = menu.groupBy("restaurant").agg(count("*").alias("menu_rows"))
    sales_counts = sales.groupBy("restaurant").agg(count("*").alias("sales_rows"))
    no_sales = col("sales_rows") == 0
    no_menu = col("menu_rows") == 0
    found_in = when(no_sales, "menu_only").when(no_menu, "sales_only").otherwise("both")
    return (
        natural_join(menu_counts, sales_counts, "full")
        .fillna(0)
        .withColumn("found_in", found_in)
    )


def join_menu_with_sales(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Full outer join menu items and sales rows on restaurant.

    ``found_in`` is ``both``, ``menu_only`` or ``sales_only``. The join is null-safe, so null keys match each other.
    """
    join_inputs = menu.withColumn("on_menu", lit(True)), sales.withColumn(
        "has_sales", lit(True)
    )
    found_in = (
        when(isnull("has_sales"), "menu_only")
        .when(isnull("on_menu"), "sales_only")
        .otherwise("both")
    )
    return (
        salted_join(*join_inputs, "full", ["restaurant"])
        .withColumn("found_in", found_in)
        .drop("on_menu", "has_sales")
    )

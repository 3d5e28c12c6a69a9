"""Job that builds the chart tables of the restaurant analysis from the sales and menu CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallygrove.analyses import restaurants as charts
from tallygrove.cluster import run_concurrently, materialize
from tallygrove.jobs.output import write_tables
from tallygrove.operators.columns import stack_tables
from tallygrove.sources.csv_files import read_csv
from tallygrove.sources.tables import SCHEMAS

# Maps each chart table to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "franchise_share_by_size": "franchised_share",
    "ranked_average_sales": "average_sales",
    "high_sodium_items": "sodium",
    "calorie_box_by_restaurant": "median_calories",
    "median_sugar_sales_ranking": "median_sugar",
}


def write_chart_tables(
    spark: SparkSession,
    sales_csv: str,
    menu_csv: str,
    output: str,
    multi_line: bool = True,
) -> DataFrame:
    """Write the five chart tables, and return the row count and control total per chart and restaurant."""
    # Materialize the inputs: each feeds several charts, and CSV parsing is the most expensive step.
    sales_df, menu_df = run_concurrently(
        spark,
        lambda: materialize(
            read_csv(spark, sales_csv, SCHEMAS["restaurant_sales"], multi_line)
        ),
        lambda: materialize(
            read_csv(spark, menu_csv, SCHEMAS["menu_items"], multi_line)
        ),
    )
    builders = {
        "franchise_share_by_size": partial(charts.franchise_shares, sales_df),
        "ranked_average_sales": partial(charts.average_sales_bars, sales_df),
        "high_sodium_items": partial(charts.sodium_points, menu_df),
        "calorie_box_by_restaurant": partial(charts.calorie_boxes, menu_df),
        "median_sugar_sales_ranking": partial(charts.sugar_by_sales, menu_df, sales_df),
    }
    written_tables = write_tables(
        output, **dict(zip(builders, run_concurrently(spark, *builders.values())))
    )
    control_dfs = {
        name: df.select("restaurant", col(CONTROL_COLUMNS[name]).alias("value"))
        for name, df in written_tables.items()
    }
    return (
        stack_tables(control_dfs, "chart")
        .groupBy("chart", "restaurant")
        .agg(count("*").alias("chart_rows"), F.sum("value").alias("total"))
    )

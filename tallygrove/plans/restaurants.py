"""Plans that build chart data for the restaurant analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.analyses import restaurants as charts
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurant_sales")


def _read_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_items")


def franchise_share_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log sales, log store count and the share of franchised stores for each restaurant."""
    return charts.franchise_shares(_read_sales(spark, data_dir))


FRANCHISE_SHARE_BY_SIZE_SQL = f"""
    SELECT restaurant, {sql.log10_positive("us_sales")} AS log10_sales,
           {sql.log10_positive("unit_count")} AS log10_units,
           num_franchised_stores / nullif(unit_count, 0) AS franchised_share
    FROM restaurant_sales"""


def ranked_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by average sales per store, with bar heights and currency labels."""
    return charts.average_sales_bars(_read_sales(spark, data_dir))


RANKED_AVERAGE_SALES_SQL = """
    SELECT restaurant, average_sales, '$ ' || whole AS label, format('${:,}', whole) AS dollar_label, bar_height,
           dense_rank() OVER (ORDER BY mean, restaurant NULLS LAST) AS rank
    FROM (SELECT *, round_even(average_sales, 0)::BIGINT AS whole, sum(average_sales) OVER bar AS bar_height,
                 round(avg(average_sales) OVER bar, 6) AS mean
          FROM restaurant_sales WHERE isfinite(average_sales) WINDOW bar AS (PARTITION BY restaurant))"""


def high_sodium_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calories and sodium per menu item, labelling items above the 2,300 mg daily sodium limit."""
    return charts.sodium_points(_read_menu_items(spark, data_dir))


HIGH_SODIUM_ITEMS_SQL = """
    SELECT restaurant, item, calories, sodium, sodium > 2300 AS over_limit, if(sodium > 2300, item, NULL) AS label
    FROM menu_items WHERE isfinite(calories) AND isfinite(sodium)"""


def calorie_box_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log calories per restaurant, ranked by ascending median calories."""
    return charts.calorie_boxes(_read_menu_items(spark, data_dir))


CALORIE_BOX_BY_RESTAURANT_SQL = f"""
    WITH logs AS (SELECT restaurant, {sql.log10_positive("calories")} AS x FROM menu_items),
    {sql.boxes("logs", "restaurant")},
    middles AS (SELECT restaurant AS name, median({sql.finite("calories")}) AS median_calories
                FROM menu_items GROUP BY 1)
    SELECT * EXCLUDE (name) RENAME (n AS dishes),
           row_number() OVER (ORDER BY median_calories, restaurant NULLS LAST) AS rank
    FROM boxes JOIN middles ON restaurant IS NOT DISTINCT FROM name"""


def salad_item_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's log calories and salad flag, to overlay on the calorie box plots."""
    return charts.build_salad_plot_data(_read_menu_items(spark, data_dir))


SALAD_ITEM_FLAGS_SQL = f"""
    SELECT restaurant, item, contains(lower(item), 'salad') AS is_salad,
           CASE is_salad WHEN true THEN 'Salad' WHEN false THEN 'Not a salad' END AS salad_label,
           {sql.log10_positive("calories")} AS log10_calories
    FROM menu_items"""


def median_sugar_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by sales, with the median sugar of their menu items. One chain is excluded."""
    return charts.sugar_by_sales(
        _read_menu_items(spark, data_dir), _read_sales(spark, data_dir)
    )


MEDIAN_SUGAR_SALES_RANKING_SQL = f"""
    WITH sugars AS (SELECT restaurant, median({sql.finite("sugar")}) AS median_sugar FROM menu_items
                    WHERE restaurant <> 'Taco Velorum' GROUP BY 1),
    joined AS (SELECT restaurant, median_sugar, {sql.finite("us_sales")} AS us_sales
               FROM restaurant_sales JOIN sugars USING (restaurant))
    SELECT * EXCLUDE (mean), dense_rank() OVER (ORDER BY mean NULLS LAST, restaurant) AS rank
    FROM (SELECT *, round(avg(us_sales) OVER (PARTITION BY restaurant), 6) AS mean FROM joined)"""


def menu_sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each restaurant has menu data, sales data or both, to identify gaps in the sugar chart."""
    return charts.coverage(
        _read_menu_items(spark, data_dir), _read_sales(spark, data_dir)
    )


MENU_SALES_COVERAGE_SQL = """
    SELECT restaurant, count(*) FILTER (is_dish) AS menu_rows, count(*) FILTER (NOT is_dish) AS sales_rows,
           CASE WHEN sales_rows = 0 THEN 'menu_only' WHEN menu_rows = 0 THEN 'sales_only' ELSE 'both' END AS found_in
    FROM (SELECT restaurant, true AS is_dish FROM menu_items UNION ALL SELECT restaurant, false FROM restaurant_sales)
    GROUP BY restaurant"""


def menu_sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join menu items and sales on restaurant, allowing many-to-many matches on duplicate keys."""
    return charts.join_menu_with_sales(
        _read_menu_items(spark, data_dir), _read_sales(spark, data_dir)
    )


MENU_SALES_JOIN_SQL = """
    SELECT coalesce(m.restaurant, s.restaurant) AS restaurant, m.* EXCLUDE (restaurant, found),
           s.* EXCLUDE (restaurant, found), if(m.found <> s.found, 'both', coalesce(m.found, s.found)) AS found_in
    FROM (SELECT *, 'menu_only' AS found FROM menu_items) m
    FULL JOIN (SELECT *, 'sales_only' AS found FROM restaurant_sales) s
        ON m.restaurant IS NOT DISTINCT FROM s.restaurant"""

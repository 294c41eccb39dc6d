"""Sales dashboard metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from ordertide.functions.numbers import (
    mean_order_value,
    order_count,
    sum_measures,
    total_sales,
)
from ordertide.functions.times import format_utc
from ordertide.operators.silver import all_not_null, filter_timestamped_orders
from ordertide.operators.totals import grand_totals, global_aggregate
from ordertide.schemas import LOCATION_COLUMNS, PROVINCE_COLUMNS

# Each province's peak minute by items sold. Requires the `bronze`, `silver` and `gold` Spark SQL views.
BUSIEST_MINUTES_SQL = """
    WITH peaks AS (
        SELECT region, city_province, count(*) AS gold_rows,
               min_by(struct(window_start, total_items, total_sales), struct(-total_items, window_start)) AS peak
        FROM gold GROUP BY region, city_province
    ),
    silver_sizes AS (SELECT region, city_province, count(*) AS silver_rows FROM silver GROUP BY ALL),
    bronze_sizes AS (SELECT region, city_province, count(*) AS bronze_rows FROM bronze GROUP BY ALL)
    SELECT region, city_province,
           peak.window_start AS peak_minute, peak.total_items AS peak_items, peak.total_sales AS peak_sales,
           gold_rows, coalesce(silver_rows, 0) AS silver_rows, coalesce(bronze_rows, 0) AS bronze_rows
    FROM peaks
    LEFT JOIN silver_sizes USING (region, city_province)
    LEFT JOIN bronze_sizes USING (region, city_province)
"""


def kpis(gold: DataFrame) -> DataFrame:
    """Return a single row with total sales, total items and the number of provinces with orders."""
    return gold.agg(
        zeroifnull(F.sum("total_sales")).alias("total_sales"),
        zeroifnull(F.sum("total_items")).alias("total_items"),
        count_distinct("city_province").alias("active_provinces"),
    )


def average_order_value(silver: DataFrame) -> DataFrame:
    """Return the average value of timestamped orders as a single row. Uses silver because gold has no order counts."""
    totals = filter_timestamped_orders(silver).agg(
        order_count(), zeroifnull(F.sum("total_amount")).alias("total_sales")
    )
    return totals.select("*", mean_order_value())


def province_revenue(silver: DataFrame) -> DataFrame:
    """Return each province's revenue, with its minimum non-null (latitude, longitude) pair as the map point."""
    # Pre-aggregate by location so the slower struct comparison runs on only a few rows.
    location_sales = (
        filter_timestamped_orders(silver).groupBy(*LOCATION_COLUMNS).agg(total_sales())
    )
    point = when(
        all_not_null(["latitude", "longitude"]), struct("latitude", "longitude")
    )
    provinces = location_sales.groupBy(*PROVINCE_COLUMNS).agg(
        F.min(point).alias("point"), *sum_measures("total_sales")
    )
    return provinces.select(*PROVINCE_COLUMNS, "point.*", "total_sales")


def sales_trend(gold: DataFrame) -> DataFrame:
    """Return total sales per window across all provinces."""
    return gold.groupBy("window_start", "window_end").agg(*sum_measures("total_sales"))


def region_share(gold: DataFrame) -> DataFrame:
    """Return each region's sales, items and share of each grand total. A share is null if its total is 0."""
    regions = gold.groupBy("region").agg(*sum_measures("total_sales", "total_items"))
    totals = grand_totals(regions, "total_sales", "total_items")
    return regions.select(
        "*",
        try_divide("total_sales", totals["total_sales"]).alias("sales_share"),
        try_divide("total_items", totals["total_items"]).alias("items_share"),
    )


def build_dashboard_metrics(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Return all dashboard metrics as (`metric`, `label`, `value`) rows, covering the windows in gold."""
    closed_orders = silver.filter(
        col("timestamp") < global_aggregate(gold, F.max("window_end"))
    )
    province_sales = gold.groupBy("city_province").agg(*sum_measures("total_sales"))
    all_label = lit("all")
    minute_label = substring_index(format_utc("window_start"), ":", 2)
    kpi_columns = {
        name: name for name in ("total_sales", "total_items", "active_provinces")
    }
    share_columns = {f"region_{name}": name for name in ("sales_share", "items_share")}
    metric_dfs = [
        _unpivot_metrics(kpis(gold), all_label, **kpi_columns),
        _unpivot_metrics(
            average_order_value(closed_orders),
            all_label,
            average_order_value="average_order_value",
        ),
        _unpivot_metrics(
            province_sales, col("city_province"), province_sales="total_sales"
        ),
        _unpivot_metrics(sales_trend(gold), minute_label, minute_sales="total_sales"),
        _unpivot_metrics(region_share(gold), col("region"), **share_columns),
    ]
    return reduce(lambda acc, df: acc.unionByName(df), metric_dfs)


def _unpivot_metrics(df: DataFrame, label: Column, **metrics: str) -> DataFrame:
    entries = (
        struct(
            lit(metric).alias("metric"),
            label.alias("label"),
            col(column).cast("double").alias("value"),
        )
        for metric, column in metrics.items()
    )
    return df.select(inline(array(*entries)))

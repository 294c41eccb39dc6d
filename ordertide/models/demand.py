"""Forecast next week's demand per product using exponential smoothing with a level and a trend (Holt, 1957)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from ordertide.functions.times import utc_date
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.operators.totals import global_aggregate

FORECAST_HORIZON_DAYS = 7


def forecast_demand(
    silver: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Return each product's smoothed `level` and `trend` of daily quantity, and its `next_week_items` forecast.

    A product's series runs from its first order to the latest order of any product. Missing days are zero-filled.
    """
    orders = filter_timestamped_orders(silver, "product_id").withColumn(
        "day", unix_date(utc_date("timestamp"))
    )
    daily = orders.groupBy("product_id", "day").agg(
        F.sum("quantity").cast("double").alias("items")
    )
    # The collected list is bounded to one entry per calendar day, regardless of a product's order count.
    products = daily.groupBy("product_id").agg(
        sort_array(collect_list(struct("day", "items"))).alias("sold")
    )
    products = products.withColumn("end", global_aggregate(orders, F.max("day") + 1))

    def zero_fill_gap(sale: Column, index: Column) -> Column:
        next_sale_day = coalesce(get("sold", index + 1)["day"], "end")
        return concat(
            array(sale["items"]),
            array_repeat(lit(0.0), next_sale_day - sale["day"] - 1),
        )

    def smooth(state: Column, quantity: Column) -> Column:
        level = level_weight * quantity + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return struct(level.alias("level"), trend.alias("trend"))

    series = products.select(
        "product_id", flatten(transform("sold", zero_fill_gap)).alias("series")
    )
    initial_state = struct(col("series")[0].alias("level"), lit(0.0).alias("trend"))
    final_state = aggregate(F.slice("series", 2, size("series")), initial_state, smooth)
    smoothed = series.select(
        "product_id", size("series").alias("day_count"), inline(array(final_state))
    )
    forecast = FORECAST_HORIZON_DAYS * col("level") + sum(
        range(1, FORECAST_HORIZON_DAYS + 1)
    ) * col("trend")
    return smoothed.withColumn("next_week_items", greatest(forecast, lit(0.0)))

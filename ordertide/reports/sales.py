"""Sales reports by time period and segment, built from the silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    grouping_id,
    lit,
    median,
    percentile_approx,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ordertide.functions.numbers import (
    mean_order_value,
    order_count,
    sum_measures,
    total_items,
    total_sales,
)
from ordertide.functions.text import matches_any_label
from ordertide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    period_of_day,
    utc_date,
    utc_midnight,
)
from ordertide.operators.joins import salted_join
from ordertide.operators.silver import filter_timestamped_orders, with_order_date
from ordertide.operators.status import get_latest_statuses
from ordertide.operators.totals import grand_totals, global_aggregate
from ordertide.schemas import ENGLISH_STATUSES, PROVINCE_COLUMNS, StatusLabels
from ordertide.sources.scratch import materialize


def aggregate_daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate `total_sales` by UTC `order_date` and province for orders with a finite amount."""
    return (
        with_order_date(filter_timestamped_orders(silver, finite=True))
        .groupBy("order_date", *PROVINCE_COLUMNS)
        .agg(total_sales())
    )


def rollup(silver: DataFrame) -> DataFrame:
    """Aggregate sales and exact customer counts by day and province, with region, day and grand totals."""
    group_cols = ["order_date", *PROVINCE_COLUMNS]
    level = _grouping_level(
        {0b000: "province", 0b001: "region", 0b011: "day", 0b111: "all"}
    )
    grouped = with_order_date(filter_timestamped_orders(silver)).rollup(*group_cols)
    totals_df = grouped.agg(
        level,
        order_count(),
        total_sales(),
        total_items(),
        count_distinct("customer_id").alias("customer_count"),
    )
    return totals_df.select(
        "level",
        *group_cols,
        "order_count",
        "total_sales",
        "total_items",
        mean_order_value(),
        "customer_count"
    )


def category_payment_mix(silver: DataFrame) -> DataFrame:
    """Compute sales and revenue share by category and payment method, with subtotals and a grand total."""
    group_cols = ["category", "payment_method"]
    measures = ["order_count", "total_items", "total_sales"]
    sales_df = (
        filter_timestamped_orders(silver)
        .groupBy(*group_cols)
        .agg(order_count(), total_items(), total_sales())
    )
    level = _grouping_level(
        {0b00: "both", 0b01: "category", 0b10: "payment", 0b11: "all"}
    )
    cube_df = sales_df.cube(*group_cols).agg(level, *sum_measures(*measures))
    sales_share = try_divide(
        "total_sales", grand_totals(sales_df, *measures)["total_sales"]
    )
    return cube_df.select(
        "level", *group_cols, *measures, sales_share.alias("sales_share")
    )


def gapless_trend(silver: DataFrame, smoothing_minutes: int = 15) -> DataFrame:
    """Return zero-filled per-minute sales for each date with orders, with a moving average and daily running total."""
    by_minute = filter_timestamped_orders(silver, finite=True).groupBy(
        floor_time("timestamp", MINUTE).alias("window_start")
    )
    sales_df = materialize(by_minute.agg(total_sales()))
    # Pad each date with the previous day's last minutes so the window can be partitioned by date.
    minute_offsets = explode(
        sequence(lit(1 - smoothing_minutes), lit(DAY // MINUTE - 1))
    )
    time_spine_df = (
        sales_df.select(utc_date("window_start").alias("date"))
        .distinct()
        .withColumn("minute", minute_offsets)
        .withColumn(
            "window_start", add_seconds(utc_midnight("date"), col("minute") * MINUTE)
        )
    )
    filled_df = time_spine_df.join(sales_df, "window_start", "left").withColumn(
        "total_sales", zeroifnull("total_sales")
    )

    day_window = Window.partitionBy("date").orderBy("minute")
    is_same_day = col("minute") >= 0
    rolling_sum = F.sum("total_sales").over(
        day_window.rowsBetween(1 - smoothing_minutes, 0)
    )
    running_total = F.sum(when(is_same_day, col("total_sales"))).over(
        day_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    trend_df = filled_df.withColumns(
        {
            "moving_average": rolling_sum / smoothing_minutes,
            "day_to_date": running_total,
        }
    )
    return trend_df.filter(is_same_day).select(
        "window_start", "total_sales", "moving_average", "day_to_date"
    )


def daily_growth(silver: DataFrame) -> DataFrame:
    """Compare each province's daily sales with its sales exactly one and seven days earlier."""
    province_window = Window.partitionBy(*PROVINCE_COLUMNS).orderBy(
        unix_date("order_date")
    )

    def lag_sales(days: int) -> Column:
        return zeroifnull(
            F.sum("total_sales").over(province_window.rangeBetween(-days, -days))
        )

    lagged_df = aggregate_daily_sales(silver).withColumns(
        {"previous_day_sales": lag_sales(1), "previous_week_sales": lag_sales(7)}
    )
    return lagged_df.select(
        "*",
        try_divide("total_sales", "previous_day_sales").alias("day_ratio"),
        try_divide("total_sales", "previous_week_sales").alias("week_ratio"),
    )


def net_revenue(
    silver: DataFrame, bronze: DataFrame, statuses: StatusLabels = ENGLISH_STATUSES
) -> DataFrame:
    """Compute daily gross, cancelled, returned and net sales per region using each order's latest status."""
    orders_df = filter_timestamped_orders(silver, finite=True).select(
        "order_id",
        utc_date("timestamp").alias("order_date"),
        "region",
        "total_amount",
        "delivery_status",
    )
    latest_status_df = get_latest_statuses(bronze).withColumnRenamed(
        "delivery_status", "latest_status"
    )
    status = coalesce("latest_status", "delivery_status", lit(""))

    def sum_sales_where(condition: Column) -> Column:
        return F.sum(when(condition, col("total_amount")).otherwise(0.0))

    return (
        salted_join(orders_df, latest_status_df, ["order_id"])
        .groupBy("order_date", "region")
        .agg(
            F.sum("total_amount").alias("gross_sales"),
            sum_sales_where(matches_any_label(status, statuses.cancelled)).alias(
                "cancelled_sales"
            ),
            sum_sales_where(matches_any_label(status, statuses.returned)).alias(
                "returned_sales"
            ),
            sum_sales_where(~matches_any_label(status, statuses.failed)).alias(
                "net_sales"
            ),
        )
    )


def anomalies(silver: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find hours in which a region's order count is an outlier for that hour of the day.

    `score` is the deviation from the median across all dates, divided by the median absolute deviation
    (floored at one order). Hours without orders count as 0, so both outages and spikes are detected.
    """
    hour = period_of_day("timestamp", HOUR).alias("hour")
    counts_df = materialize(
        filter_timestamped_orders(silver)
        .groupBy("region", utc_date("timestamp").alias("date"), hour)
        .agg(order_count())
    )
    # This set and the window partitions below are bounded by the number of dates, not by order volume.
    dates = global_aggregate(counts_df, collect_set("date"))
    time_spine_df = (
        counts_df.select("region")
        .distinct()
        .withColumn("dates", dates)
        .select("region", explode("dates").alias("date"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
    region_hour_window = Window.partitionBy("region", "hour")
    deviation = col("order_count") - col("typical")
    scored_df = (
        time_spine_df.join(counts_df, ["region", "date", "hour"], "left")
        .withColumn("order_count", zeroifnull("order_count"))
        .withColumn("typical", median("order_count").over(region_hour_window))
        .withColumn("spread", median(F.abs(deviation)).over(region_hour_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
    )
    hour_start = add_seconds(utc_midnight("date"), col("hour") * HOUR).alias(
        "hour_start"
    )
    outliers_df = scored_df.filter(F.abs("score") > threshold)
    return outliers_df.select(
        "region", hour_start, "order_count", "typical", "spread", "score"
    )


def order_value_quantiles(silver: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 order values per region and category, with relative rank error 1/`accuracy`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "total_amount", list(quantiles.values()), accuracy
    ).alias("estimates")
    quantiles_df = (
        filter_timestamped_orders(silver, finite=True)
        .groupBy("region", "category")
        .agg(order_count(), estimates)
    )
    return quantiles_df.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(quantiles)}
    ).drop("estimates")


def _grouping_level(level_names: dict[int, str]) -> Column:
    """Build an aggregate expression that maps the `grouping_id` bitmask to a level name."""
    return coalesce(
        *(when(grouping_id() == mask, name) for mask, name in level_names.items())
    ).alias("level")

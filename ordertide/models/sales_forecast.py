"""One-week hourly sales forecast per province, and naive baselines to compare it against.

    sales(province, day, hour) = trend(day) * weekday factor(day) * hour profile(province, hour)

Trend and weekday factors are shared across provinces, since overall daily sales are far less noisy
than one province's. Each component is a median, which is robust to spikes and outages and keeps the
absolute error low. The forecast is therefore a typical hour, and sums below the mean where orders are sparse.
"""

import math
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from ordertide.functions.numbers import total_sales
from ordertide.functions.times import DAY, HOUR, add_seconds, floor_time
from ordertide.models.holdout import (
    HOLDOUT_DAYS,
    HoldoutSplit,
    hold_out_last_week,
    get_latest_epoch_day,
)
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.operators.totals import global_aggregate
from ordertide.reports.sales import aggregate_daily_sales
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Table

DAYS_PER_WEEK = 7
# Clamp the trend exponent so that an order dated centuries away cannot cause an overflow.
_MAX_TREND_EXPONENT = 100
FORECAST_HORIZON_HOURS = HOLDOUT_DAYS * 24

# Each baseline predicts the mean of the sales at these lags, in days.
BASELINE_LAGS = {
    "previous_day": [1],
    "previous_week": [7],
    "four_week_mean": [7, 14, 21, 28],
}


@dataclass(frozen=True)
class DayFactors:
    """Multiplicative trend and weekday seasonality. Day 0 is the first forecast day."""

    weekday: list[float]
    daily_growth: float

    @classmethod
    def fit(cls, sales_by_day: dict[int, float]) -> "DayFactors":
        """Fit the factors to overall daily sales, using only days with positive sales."""
        sales = {day: amount for day, amount in sales_by_day.items() if amount > 0}
        # Estimate growth at a lag of half the history, in whole weeks to cancel the weekday effect.
        lag = DAYS_PER_WEEK * (len(sales) // (2 * DAYS_PER_WEEK))
        ratios = [
            sales[day] / sales[day - lag] for day in sales if lag and day - lag in sales
        ]
        growth = median(ratios) ** (1 / lag) if ratios else 1.0
        levels = {
            day: amount / _trend_factor(growth, day) for day, amount in sales.items()
        }
        median_level = median(levels.values()) if levels else 1.0
        by_weekday = (
            [level for day, level in levels.items() if day % DAYS_PER_WEEK == i]
            for i in range(DAYS_PER_WEEK)
        )
        return cls(
            [
                median(weekday_levels or [median_level]) / median_level
                for weekday_levels in by_weekday
            ],
            growth,
        )

    def of(self, day: Column) -> Column:
        """Return the combined trend and weekday factor for a day."""
        limit = lit(_MAX_TREND_EXPONENT)
        exponent = greatest(least(day * math.log(self.daily_growth), limit), -limit)
        return lit(self.weekday)[pmod(day, DAYS_PER_WEEK).cast("int")] * exp(exponent)


def forecast_next_week(silver: DataFrame) -> DataFrame:
    """Forecast seven days starting on the latest order date, which is incomplete and so excluded from training."""
    hourly = _aggregate_hourly_sales(silver)
    return forecast_week(hourly, get_latest_epoch_day(hourly, "hour_start"))


def backtest_sales_forecast(silver: DataFrame, forecasts: Table, scores: Table) -> None:
    """Forecast the latest week from earlier weeks, then write the forecast and the model and baseline errors."""
    split = hold_out_last_week(_aggregate_hourly_sales(silver), "hour_start")
    join_keys = [*PROVINCE_COLUMNS, "hour_start"]
    joined = forecast_week(split.training, split.first_day).join(
        split.held_out, join_keys, "left"
    )
    forecasts.replace(
        joined.select(
            *join_keys,
            zeroifnull("total_sales").alias("actual_sales"),
            "forecast_sales",
        )
    )
    scores.replace(_sum_absolute_errors(forecasts.read(), split))


def forecast_week(hourly: DataFrame, first_day: int) -> DataFrame:
    """Return `forecast_sales` per province for the 168 hours from `first_day`, based on earlier hourly `total_sales`."""
    offset = floor((unix_seconds("hour_start") - first_day * DAY) / HOUR).alias(
        "offset"
    )
    day = floor(col("offset") / 24)
    hour = pmod("offset", 24)
    history = hourly.select(*PROVINCE_COLUMNS, offset, "total_sales").filter(day < 0)
    # Safe to collect: only one row per date with sales.
    sales_by_day = dict(history.groupBy(day).agg(F.sum("total_sales")).collect())
    factors = DayFactors.fit(sales_by_day)

    trading_days = lit(sorted(sales_by_day) or [-1])
    hour_spine = (
        hourly.select(*PROVINCE_COLUMNS)
        .distinct()
        .withColumn("day", explode(trading_days))
        .select(
            *PROVINCE_COLUMNS,
            explode(sequence(col("day") * 24, col("day") * 24 + 23)).alias("offset"),
        )
    )
    profiles = (
        hour_spine.join(history, [*PROVINCE_COLUMNS, "offset"], "left")
        .groupBy(*PROVINCE_COLUMNS, hour.alias("hour"))
        .agg(F.median(zeroifnull("total_sales") / factors.of(day)).alias("profile"))
    )
    horizon = profiles.withColumn(
        "offset", explode(sequence("hour", lit(FORECAST_HORIZON_HOURS - 1), lit(24)))
    )
    return horizon.select(
        *PROVINCE_COLUMNS,
        timestamp_seconds(col("offset").cast("long") * HOUR + first_day * DAY).alias(
            "hour_start"
        ),
        greatest(col("profile") * factors.of(day), lit(0.0)).alias("forecast_sales"),
    )


def backtest_baselines(silver: DataFrame, test_days: int = 14) -> DataFrame:
    """Return daily sales MAE, RMSE and WAPE over the last `test_days`, per province and method in `BASELINE_LAGS`."""
    daily = materialize(aggregate_daily_sales(silver))
    with_age = daily.withColumn(
        "age", datediff(global_aggregate(daily, F.max("order_date")), "order_date")
    )
    # Limit each province's map to the test period plus the longest lag.
    in_lookback = col("age") < test_days + max(map(max, BASELINE_LAGS.values()))
    sales_by_age = map_from_entries(
        collect_list(when(in_lookback, struct("age", "total_sales")))
    )
    provinces = with_age.groupBy(*PROVINCE_COLUMNS).agg(sales_by_age.alias("by_age"))
    test_df = provinces.withColumn("age", explode(sequence(lit(0), lit(test_days - 1))))

    def get_sales(lag_days: int) -> Column:
        return zeroifnull(col("by_age")[col("age") + lag_days])

    errors = (
        struct(
            lit(method).alias("method"),
            (sum(map(get_sales, lags)) / len(lags) - get_sales(0)).alias("error"),
        )
        for method, lags in BASELINE_LAGS.items()
    )
    return (
        test_df.select(
            *PROVINCE_COLUMNS, get_sales(0).alias("actual"), inline(array(*errors))
        )
        .groupBy(*PROVINCE_COLUMNS, "method")
        .agg(
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(col("error") * col("error"))).alias("rmse"),
            try_divide(F.sum(F.abs("error")), F.sum(F.abs("actual"))).alias("wape"),
        )
    )


def _trend_factor(daily_growth: float, day: int) -> float:
    return math.exp(
        max(
            min(day * math.log(daily_growth), _MAX_TREND_EXPONENT), -_MAX_TREND_EXPONENT
        )
    )


def _aggregate_hourly_sales(silver: DataFrame) -> DataFrame:
    by_hour = filter_timestamped_orders(silver, finite=True).groupBy(
        *PROVINCE_COLUMNS, floor_time("timestamp", HOUR).alias("hour_start")
    )
    return materialize(by_hour.agg(total_sales()))


def _sum_absolute_errors(forecasts: DataFrame, split: HoldoutSplit) -> DataFrame:
    """Return one row of total absolute errors for the model, the previous week's same hour, and its hourly mean."""
    shifted = split.training.withColumn(
        "hour_start", add_seconds("hour_start", DAYS_PER_WEEK * DAY)
    )
    last_week = shifted.filter(col("hour_start") >= split.start)
    means = last_week.groupBy(*PROVINCE_COLUMNS).agg(
        (F.sum("total_sales") / FORECAST_HORIZON_HOURS).alias("mean_sales")
    )
    joined = forecasts.join(last_week, [*PROVINCE_COLUMNS, "hour_start"], "left").join(
        means, list(PROVINCE_COLUMNS), "left"
    )
    predictions = {
        "model": "forecast_sales",
        "same_hour": "total_sales",
        "mean_hour": "mean_sales",
    }
    return joined.agg(
        *(
            F.sum(F.abs(zeroifnull(column) - col("actual_sales"))).alias(
                f"{name}_error"
            )
            for name, column in predictions.items()
        )
    )

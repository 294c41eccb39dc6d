"""Forecast per-minute sales for each province from the gold table.

    sales(province, minute) = province's share * baseline sales at that time of day * run-rate factor

Shares and baselines decay exponentially, so recent days weigh more. The run-rate factor compares recent hours with the
same hours on prior days, and is shrunk halfway towards 1 because a few large orders can dominate an hour's sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from ordertide.functions.numbers import is_finite
from ordertide.functions.times import DAY, MINUTE, add_seconds
from ordertide.operators.totals import grand_totals, global_aggregate
from ordertide.schemas import GOLD_KEY, PROVINCE_COLUMNS, make_schema

FORECAST_SCHEMA = make_schema(
    issued_at=TimestampType(),
    region=StringType(),
    city_province=StringType(),
    window_start=TimestampType(),
    forecast_sales=DoubleType(),
    last_hour_sales=DoubleType(),
)

DAILY_DECAY = 0.95
RUN_RATE_WINDOW_MINUTES = 180
# Baseline sales use a centered moving average with this many minutes on either side.
SMOOTHING_MINUTES = 3
_MINUTES_PER_DAY = DAY // MINUTE


def update_minute_profile(
    gold: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Merge gold windows into a profile that holds all forecast state, with one row per province and minute of day.

    Each row stores its `oldest` and `newest` epoch minute, the latest minute's `sales`, and prior sales decayed to that
    date (`before`). Windows at or before the high-water mark of `profile` are skipped, so updates are idempotent.
    """
    minute = floor(unix_seconds("window_start") / MINUTE)
    initial_state = {
        "oldest": minute,
        "newest": minute,
        "sales": col("total_sales"),
        "before": lit(0.0),
    }
    df = (
        gold.filter(is_finite("total_sales"))
        .withColumns(initial_state)
        .select(*PROVINCE_COLUMNS, *initial_state)
    )
    if profile is not None:
        is_new = coalesce(
            col("newest") > global_aggregate(profile, F.max("newest")), lit(True)
        )
        df = df.filter(is_new).unionByName(profile)
    group_keys = [*PROVINCE_COLUMNS, pmod("newest", _MINUTES_PER_DAY)]
    with_age = df.withColumn(
        "days",
        (F.max("newest").over(Window.partitionBy(group_keys)) - col("newest"))
        / _MINUTES_PER_DAY,
    )
    updated_profile = with_age.groupBy(group_keys).agg(
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
        max_by("sales", "newest").alias("sales"),
        _sum_decayed_prior_sales(col("days")).alias("before"),
    )
    return updated_profile.select(df.columns)


def forecast_minutes(profile: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Forecast `horizon` minutes from `origin` (epoch seconds) for each province in a profile of earlier windows."""
    issued_at = timestamp_seconds(lit(origin))
    origin_minute = origin // MINUTE
    history = profile.withColumns(
        {"age": origin_minute - col("newest"), "oldest": origin_minute - col("oldest")}
    )
    weight = greatest(col("sales") + col("before"), lit(0.0)) * _decay_weight(
        col("age") / _MINUTES_PER_DAY
    )
    provinces = history.groupBy(*PROVINCE_COLUMNS).agg(
        F.sum(weight).alias("weight"),
        _sum_sales_where(col("age") <= 60).alias("last_hour_sales"),
    )
    share = zeroifnull(
        try_divide(
            "weight", grand_totals(provinces, "weight", "last_hour_sales")["weight"]
        )
    )
    per_minute = provinces.select(
        "*",
        posexplode(lit(_forecast_total_sales(history, horizon))).alias(
            "minute", "shop"
        ),
    )
    return per_minute.select(
        issued_at.alias("issued_at"),
        *PROVINCE_COLUMNS,
        add_seconds(issued_at, col("minute") * MINUTE).alias("window_start"),
        (share * col("shop")).alias("forecast_sales"),
        "last_hour_sales",
    )


def with_actual_sales(forecasts: DataFrame, gold: DataFrame) -> DataFrame:
    """Left-join forecasts to actual sales from gold. `actual_sales` is null until the minute's window has closed."""
    is_closed = col("window_start") < global_aggregate(gold, F.max("window_end"))
    joined = forecasts.join(
        gold.select(*GOLD_KEY, "total_sales"), list(GOLD_KEY), "left"
    )
    return joined.select(
        *FORECAST_SCHEMA.names,
        when(is_closed, zeroifnull("total_sales")).alias("actual_sales"),
    )


def forecast_errors(with_actuals: DataFrame) -> DataFrame:
    """Sum the absolute errors of the model and of a last-hour-mean baseline over the output of `with_actual_sales`."""
    predictions = {
        "model_error": col("forecast_sales"),
        "last_hour_error": col("last_hour_sales") / 60,
    }
    errors = (
        F.sum(F.abs(predicted - col("actual_sales"))).alias(name)
        for name, predicted in predictions.items()
    )
    return with_actuals.filter(is_finite("actual_sales")).agg(
        count("*").alias("closed_forecasts"), *errors
    )


def _forecast_total_sales(history: DataFrame, horizon: int) -> list[float]:
    """Forecast total sales across all provinces for each of the next `horizon` minutes."""
    minute_totals = _aggregate_by_minute_of_day(history).collect()
    history_minutes = max((row.oldest for row in minute_totals), default=1)
    recent_sales = max(
        sum(
            row.today for row in minute_totals if row.offset >= -RUN_RATE_WINDOW_MINUTES
        ),
        0.0,
    )

    def compute_baseline(first_offset: int, last_offset: int) -> float:
        """Return the decay-weighted average of prior days' sales over an inclusive range of minute offsets."""
        history_days = (
            history_minutes + min((first_offset + last_offset) // 2, 0)
        ) // _MINUTES_PER_DAY
        total_weight = sum(DAILY_DECAY**day for day in range(1, history_days + 1))
        weighted_sales = sum(
            row.earlier
            for row in minute_totals
            if first_offset <= row.offset <= last_offset
        )
        return max(weighted_sales, 0.0) / total_weight if total_weight else 0.0

    if history_minutes < _MINUTES_PER_DAY:
        return [recent_sales / min(history_minutes, RUN_RATE_WINDOW_MINUTES)] * horizon
    baseline_sales = compute_baseline(-RUN_RATE_WINDOW_MINUTES, -1)
    run_rate_factor = (1 + recent_sales / baseline_sales) / 2 if baseline_sales else 1.0
    width = 2 * SMOOTHING_MINUTES + 1
    return [
        run_rate_factor
        * compute_baseline(i - SMOOTHING_MINUTES, i + SMOOTHING_MINUTES)
        / width
        for i in range(horizon)
    ]


def _aggregate_by_minute_of_day(history: DataFrame) -> DataFrame:
    """Sum sales `today` and decayed `earlier` sales by `offset` from the origin's time of day (at most 1,440 rows)."""
    days_back = floor((col("age") + _MINUTES_PER_DAY // 2) / _MINUTES_PER_DAY)
    return history.groupBy(
        (days_back * _MINUTES_PER_DAY - col("age")).alias("offset")
    ).agg(
        _sum_sales_where(days_back == 0).alias("today"),
        _sum_decayed_prior_sales(days_back).alias("earlier"),
        F.max("oldest").alias("oldest"),
    )


def _sum_decayed_prior_sales(days_back: Column) -> Column:
    """Return an aggregate expression that sums decayed sales, excluding the current day (`days_back` of 0)."""
    return F.sum(
        (col("before") + when(days_back > 0, col("sales")).otherwise(0))
        * _decay_weight(days_back)
    )


def _sum_sales_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("sales"))))


def _decay_weight(days: Column) -> Column:
    return F.pow(lit(DAILY_DECAY), days)

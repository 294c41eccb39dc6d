"""Gold retention: limits table size by rolling up older minute rows to hourly and daily grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, unix_seconds, when

from ordertide.functions.numbers import sum_measures
from ordertide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    utc_date,
)
from ordertide.jobs.rebuild import check_gold_totals
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.tables import Table

MINUTE_DAYS, HOUR_DAYS = 7, 28


def apply_gold_retention(
    gold: Table,
    minute_grain_days: int = MINUTE_DAYS,
    hour_grain_days: int = HOUR_DAYS,
    source: DataFrame | None = None,
) -> None:
    """Overwrite the table with the `roll_up_by_age` result, after verifying that sales and item totals are preserved.

    A gold table written by a stream cannot be overwritten: pass its rows as the `source` for another table.
    """
    original = gold.read() if source is None else source
    column_mapping = {
        "window_start": "timestamp",
        "total_sales": "total_amount",
        "total_items": "quantity",
    }
    as_orders = original.withColumnsRenamed(column_mapping)
    gold.replace(
        roll_up_by_age(original, minute_grain_days, hour_grain_days),
        check=lambda written: check_gold_totals(written, as_orders),
    )


def roll_up_by_age(
    gold: DataFrame,
    minute_grain_days: int = MINUTE_DAYS,
    hour_grain_days: int = HOUR_DAYS,
) -> DataFrame:
    """Roll up gold rows to hourly grain once `minute_grain_days` old, and to daily grain once `hour_grain_days` old.

    Age is relative to gold's latest date. Adds each row's `grain` and its source row count, `minute_rows`. Previously
    rolled-up rows are aggregated further as they age, and are never split.
    """
    gold_with_counts = (
        gold
        if "minute_rows" in gold.columns
        else gold.withColumn("minute_rows", lit(1))
    )
    age_days = datediff(
        utc_date(global_aggregate(gold, F.max("window_start"))),
        utc_date("window_start"),
    )
    target_grain_seconds = (
        when(age_days >= hour_grain_days, DAY)
        .when(age_days >= minute_grain_days, HOUR)
        .otherwise(MINUTE)
    )
    grain_seconds = col("seconds")
    rolled_up = (
        gold_with_counts.withColumn(
            "seconds",
            greatest(
                target_grain_seconds,
                unix_seconds("window_end") - unix_seconds("window_start"),
            ),
        )
        .groupBy(
            "seconds",
            floor_time("window_start", grain_seconds).alias("window_start"),
            *PROVINCE_COLUMNS,
        )
        .agg(*sum_measures("total_sales", "total_items", "minute_rows"))
    )
    return rolled_up.select(
        when(grain_seconds >= DAY, "day")
        .when(grain_seconds >= HOUR, "hour")
        .otherwise("minute")
        .alias("grain"),
        "window_start",
        add_seconds("window_start", grain_seconds).alias("window_end"),
        *PROVINCE_COLUMNS,
        "total_sales",
        "total_items",
        "minute_rows",
    )

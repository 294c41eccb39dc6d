"""Gold layer: sales per event-time window. The aggregations support batch and streaming."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)

from ordertide.functions.numbers import total_items, total_sales
from ordertide.functions.times import DAY
from ordertide.operators.joins import prefilter
from ordertide.schemas import GOLD_KEY, PROVINCE_COLUMNS

# The duration of a gold window, and how long after its end it still accepts late orders.
WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "1 minute"

# The only silver columns that gold reads.
GOLD_INPUT_COLUMNS = ("timestamp", *PROVINCE_COLUMNS, "total_amount", "quantity")

# Filters with more date ranges than this are simplified by merging ranges across the shortest gaps.
_MAX_TIME_RANGES = 32


def aggregate_by_window(
    orders: DataFrame,
    size: str,
    keys: Sequence[str],
    measures: Sequence[Column],
    delay: str = WATERMARK_DELAY,
    slide: str | None = None,
) -> DataFrame:
    """Aggregate orders per key and epoch-aligned window [`window_start`, `window_end`).

    Orders with a null timestamp are excluded. In batch, every window is returned. In streaming append
    mode, a window is emitted once, when an order at least `delay` past its end has been seen, and
    late orders that arrive after that are dropped.
    """
    grouped = orders.withWatermark("timestamp", delay).groupBy(
        window("timestamp", size, slide), *keys
    )
    return with_window_bounds(grouped.agg(*measures))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace Spark's `window` struct with leading `window_start` and `window_end` columns."""
    bounds = (
        col(f"window.{edge}").alias(f"window_{edge}") for edge in ("start", "end")
    )
    return df.select(*bounds, "*").drop("window")


def windowed_sales(
    silver: DataFrame,
    size: str = WINDOW_DURATION,
    keys: Sequence[str] = PROVINCE_COLUMNS,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate silver orders into gold `total_sales` and `total_items` per window and province."""
    orders = silver.select("timestamp", *keys, "total_amount", "quantity")
    return aggregate_by_window(
        orders, size, keys, [total_sales(), total_items()], delay
    )


def infer_window_size(gold: DataFrame) -> str:
    """Return the window duration of a stored gold table, or the default if the table is empty."""
    first_row = gold.select(
        unix_micros("window_end") - unix_micros("window_start")
    ).first()
    return f"{first_row[0]} microseconds" if first_row else WINDOW_DURATION


def filter_orders_in_windows(
    orders: DataFrame, gold_rows: DataFrame, size: str = WINDOW_DURATION
) -> DataFrame:
    """Return a superset of the orders that belong to `gold_rows`, pruning by date and without shuffling the orders."""
    start_day = floor(unix_seconds("window_start") / DAY)
    end_day = ceil(col("window_end").cast("double") / DAY)
    days = sorted(gold_rows.groupBy(start_day).agg(F.max(end_day)).collect())
    if not days:
        return orders.limit(0)
    gaps = sorted(
        (days[i - 1][1] - days[i][0], i)
        for i in range(1, len(days))
        if days[i - 1][1] < days[i][0]
    )
    split_indices = sorted(i for _, i in gaps[: _MAX_TIME_RANGES - 1])

    def is_before(day: int) -> Column:
        return col("timestamp") < timestamp_seconds(lit(day * DAY))

    date_ranges = [
        (days[start][0], days[stop - 1][1])
        for start, stop in pairwise([0, *split_indices, len(days)])
    ]
    in_date_range = reduce(
        or_, (~is_before(start) & is_before(end) for start, end in date_ranges)
    )
    orders_in_range = orders.filter(in_date_range).withColumn(
        "window_start", window("timestamp", size)["start"]
    )
    return prefilter(orders_in_range, gold_rows.select(*GOLD_KEY)).select(
        *orders.columns
    )

"""Streaming sales aggregates that complement gold: by category, sliding window, day to date and trending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, window
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.numbers import (
    mean_order_value,
    order_count,
    sum_measures,
    total_items,
    total_sales,
)
from ordertide.operators.enrich import with_customer, with_product
from ordertide.operators.gold import (
    WATERMARK_DELAY,
    WINDOW_DURATION,
    windowed_sales,
    with_window_bounds,
)
from ordertide.operators.keyed import top_per_key
from ordertide.operators.silver import (
    apply_defaults,
    recompute_total,
    drop_incomplete_rows,
    filter_timestamped_orders,
    with_order_date,
)
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Table
from ordertide.streaming.runner import TRIGGER_DRAIN, append_stream, start_foreach_batch


def category_sales(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    typical_requests: DataFrame | None = None,
) -> StreamingQuery:
    """Enrich order requests from static dimensions and append finalized per-minute sales by region and category.

    As in silver, retries are deduplicated, geography is required and missing amounts get defaults.
    """
    enriched = with_product(
        with_customer(requests, customers, typical_requests), products, typical_requests
    )
    cleaned = recompute_total(apply_defaults(drop_incomplete_rows(enriched)))
    order_cols = ["order_id", "region", "category", "quantity", "total_amount"]
    # Unlike `dropDuplicates`, `groupBy` deduplicates retries before the shuffle.
    deduped = (
        cleaned.select("timestamp", *order_cols)
        .withWatermark("timestamp", WATERMARK_DELAY)
        .groupBy(window("timestamp", WINDOW_DURATION), *order_cols)
        .count()
    )
    sales = deduped.groupBy("window", "region", "category").agg(
        order_count(), total_items(), total_sales()
    )
    return append_stream(with_window_bounds(sales).drop("window_end"), table, trigger)


def sliding_sales(
    silver: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    size: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamingQuery:
    """Aggregate sales by region over sliding windows and append each window when it closes.

    Orders are pre-aggregated per `slide`, so partial sums rather than individual orders are replicated
    across the overlapping windows. `size` must be a multiple of `slide`.
    """
    partial_sums = (
        silver.select("timestamp", "region", "total_amount", "quantity")
        .withWatermark("timestamp", WATERMARK_DELAY)
        .groupBy(window("timestamp", slide), "region")
        .agg(order_count(), total_sales(), total_items())
    )
    agg_exprs = sum_measures("order_count", "total_sales", "total_items")
    sales = partial_sums.groupBy(window("window", size, slide), "region").agg(
        *agg_exprs
    )
    return append_stream(
        with_window_bounds(sales).select("*", mean_order_value()), table, trigger
    )


def daily_totals(
    silver: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Upsert each province's day-to-date totals into a serving table.

    There is no watermark, so late orders are never dropped; the state is one row per day and province.
    Each batch upserts full totals rather than increments, so replays are idempotent.
    """
    key_cols = ["order_date", *PROVINCE_COLUMNS]
    totals = (
        with_order_date(filter_timestamped_orders(silver))
        .groupBy(*key_cols)
        .agg(
            order_count(),
            total_sales(),
            total_items(),
            F.max("timestamp").alias("last_order_at"),
        )
        .select(
            *key_cols,
            "order_count",
            "total_sales",
            "total_items",
            mean_order_value(),
            "last_order_at"
        )
    )
    table.create(totals.schema)
    return start_foreach_batch(
        totals,
        lambda df, _: table.upsert(materialize(df), key_cols),
        table.checkpoint_location,
        trigger,
        "update",
    )


def trending_products(
    silver: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN, places: int = 5
) -> StreamingQuery:
    """Append each region's top `places` products by items sold when an hourly window closes."""
    sales = windowed_sales(
        filter_timestamped_orders(silver, "product_id"),
        "1 hour",
        ["region", "product_id"],
    )

    # All rows of a window are emitted in the same batch, so ranking within the batch covers the full hour.
    def rank_products(batch_df: DataFrame) -> DataFrame:
        top_products = top_per_key(
            batch_df,
            ["window_start", "region"],
            [desc("total_items"), "product_id"],
            places,
        )
        return top_products.select(
            "window_start",
            "region",
            "rank_no",
            "product_id",
            "total_items",
            "total_sales",
        )

    return append_stream(sales, table, trigger, finish=rank_products)

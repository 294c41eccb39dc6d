"""Auxiliary streaming queries. Each processes all available input and returns its output table."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.models.minute_forecast import forecast_errors, with_actual_sales
from ordertide.operators.gold import GOLD_INPUT_COLUMNS
from ordertide.operators.status import filter_status_changes
from ordertide.plans.figures import log_metrics
from ordertide.sources.lake import Lake
from ordertide.sources.shop import Shop
from ordertide.sources.tables import ParquetFiles, Table
from ordertide.streaming import customers, sales
from ordertide.streaming.dedup import drop_retries
from ordertide.streaming.forecast import forecast_live
from ordertide.streaming.layers import aggregate_gold
from ordertide.streaming.replay import Deliveries, replay_gold
from ordertide.streaming.runner import TRIGGER_IMMEDIATE, StreamGroup
from ordertide.streaming.status import log_statuses, stalled_orders


def stream_gold_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from weekly batches of silver, dropping orders that arrive after their window is finalized."""
    lake = Lake.scratch(spark)
    orders = (
        Shop(spark, data_dir).silver.read().select("ingested_at", *GOLD_INPUT_COLUMNS)
    )
    late_flags = replay_gold(Deliveries.weekly(orders), lake.gold)
    report = {
        "delivery": pa.array(list(late_flags), "string"),
        "dropped_late_data": pa.array(list(late_flags.values()), "bool"),
    }
    lake.table("deliveries").replace(
        spark.createDataFrame(pa.table(report)).coalesce(1)
    )
    return lake.gold.read()


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order requests, retaining state for each id for only ten minutes."""
    return _run_to_completion(drop_retries, Shop(spark, data_dir).requests)


def stream_enriched_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order requests from the dimensions and sum sales per finalized one-minute window, region and category."""
    shop = Shop(spark, data_dir)
    sink = Lake.scratch(spark).table("category_sales")
    dimensions = (shop.customers.read(), shop.products.read())
    typical_requests = shop.requests.read()
    sales.category_sales(
        shop.requests.read_stream(),
        *dimensions,
        sink,
        typical_requests=typical_requests
    ).awaitTermination()
    return sink.read()


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per region over a five-minute window that slides every minute."""
    return _run_to_completion(sales.sliding_sales, Shop(spark, data_dir).silver)


def stream_daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert day-to-date totals per province into a serving table, including all late orders."""
    return _run_to_completion(sales.daily_totals, Shop(spark, data_dir).silver)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five best-selling products per finalized hourly window."""
    return _run_to_completion(sales.trending_products, Shop(spark, data_dir).silver)


def stream_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer and province counts per finalized hourly window."""
    return _run_to_completion(customers.active_customers, Shop(spark, data_dir).silver)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's completed sessions, grouping orders at most 30 minutes apart."""
    return _run_to_completion(customers.customer_sessions, Shop(spark, data_dir).silver)


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each order that is at least the fifth from one customer within 60 seconds."""
    return _run_to_completion(customers.order_bursts, Shop(spark, data_dir).silver)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a delivery status change feed from repeated order messages."""
    return filter_status_changes(
        _run_to_completion(log_statuses, Shop(spark, data_dir).bronze)
    )


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each open order with no messages for two hours."""
    return _run_to_completion(stalled_orders, Shop(spark, data_dir).updates)


def stream_live_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last day and return rolling 15-minute sales forecasts per province, with actuals from gold."""
    lake = Lake.scratch(spark)
    orders = (
        Shop(spark, data_dir).silver.read().select("ingested_at", *GOLD_INPUT_COLUMNS)
    )
    batches = Deliveries.last_day(orders)
    forecasts = lake.table("forecasts")
    with StreamGroup() as streams:
        streams.add(aggregate_gold(batches.stream, lake.gold, TRIGGER_IMMEDIATE))
        streams.add(
            forecast_live(
                lake.gold.read_stream(),
                lake.table("sales_profile"),
                forecasts,
                TRIGGER_IMMEDIATE,
            )
        )
        for _ in batches:
            streams.catch_up()
    forecasts_with_actuals = with_actual_sales(forecasts.read(), lake.gold.read())
    lake.table("forecast_errors").replace(forecast_errors(forecasts_with_actuals))
    log_metrics(lake.table("forecast_errors"))
    return forecasts_with_actuals


def _run_to_completion(
    job: Callable[[DataFrame, Table], StreamingQuery | StreamGroup],
    source: ParquetFiles,
) -> DataFrame:
    sink = Lake.scratch(source.spark).table(job.__name__)
    StreamGroup(job(source.read_stream(), sink)).wait()
    return sink.read()

"""Ingestion and streaming subcommands: order publishing, medallion layers, archiving and live tables."""

import dataclasses
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from ordertide import schemas
from ordertide.cli import options
from ordertide.cli.options import (
    CHECKPOINT,
    LAKE,
    TABLE,
    TOPIC,
    TRIGGER,
    Command,
    Option,
)
from ordertide.jobs.publish import publish_order_stream, publish_orders
from ordertide.jobs.serving import refresh_dashboard
from ordertide.operators.bronze import parse_raw_orders
from ordertide.operators.gold import WATERMARK_DELAY
from ordertide.sources.archive import MAX_RECORDS_PER_FILE, Archive
from ordertide.sources.lake import TABLE_FORMATS
from ordertide.sources.tables import Table
from ordertide.streaming import customers, sales
from ordertide.streaming.archive import FLUSH_SECONDS, archive_jsonl, archiving
from ordertide.streaming.corrections import follow_corrections
from ordertide.streaming.dead_letters import reprocess_dead_letters, route_messages
from ordertide.streaming.dedup import drop_retries
from ordertide.streaming.forecast import forecast_live
from ordertide.streaming.handover import (
    hand_over_to_streaming,
    count_late_orders_since_cutover,
)
from ordertide.streaming.layers import (
    Windowing,
    aggregate_gold,
    drain_layers,
    ingest_bronze,
    ingest_raw_bronze,
    refine_silver,
    start_layers,
)
from ordertide.streaming.runner import TRIGGER_EVERY_MINUTE, StreamGroup
from ordertide.streaming.status import log_statuses, stalled_orders

# Live table name -> (streaming job, source layer).
LIVE_TABLES = {
    "sliding_sales": (sales.sliding_sales, "silver"),
    "daily_totals": (sales.daily_totals, "silver"),
    "trending_products": (sales.trending_products, "silver"),
    "active_customers": (customers.active_customers, "silver"),
    "customer_sessions": (customers.customer_sessions, "silver"),
    "order_bursts": (customers.order_bursts, "silver"),
    "status_log": (log_statuses, "bronze"),
    "stalled_orders": (stalled_orders, "bronze"),
}


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Enrich order requests and publish them as JSON messages."""
    orders = options.source(spark, arguments.orders, schemas.ORDER_REQUEST_SCHEMA)
    publish_args = *_read_dimensions(spark, arguments), options.topic(spark, arguments)
    if arguments.checkpoint:
        stream_args = arguments.checkpoint, arguments.trigger
        StreamGroup(
            publish_order_stream(
                orders.read_stream(), *publish_args, *stream_args, orders.read()
            )
        ).wait()
    else:
        publish_orders(orders.read(), *publish_args)


def bronze(spark: SparkSession, arguments: Namespace) -> None:
    """Stream the topic into a bronze table."""
    ingest = ingest_raw_bronze if arguments.raw else ingest_bronze
    messages_df = options.messages(spark, arguments)
    StreamGroup(
        ingest(messages_df, options.table(spark, arguments), arguments.trigger)
    ).wait()


def silver(spark: SparkSession, arguments: Namespace) -> None:
    """Stream a parsed or raw bronze table into a silver table."""
    bronze_df = options.source(
        spark, arguments.bronze, schemas.BRONZE_SCHEMA
    ).read_stream()
    orders_df = (
        parse_raw_orders(bronze_df) if "payload" in bronze_df.columns else bronze_df
    )
    StreamGroup(
        refine_silver(orders_df, options.table(spark, arguments), arguments.trigger)
    ).wait()


def gold(spark: SparkSession, arguments: Namespace) -> None:
    """Stream a silver table into a gold table."""
    orders_df = options.source(
        spark, arguments.silver, schemas.SILVER_SCHEMA
    ).read_stream()
    table = options.table(spark, arguments)
    StreamGroup(
        aggregate_gold(orders_df, table, arguments.trigger, _build_windowing(arguments))
    ).wait()


def cutover(spark: SparkSession, arguments: Namespace) -> None:
    """Prepare populated silver and gold tables that have no checkpoints for streaming with drain or serve."""
    lake = options.lake(spark, arguments)
    hand_over_to_streaming(lake.silver, lake.gold, arguments.window, arguments.delay)
    print(
        f"{count_late_orders_since_cutover(lake.silver, lake.gold)} orders have come too late for gold since the cutover"
    )


def drain(spark: SparkSession, arguments: Namespace) -> None:
    """Process all available messages through bronze, silver and gold, then stop."""
    drain_layers(
        options.messages(spark, arguments),
        options.lake(spark, arguments),
        _build_windowing(arguments),
    )


def serve(spark: SparkSession, arguments: Namespace) -> None:
    """Run the bronze, silver and gold streams concurrently until stopped."""
    messages_df = options.messages(spark, arguments)
    start_layers(
        messages_df,
        options.lake(spark, arguments),
        arguments.interval,
        _build_windowing(arguments),
    ).wait()


def dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the lake's dashboard table, after draining the topic if one is given."""
    lake = options.lake(spark, arguments)
    messages_df = options.messages(spark, arguments) if arguments.topic else None
    refresh_dashboard(lake, lake.table("dashboard"), messages_df)


def archive(spark: SparkSession, arguments: Namespace) -> None:
    """Stream the topic into JSON Lines files."""
    topic = options.topic(spark, arguments)
    layout_args = (
        arguments.max_records,
        arguments.in_arrival_order,
        _get_index_table(spark, arguments),
    )
    target = Archive(spark, arguments.folder, arguments.checkpoint, *layout_args)
    if arguments.follow:
        with archiving(topic, target, arguments.flush_seconds) as query:
            StreamGroup(query).wait()
    else:
        StreamGroup(archive_jsonl(topic.read_stream(), target)).wait()


def fetch(spark: SparkSession, arguments: Namespace) -> None:
    """Look up an order in the archive index and print its archived messages."""
    messages_df = Archive(
        spark, arguments.folder, index=_get_index_table(spark, arguments)
    ).fetch(arguments.order_id)
    for row in messages_df.select("line").toLocalIterator():
        print(row.line)


def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the topic's messages and stream them into the lake's accepted and dead_letters tables."""
    lake = options.lake(spark, arguments)
    messages_df = options.messages(spark, arguments)
    StreamGroup(
        route_messages(
            messages_df,
            lake.table("accepted"),
            lake.table("dead_letters"),
            arguments.trigger,
        )
    ).wait()


def rescue(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess dead letters with lenient parsing and stream the recovered orders into bronze."""
    lake = options.lake(spark, arguments)
    target = dataclasses.replace(
        lake.bronze, checkpoint=f"{lake.bronze.checkpoint_location}_of_rescue"
    )
    StreamGroup(
        reprocess_dead_letters(
            lake.table("dead_letters").read_stream(), target, arguments.trigger
        )
    ).wait()


def dedup(spark: SparkSession, arguments: Namespace) -> None:
    """Stream order requests into a table, deduplicating retries with bounded state."""
    orders_df = options.source(
        spark, arguments.orders, schemas.ORDER_REQUEST_SCHEMA
    ).read_stream()
    StreamGroup(
        drop_retries(
            orders_df,
            options.table(spark, arguments),
            arguments.horizon,
            arguments.trigger,
        )
    ).wait()


def category_sales(spark: SparkSession, arguments: Namespace) -> None:
    """Stream order requests into a table of sales per minute, region and category."""
    orders = options.source(spark, arguments.orders, schemas.ORDER_REQUEST_SCHEMA)
    table = options.table(spark, arguments)
    dimensions = _read_dimensions(spark, arguments)
    StreamGroup(
        sales.category_sales(
            orders.read_stream(), *dimensions, table, arguments.trigger, orders.read()
        )
    ).wait()


def live(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update one of the lake's live tables from its source layer."""
    lake, (job, layer) = options.lake(spark, arguments), LIVE_TABLES[arguments.name]
    source_df = lake.table(layer).read_stream()
    status_kwargs = options.status_label_kwargs(job, arguments)
    StreamGroup(
        job(source_df, lake.table(arguments.name), arguments.trigger, **status_kwargs)
    ).wait()


def corrections(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update net_gold from bronze, applying order amendments, cancellations and returns."""
    lake = options.lake(spark, arguments)
    status_kwargs = options.status_label_kwargs(follow_corrections, arguments)
    tables = lake.table("order_versions"), lake.table("net_gold")
    StreamGroup(
        follow_corrections(
            lake.bronze.read_stream(), *tables, arguments.trigger, **status_kwargs
        )
    ).wait()


def forecast(spark: SparkSession, arguments: Namespace) -> None:
    """Stream per-province sales forecasts for the upcoming minutes from a gold table of one-minute windows."""
    lake = options.lake(spark, arguments)
    tables = lake.table("sales_profile"), lake.table("forecasts")
    StreamGroup(
        forecast_live(lake.gold.read_stream(), *tables, arguments.trigger)
    ).wait()


def _get_index_table(spark: SparkSession, arguments: Namespace) -> Table | None:
    return (
        TABLE_FORMATS[arguments.format](spark, arguments.index)
        if arguments.index
        else None
    )


def _build_windowing(arguments: Namespace) -> Windowing:
    return Windowing(arguments.window, arguments.delay, arguments.max_lead)


def _read_dimensions(
    spark: SparkSession, arguments: Namespace
) -> tuple[DataFrame, DataFrame]:
    return (
        options.dimension(
            spark, arguments.customers, schemas.CUSTOMER_DIMENSION_SCHEMA
        ),
        options.dimension(spark, arguments.products, schemas.PRODUCT_DIMENSION_SCHEMA),
    )


_LATEST_TOPIC = (*TOPIC, options.starting_offsets("latest"))
_ORDERS = Option(
    "--orders", "the bare orders, as a table or Parquet files", required=True
)
_DIMENSIONS = (
    Option(
        "--customers", "the customer dimension, as a table or CSV files", required=True
    ),
    Option(
        "--products", "the product dimension, as a table or CSV files", required=True
    ),
)
_PUBLISH_CHECKPOINT = Option(
    "--checkpoint",
    "save progress here, and publish only orders that have not been published",
)
_HORIZON = Option(
    "--horizon",
    "for how many minutes an order is remembered",
    type=options.minutes,
    default="10",
)
_INTERVAL = Option(
    "--interval", "the time between batches", default=TRIGGER_EVERY_MINUTE
)
_WINDOW_OPTIONS = (
    options.WINDOW_SIZE,
    Option(
        "--delay",
        "how long after its end a window takes late orders",
        default=WATERMARK_DELAY,
    ),
    Option(
        "--max-lead",
        "keep orders dated over so many minutes ahead out of gold",
        type=options.minutes,
    ),
)
_ARCHIVE = Option("--folder", "the archive's folder", required=True)
_FETCH_OPTIONS = (
    Option("order_id", "the order to find"),
    Option("--index", "the archive's index table", required=True),
)
_ARCHIVE_OPTIONS = (
    _ARCHIVE,
    Option("--index", "a table in which to note every message's file and line"),
    options.FORMAT,
    Option(
        "--max-records",
        "the most lines in a file",
        type=int,
        default=MAX_RECORDS_PER_FILE,
    ),
    Option(
        "--in-arrival-order",
        "sort each batch, for an exact replay",
        action="store_true",
    ),
    Option("--follow", "keep running until stopped", action="store_true"),
    Option(
        "--flush-seconds",
        "with --follow, the longest a message waits",
        type=int,
        default=FLUSH_SECONDS,
    ),
)

COMMANDS = (
    Command(publish, [_ORDERS, *_DIMENSIONS, _PUBLISH_CHECKPOINT, *TOPIC, TRIGGER]),
    Command(
        bronze,
        [
            *_LATEST_TOPIC,
            *TABLE,
            TRIGGER,
            Option("--raw", "keep payloads unparsed", action="store_true"),
        ],
    ),
    Command(
        silver,
        [Option("--bronze", "the table to read", required=True), *TABLE, TRIGGER],
    ),
    Command(
        gold,
        [
            Option("--silver", "the table to read", required=True),
            *TABLE,
            TRIGGER,
            *_WINDOW_OPTIONS,
        ],
    ),
    Command(cutover, [*LAKE, *_WINDOW_OPTIONS[:2]]),
    Command(drain, [*_LATEST_TOPIC, *LAKE, *_WINDOW_OPTIONS]),
    Command(serve, [*_LATEST_TOPIC, *LAKE, _INTERVAL, *_WINDOW_OPTIONS]),
    Command(
        dashboard,
        [*LAKE, Option("--topic", "a topic to drain first"), *_LATEST_TOPIC[1:]],
    ),
    Command(
        archive,
        [*TOPIC, options.starting_offsets("earliest"), *_ARCHIVE_OPTIONS, CHECKPOINT],
    ),
    Command(fetch, [*_FETCH_OPTIONS, _ARCHIVE, options.FORMAT]),
    Command(validate, [*_LATEST_TOPIC, *LAKE, TRIGGER]),
    Command(rescue, [*LAKE, TRIGGER]),
    Command(dedup, [_ORDERS, *TABLE, TRIGGER, _HORIZON]),
    Command(category_sales, [_ORDERS, *_DIMENSIONS, *TABLE, TRIGGER]),
    Command(
        live,
        [
            Option("name", "the table to keep", choices=list(LIVE_TABLES)),
            *LAKE,
            TRIGGER,
            options.STATUSES,
        ],
    ),
    Command(corrections, [*LAKE, TRIGGER, options.STATUSES]),
    Command(forecast, [*LAKE, TRIGGER]),
)

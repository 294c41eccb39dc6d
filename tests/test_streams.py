"""Tests for the streaming jobs alongside the medallion layers. A mid-stream restart must not change the output."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from ordertide.operators import ordered
from ordertide.operators.joins import lookup
from ordertide.operators.status import filter_status_changes
from ordertide.plans.catalog import load_expected_sql
from ordertide.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_REQUEST_SCHEMA,
    SILVER_SCHEMA,
)
from ordertide.sources.lake import Lake
from ordertide.sources.scratch import materialize
from ordertide.sources.shop import Shop
from ordertide.streaming import customers, sales
from ordertide.streaming.dead_letters import reprocess_dead_letters, route_messages
from ordertide.streaming.dedup import drop_retries
from ordertide.streaming.layers import aggregate_gold, refine_silver
from ordertide.streaming.runner import StreamGroup, append_stream
from ordertide.streaming.status import log_statuses, stalled_orders
from tests.builders import (
    FailAfterWriteTable,
    FileStreamInput,
    at,
    make_bronze_row,
    make_df,
    make_message,
    make_order,
    make_silver_row,
    unreadable,
    values,
)
from tests.odd_shop import SCHEMAS

# Each stream's source table and the sort column used to split it into two batches without creating late data.
RESTART_CASES = {
    "bronze_to_silver": ("bronze_orders", "ingest_seq"),
    "silver_to_gold": ("order_history", "timestamp"),
    "stream_bounded_dedup": ("order_requests", "timestamp"),
    "stream_sliding_sales": ("order_history", "timestamp"),
    "stream_trending_products": ("order_history", "timestamp"),
    "stream_customer_sessions": ("order_history", "timestamp"),
    "stream_order_bursts": ("order_history", "timestamp"),
    "stream_daily_totals_upsert": ("order_history", "ingest_seq"),
    "stream_status_changes": ("bronze_orders", "ingest_seq"),
    "stream_stalled_orders": ("order_updates", "ingest_seq"),
    "stream_enriched_category_sales": ("order_requests", "timestamp"),
}


def read_state_store(table):
    return table.spark.read.format("statestore").load(table.checkpoint_location)


@pytest.fixture(scope="module")
def after_restarts(spark, odd_shop, tmp_path_factory):
    shop = Shop(spark, odd_shop)
    jobs = {
        "bronze_to_silver": refine_silver,
        "silver_to_gold": aggregate_gold,
        "stream_bounded_dedup": drop_retries,
        "stream_sliding_sales": sales.sliding_sales,
        "stream_trending_products": sales.trending_products,
        "stream_customer_sessions": customers.customer_sessions,
        "stream_order_bursts": customers.order_bursts,
        "stream_daily_totals_upsert": sales.daily_totals,
        "stream_status_changes": log_statuses,
        "stream_stalled_orders": stalled_orders,
        "stream_enriched_category_sales": lambda orders_df, table: sales.category_sales(
            orders_df, shop.customers.read(), shop.products.read(), table
        ),
    }

    def run_with_restarts(name, folder):
        source_name, sort_column = RESTART_CASES[name]
        rows = (
            pq.read_table(f"{odd_shop}/{source_name}.parquet")
            .sort_by(sort_column)
            .to_pylist()
        )
        source = FileStreamInput(spark, folder, SCHEMAS[source_name])
        table = Lake(spark, str(folder)).table(name)
        for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :], []):
            StreamGroup(jobs[name](source.add(*batch), table)).wait()
        return (
            filter_status_changes(table.read())
            if jobs[name] is log_statuses
            else table.read()
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in RESTART_CASES
        }


def test_retries_are_deduplicated_within_watermark_then_state_is_evicted(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, ORDER_REQUEST_SCHEMA)
    table = lake.table("orders")

    def run_batch(**minute_by_order):
        rows = [
            {"order_id": order_id, "timestamp": at(minutes=minute)}
            for order_id, minute in minute_by_order.items()
        ]
        drop_retries(
            source.add(*rows, *rows[:1]), table, timedelta(minutes=10)
        ).awaitTermination()
        return values(read_state_store(table), "key.order_id")

    assert run_batch(a=0, b=10) == ["a", "b"]
    assert run_batch(a=0, at_the_horizon=0, b=10, c=60) == ["c"]
    assert values(table.read(), "order_id") == ["a", "at_the_horizon", "b", "c"]


def test_deduplication_writes_exactly_once_on_batch_replay(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, ORDER_REQUEST_SCHEMA)
    table = lake.table("orders")
    a, b, c = ({"order_id": order_id, "timestamp": at(0)} for order_id in "abc")
    drop_retries(source.add(a), table).awaitTermination()
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        drop_retries(
            source.add(a, b), FailAfterWriteTable(spark, table.path)
        ).awaitTermination()
    drop_retries(source.add(b, c), table).awaitTermination()
    assert values(table.read(), "order_id") == ["a", "b", "c"]


def test_active_customers_are_counted_once_per_hour_across_restart(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, SILVER_SCHEMA)
    table = lake.table("active")
    first_batch = [make_silver_row(1, 10), make_silver_row(2, 20, customer_id=None)]
    second_batch = [
        make_silver_row(3, 30),
        make_silver_row(4, 40, customer_id="", city_province=""),
        make_silver_row(5, 3660),
    ]
    for batch in (first_batch, second_batch):
        customers.active_customers(source.add(*batch), table).awaitTermination()
    assert values(table.read()) == [(at(0), 4, 2, 2)]


def test_burst_lookback_includes_orders_from_previously_closed_minute(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, SILVER_SCHEMA)
    table = lake.table("bursts")
    burst_rows = [
        make_silver_row(seq, seconds)
        for seq, seconds in enumerate([10, 20, 30, 59, 69, 70, 80, 80, 119])
    ]
    for batch in (
        [*burst_rows, make_silver_row(20, 120, customer_id="other")],
        [make_silver_row(21, 180, customer_id="other")],
    ):
        customers.order_bursts(source.add(*batch), table).awaitTermination()
    assert values(table.read(), "ingest_seq", "recent_orders") == [
        (4, 5),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 5),
    ]
    assert values(read_state_store(table), "key.window.start") == [
        at(60),
        at(120),
        at(180),
    ]


def test_skewed_customer_window_is_summed_across_multiple_tasks(
    big_data_spark, tmp_path, monkeypatch
):
    slice_ids = set()

    def spy_materialize(df):
        materialized_df = materialize(df)
        slice_ids.update(
            values(materialized_df.where(col("window_start") == at(-60)), "_slice")
        )
        return materialized_df

    monkeypatch.setattr(ordered, "materialize", spy_materialize)
    source = FileStreamInput(big_data_spark, tmp_path, SILVER_SCHEMA)
    table = Lake(big_data_spark, str(tmp_path)).table("bursts")
    rows = [
        *(make_silver_row(seq, seq / 1000) for seq in range(400)),
        make_silver_row(400, 120, customer_id="other"),
    ]
    customers.order_bursts(source.add(*rows), table).awaitTermination()
    assert (
        values(table.read(), "recent_orders") == list(range(5, 401))
        and len(slice_ids) > 4
    )


def test_only_burst_candidates_are_materialized_and_summed(
    spark, lake, tmp_path, monkeypatch, capsys
):
    materialized_customers, shuffle_counts = [], []

    def spy_materialize(df):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        materialized_df = materialize(df)
        materialized_customers.append(set(values(materialized_df, "customer_id")))
        return materialized_df

    monkeypatch.setattr(customers, "materialize", spy_materialize)
    monkeypatch.setattr(
        customers, "running", spy_running := Mock(wraps=ordered.running)
    )
    below_threshold_rows = [
        make_silver_row(seq, seq, customer_id=f"quiet{seq // 4}")
        for seq in range(8, 200)
    ]
    orders_df = FileStreamInput(spark, tmp_path, SILVER_SCHEMA).add(
        *(make_silver_row(seq, seq) for seq in range(5)), *below_threshold_rows
    )
    customers.order_bursts(orders_df, lake.table("bursts")).awaitTermination()
    assert values(lake.table("bursts").read(), "ingest_seq") == [4]
    # The first micro-batch closes no window. The second materializes its orders, then their bursts.
    assert materialized_customers == [set(), {"c1"}, {"c1"}]
    assert shuffle_counts[:2] == [1, 1] and spy_running.call_count == 1


def test_skewed_customer_window_is_counted_across_multiple_tasks(
    big_data_spark, tmp_path, monkeypatch
):
    partition_sizes = []

    def spy_materialize(df):
        materialized_df = materialize(df.withColumn("task", spark_partition_id()))
        if "ingest_seq" in df.columns:
            partition_sizes.extend(
                values(materialized_df.groupBy("task").count(), "count")
            )
        return materialized_df.drop("task")

    monkeypatch.setattr(customers, "materialize", spy_materialize)
    source = FileStreamInput(big_data_spark, tmp_path, SILVER_SCHEMA)
    table = Lake(big_data_spark, str(tmp_path)).table("bursts")
    rows = [
        *(make_silver_row(seq * 16, seq / 1000) for seq in range(4000)),
        make_silver_row(10**6, 120, customer_id="other"),
    ]
    customers.order_bursts(source.add(*rows), table).awaitTermination()
    assert values(table.read(), "recent_orders") == list(range(5, 4001))
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


@pytest.mark.parametrize("min_orders", [1, 5])
def test_bursts_handle_sequence_gaps_duplicates_and_nulls(
    big_data_spark, tmp_path, min_orders
):
    rows = [
        *(
            make_silver_row(seq * 5000, 58 + seq, customer_id="scattered")
            for seq in range(1, 6)
        ),
        *(
            make_silver_row(seq, 50 + seq % 20, customer_id="packed")
            for seq in (*range(5, 13), 7000, 9019)
        ),
        *(
            make_silver_row(seq, 30, customer_id="", quantity=None)
            for seq in range(20, 25)
        ),
        *(
            make_silver_row(30, 30, customer_id="repeated", quantity=quantity)
            for quantity in (1, 1, 1, 2, 2, None, -3)
        ),
        *(make_silver_row(seq, 30, customer_id="one short") for seq in range(40, 44)),
        make_silver_row(44, 0, customer_id="one short", timestamp=None),
        *(make_silver_row(seq, 30, customer_id=None) for seq in range(50, 56)),
    ]
    source = FileStreamInput(big_data_spark, tmp_path, SILVER_SCHEMA)
    table = Lake(big_data_spark, str(tmp_path)).table("bursts")
    customers.order_bursts(
        source.add(*rows, make_silver_row(60, 600)), table, min_orders=min_orders
    ).awaitTermination()

    valid_rows = [
        row for row in rows if row["timestamp"] and row["customer_id"] is not None
    ]
    expected = []
    for row in valid_rows:
        customer_id, end, start = (
            row["customer_id"],
            row["timestamp"],
            row["timestamp"] - timedelta(seconds=60),
        )
        window_rows = [
            other
            for other in valid_rows
            if other["customer_id"] == customer_id and start < other["timestamp"] <= end
        ]
        if len(window_rows) >= min_orders:
            expected.append(
                (
                    row["ingest_seq"],
                    customer_id,
                    end,
                    len(window_rows),
                    sum(other["quantity"] or 0 for other in window_rows),
                )
            )
    assert values(table.read()) == sorted(expected)


def test_streaming_join_handles_skew_without_known_hot_keys(big_data_spark, tmp_path):
    source = FileStreamInput(big_data_spark, tmp_path, SILVER_SCHEMA)
    table = Lake(big_data_spark, str(tmp_path)).table("joined")
    names_df = make_df(
        big_data_spark, "customer_id string, name string", [("c1", "An")]
    )
    joined_df = lookup(
        source.add(*(make_silver_row(seq, 0) for seq in range(400))),
        names_df,
        ["customer_id"],
    )
    append_stream(
        joined_df.select("name", spark_partition_id().alias("task")), table
    ).awaitTermination()
    assert (
        values(table.read(), "name") == ["An"] * 400
        and len(set(values(table.read(), "task"))) > 4
    )


def test_status_log_retains_state_without_rereading_earlier_data(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    log_table = lake.table("status_log")

    def run_batch(*updates):
        rows = (
            make_bronze_row(seq, order_id, delivery_status=status)
            for seq, order_id, status in updates
        )
        log_statuses(source.add(*rows), log_table).wait()

    run_batch((0, "old", "pending"), (1, "busy", "pending"), (2, "busy", "shipping"))
    with unreadable(lake.root, source.folder):
        run_batch(
            (3, "busy", "shipping"), (4, "busy", "pending"), (5, "new", "pending")
        )
    with unreadable(lake.root, source.folder):
        run_batch((10**8, "old", "shipping"), (10**8 + 1, "busy", "delivered"))
    assert values(
        filter_status_changes(log_table.read()),
        "order_id",
        "change_no",
        "from_status",
        "to_status",
    ) == [
        ("busy", 1, "pending", "shipping"),
        ("busy", 2, "shipping", "pending"),
        ("busy", 3, "pending", "delivered"),
        ("old", 1, "pending", "shipping"),
    ]


def test_status_log_uses_no_python_udfs(spark, lake, tmp_path, capsys):
    streams = log_statuses(
        FileStreamInput(spark, tmp_path, BRONZE_SCHEMA).add(make_bronze_row(0, "a")),
        lake.table("status_log"),
    )
    for query in streams.queries:
        query.explain()
    plans = capsys.readouterr().out
    assert "StateStoreSave" in plans and not any(
        keyword in plans for keyword in ("Pandas", "Python", "PySpark")
    )


def test_status_log_numbering_continues_across_replay_and_backlog(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    log_table = lake.table("status_log")
    rate_limited_df = (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(source.folder))
    )

    def add_statuses(first_seq, *statuses):
        source.add(
            *(
                make_bronze_row(seq, "a", delivery_status=status)
                for seq, status in enumerate(statuses, first_seq)
            )
        )

    add_statuses(0, "pending", "shipping")
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        log_statuses(rate_limited_df, FailAfterWriteTable(spark, log_table.path))
    add_statuses(2, "shipping")
    add_statuses(3, "pending", "pending", "PENDING")
    log_statuses(rate_limited_df, log_table).wait()
    add_statuses(6, "PENDING", "delivered")
    log_statuses(rate_limited_df, log_table).wait()
    assert values(
        log_table.read(), "ingest_seq", "change_no", "from_status", "to_status"
    ) == [
        (0, 0, None, "pending"),
        (1, 1, "pending", "shipping"),
        (3, 2, "shipping", "pending"),
        (5, 3, "pending", "PENDING"),
        (7, 4, "PENDING", "delivered"),
    ]


def test_orders_at_or_before_epoch_are_not_late_in_first_batch(spark, lake, tmp_path):
    rows = [
        {"order_id": str(year), "timestamp": datetime(year, 1, 1, tzinfo=UTC)}
        for year in (1969, 1970, 2024)
    ]
    drop_retries(
        FileStreamInput(spark, tmp_path, ORDER_REQUEST_SCHEMA).add(*rows, *rows),
        lake.table("orders"),
    ).awaitTermination()
    assert values(lake.table("orders").read(), "order_id") == ["1969", "1970", "2024"]


def test_message_with_null_status_resets_inactivity_timeout(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    table = lake.table("stalled")
    batches = [(0, "a", "shipping"), (50, "a", None), (150, "b", "pending")], [
        (171, "b", None)
    ]
    for batch, expected_alerts in zip(batches, ([], [("a", "shipping", at(50), 2)])):
        rows = (
            make_bronze_row(arrival_seconds, order_id, delivery_status=status)
            for arrival_seconds, order_id, status in batch
        )
        stalled_orders(source.add(*rows), table, patience="1 minute").awaitTermination()
        assert values(table.read()) == expected_alerts


def test_messages_with_unrecoverable_errors_stay_in_quarantine(spark, lake, tmp_path):
    orders = [
        make_order("quoted", price="2.5", quantity="3"),
        make_order("nested", region=None, location={"region": "south"}),
        make_order("numeric product", price="5", product_id=7),
        make_order("boolean latitude", price="5", latitude=False),
        make_order("listed total", quantity="1", total_amount=[1]),
        make_order("numeric nested region", region=None, location={"region": 5}),
        make_order("quoted fraction", quantity="1.5"),
        make_order("no time", price="5", timestamp="soon"),
    ]
    messages_df = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA).add(
        *(make_message(*entry) for entry in enumerate(orders))
    )
    route_messages(
        messages_df, lake.table("accepted"), lake.table("dead")
    ).awaitTermination()
    reprocess_dead_letters(
        lake.table("dead").read_stream(), lake.bronze
    ).awaitTermination()
    recovered_rows = values(
        lake.bronze.read(), "order_id", "price", "quantity", "region"
    )
    assert recovered_rows == [("nested", 100, 1, "south"), ("quoted", 2.5, 3, "north")]


def test_only_inactive_orders_in_non_terminal_status_are_stalled(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    table = lake.table("stalled")
    first_batch = [
        (0, "silent", "pending"),
        (1, "settled", "pending"),
        (2, "moving", "pending"),
        (3, "silent", "shipping"),
    ]
    second_batch = [
        (50, "settled", " Delivered"),
        (62, "moving", "shipping"),
        (123, "new", "pending"),
    ]
    for batch in (first_batch, second_batch):
        rows = (
            make_bronze_row(arrival_seconds, order_id, delivery_status=status)
            for arrival_seconds, order_id, status in batch
        )
        stalled_orders(source.add(*rows), table, patience="1 minute").awaitTermination()
    assert values(table.read()) == [("silent", "shipping", at(3), 2)]


def test_messages_are_routed_exactly_once_after_failure_between_writes(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    accepted = lake.table("accepted")
    quarantine = lake.table("dead_letters")
    messages_df = source.add(make_message(0, make_order("a")), make_message(1, b"\xff"))
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        route_messages(
            messages_df, accepted, FailAfterWriteTable(spark, quarantine.path)
        ).awaitTermination()
    route_messages(messages_df, accepted, quarantine).awaitTermination()
    assert values(accepted.read(), "msg_offset") == [0]
    assert values(quarantine.read(), "msg_value", "reason") == [(b"\xff", "malformed")]

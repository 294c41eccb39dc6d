"""Tests for the bronze, silver and gold layers, in batch mode and across micro-batches and stream restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col

from ordertide.jobs.merge import get_corrections_table, read_gold, reconcile_gold
from ordertide.jobs.rebuild import rebuild_gold
from ordertide.jobs.serving import run_read_only_query, register_views
from ordertide.operators.bronze import parse_orders
from ordertide.operators.gold import windowed_sales
from ordertide.operators.silver import clean_orders, parse_event_time
from ordertide.plans.layers import requests_to_gold
from ordertide.reports import dashboard
from ordertide.schemas import (
    BRONZE_SCHEMA,
    CUSTOMER_DIMENSION_SCHEMA,
    GOLD_KEY,
    MESSAGE_SCHEMA,
    ORDER_REQUEST_SCHEMA,
    PRODUCT_DIMENSION_SCHEMA,
    SILVER_SCHEMA,
)
from ordertide.streaming.layers import (
    Windowing,
    aggregate_gold,
    drain_layers,
    refine_silver,
    start_layers,
)
from ordertide.streaming.progress import format_progress
from ordertide.streaming.replay import Deliveries, replay_gold
from tests.builders import (
    FailAfterWriteTable,
    FileStreamInput,
    at,
    make_bronze_row,
    make_df,
    make_message,
    make_order,
    make_silver_row,
    values,
    write_parquet,
)
from tests.odd_shop import write_empty_dataset

SOUTH = {"region": "south", "city_province": "Cần Thơ"}
CENTRE = {"region": "central", "city_province": "Đà Nẵng"}
# Synthetic messages in arrival order, one per transformation rule.
SAMPLE_ORDERS = [
    make_order("o1", 5.123456, price=100_000, quantity=2),
    make_order("o2", 59.999999, price=None, quantity=3, total_amount=900_000),
    make_order("o3", 60, price=500_000, quantity=None),
    make_order(
        "o4",
        timestamp="2024-01-01T07:00:30+07:00",
        price=250_000,
        quantity=2,
        delivery_status="cancelled",
        **SOUTH,
    ),
    make_order("o1", 40, price=999_000),
    make_order("o5", 10, region=None),
    make_order("o5", 11),
    make_order("o6", 12, city_province=None),
    make_order(None, 20, price=300_000, **CENTRE),
    make_order(None, 21, price=400_000, **CENTRE),
    make_order("o7", timestamp="not-a-time", price=100_000),
    make_order("o8", 45, price=100_000, quantity=-1, **SOUTH),
    b"this is not json",
]


@pytest.fixture(scope="module")
def silver(spark):
    return clean_orders(
        parse_orders(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [make_message(*entry) for entry in enumerate(SAMPLE_ORDERS)][::-1],
            )
        )
    )


def test_silver_keeps_first_record_per_id_then_drops_null_locations(silver):
    assert values(silver, "order_id", "timestamp", "quantity", "total_amount") == [
        (None, at(20), 1, 300_000),
        ("o1", at(5.123456), 2, 200_000),
        ("o2", at(59.999999), 3, 0),
        ("o3", at(60), 1, 500_000),
        ("o4", at(30), 2, 500_000),
        ("o7", None, 1, 100_000),
        ("o8", at(45), -1, -100_000),
    ]


def test_gold_aggregates_by_minute_and_province(silver):
    assert values(windowed_sales(silver)) == [
        (at(0), at(60), "central", "Đà Nẵng", 300_000, 1),
        (at(0), at(60), "north", "Hà Nội", 200_000, 5),
        (at(0), at(60), "south", "Cần Thơ", 400_000, 1),
        (at(60), at(120), "north", "Hà Nội", 500_000, 1),
    ]


def test_average_order_value_uses_orders_not_gold_rows(silver):
    assert values(dashboard.average_order_value(silver)) == [
        (6, 1_400_000, 1_400_000 / 6)
    ]
    assert values(dashboard.kpis(windowed_sales(silver))) == [(1_400_000, 8, 3)]


def test_order_requests_are_enriched_and_aggregated(spark, tmp_path):
    folder = write_empty_dataset(tmp_path)
    orders = [
        ("a", 10, "c", "p", 2),
        ("a", 10, "c", "p", 2),
        ("b", 20, "c", "new", None),
        ("c", 30, "nobody", "p", 1),
    ]
    requests = [
        (order_id, at(seconds), *rest, "cash", None)
        for order_id, seconds, *rest in [*orders, ("d", 120, "c", "p", 1)]
    ]
    write_parquet(tmp_path / "order_requests.parquet", ORDER_REQUEST_SCHEMA, requests)
    write_parquet(
        tmp_path / "dim_customers.parquet",
        CUSTOMER_DIMENSION_SCHEMA,
        [{"line_no": 1, "customer_id": "c"} | SOUTH],
    )
    write_parquet(
        tmp_path / "dim_products.parquet",
        PRODUCT_DIMENSION_SCHEMA,
        [(2, "p", "", "", 9), (1, "p", "", "", 70)],
    )
    assert values(requests_to_gold(spark, folder)) == [
        (at(0), at(60), *SOUTH.values(), 140, 3)
    ]


def test_strict_parsing_raises_on_invalid_timestamp(spark):
    bronze_df = make_df(
        spark, BRONZE_SCHEMA, [make_bronze_row(1, "a", timestamp="soon")]
    )
    with pytest.raises(PySparkException, match="unreadable order time: soon"):
        parse_event_time(bronze_df, strict=True).collect()


def test_read_only_query_allows_select_and_rejects_writes(spark, silver):
    register_views(silver=silver)
    assert values(
        run_read_only_query(
            spark,
            "WITH n AS (SELECT count(*) FROM silver) SELECT * FROM n -- orders\n;",
        )
    ) == [7]
    for statement in ("DROP VIEW silver", "INSERT INTO silver SELECT * FROM silver"):
        with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
            run_read_only_query(spark, statement)


def test_silver_deduplicates_across_restarts_and_batch_replay(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    first_batch = [
        make_bronze_row(2, "a"),
        make_bronze_row(1, "a"),
        make_bronze_row(3, None),
        make_bronze_row(4, "hidden", region=None),
    ]
    refine_silver(source.add(*first_batch), lake.silver).awaitTermination()

    second_batch = [
        make_bronze_row(seq, order_id)
        for seq, order_id in enumerate(["a", None, None, "hidden", "b", "b", "c"], 5)
    ]
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        refine_silver(
            source.add(*second_batch), FailAfterWriteTable(spark, lake.silver.path)
        ).awaitTermination()
    refine_silver(
        source.add(make_bronze_row(20, "c"), make_bronze_row(21, "d")), lake.silver
    ).awaitTermination()

    assert values(lake.silver.read(), "ingest_seq", "order_id") == [
        (1, "a"),
        (3, None),
        (9, "b"),
        (11, "c"),
        (21, "d"),
    ]


def test_gold_drops_late_order_only_after_window_closes(spark, lake):
    batches = [{10: 1, 150: 2}, {30: 4, 70: 8}, {130: 16, 240: 32}]
    rows = [
        make_silver_row(batch_id, seconds, total_amount=amount)
        for batch_id, amounts in enumerate(batches)
        for seconds, amount in amounts.items()
    ]
    dropped_by_batch = replay_gold(
        Deliveries(make_df(spark, SILVER_SCHEMA, rows), col("ingest_seq")), lake.gold
    )
    assert dropped_by_batch == {"0": False, "1": True, "2": False}
    assert values(lake.gold.read(), "window_start", "total_sales") == [
        (at(0), 1),
        (at(60), 8),
        (at(120), 18),
    ]


def test_reconcile_restores_dropped_orders_and_stream_resumes(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, SILVER_SCHEMA)

    def run_stream(*orders):
        query = aggregate_gold(source.add(*orders), lake.gold)
        query.awaitTermination()
        return format_progress(query.recentProgress[0])

    def reconcile():
        return values(
            reconcile_gold(source.files.read(), lake.gold).filter("corrected"),
            "region",
            "total_sales",
        )

    assert "2 rows read" in run_stream(make_silver_row(1, 10), make_silver_row(2, 130))
    assert "late orders were dropped" in run_stream(
        make_silver_row(3, 20), make_silver_row(4, 30, **SOUTH)
    )
    assert reconcile() == [("north", 200), ("south", 100)]
    assert "late orders" not in run_stream(
        make_silver_row(5, 140), make_silver_row(6, 240)
    )
    assert reconcile() == []
    assert values(read_gold(lake.gold), "window_start", "total_sales") == [
        (at(0), 100),
        (at(0), 200),
        (at(120), 200),
    ]
    run_stream(make_silver_row(7, 40))
    assert reconcile() == [("north", 300)]
    assert values(get_corrections_table(lake.gold).read(), "region", "total_sales") == [
        ("north", 300),
        ("south", 100),
    ]
    with pytest.raises(ValueError, match="a stream appends"):
        lake.gold.upsert(read_gold(lake.gold), GOLD_KEY)


def test_max_lead_prevents_future_timestamps_from_advancing_watermark(
    spark, lake, tmp_path
):
    orders = [
        make_silver_row(10, 10),
        make_silver_row(11, 86_400),
        make_silver_row(100, 130),
    ]
    stream = FileStreamInput(spark, tmp_path, SILVER_SCHEMA).add(*orders)
    query = aggregate_gold(
        stream, lake.gold, windowing=Windowing(max_lead=timedelta(minutes=5))
    )
    query.awaitTermination()
    assert "1 orders held back" in format_progress(query.recentProgress[0])
    assert values(lake.gold.read(), "window_start") == [at(0)]


def test_streams_and_rebuilds_do_not_overwrite_each_other(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, SILVER_SCHEMA)
    streamed_table = lake.table("streamed")
    rebuilt_table = lake.table("rebuilt")
    aggregate_gold(
        source.add(make_silver_row(1, 10)), streamed_table
    ).awaitTermination()
    with pytest.raises(ValueError, match="a stream feeds"):
        rebuild_gold(source.files.read(), streamed_table)
    rebuild_gold(source.files.read(), rebuilt_table)
    with pytest.raises(ValueError, match="has rows but no progress"):
        aggregate_gold(source.add(), rebuilt_table)


def test_service_processes_new_messages_while_running(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    gold_snapshots = []
    with start_layers(source.add(), lake, "200 milliseconds") as service:
        for offset, payload in enumerate([make_order("a", 10), make_order("b", 130)]):
            source.add(make_message(offset, payload))
            service.catch_up()
            gold_snapshots.append(
                values(lake.gold.read(), "window_start", "total_sales")
            )
    assert gold_snapshots == [[], [(at(0), 100)]]


def test_drain_layers_propagates_layer_failure(spark, lake, tmp_path):
    lake.silver.create(SILVER_SCHEMA)
    with pytest.raises(StreamingQueryException, match="holds"):
        drain_layers(
            FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA).add(
                make_message(0, make_order("a"))
            ),
            lake,
        )
    assert not Path(lake.gold.path).exists()


def test_layer_failure_stops_all_service_queries(spark, lake, tmp_path):
    lake.silver.create(SILVER_SCHEMA)
    service = start_layers(
        FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA).add(
            make_message(0, make_order("a"))
        ),
        lake,
        "200 milliseconds",
    )
    with pytest.raises(StreamingQueryException, match="holds"):
        service.wait()
    assert [query.isActive for query in service.queries] == [False, False, False]

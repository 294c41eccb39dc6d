"""Tests for jobs that track order status changes and corrections, using hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ordertide.models.failure_risk import settled_orders
from ordertide.operators.gold import windowed_sales
from ordertide.reports.delivery import delivery_curve, open_backlog, status_funnel
from ordertide.reports.lateness import gold_freshness
from ordertide.reports.sales import net_revenue
from ordertide.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, StatusLabels
from ordertide.streaming.corrections import get_current_versions, follow_corrections
from ordertide.streaming.guarded import run_with_future_quarantine
from ordertide.streaming.handover import (
    hand_over_to_streaming,
    count_late_orders_since_cutover,
)
from ordertide.streaming.layers import start_from_bronze
from ordertide.streaming.runner import TRIGGER_DRAIN, StreamGroup
from tests.builders import (
    NAN,
    FailAfterWriteTable,
    FileStreamInput,
    at,
    make_bronze_row,
    make_df,
    make_silver_row,
    values,
)

# Custom status labels for a synthetic feed.
CUSTOM_STATUS_LABELS = StatusLabels(
    pending=["new"],
    shipping=["Sent"],
    delivered=["done"],
    cancelled=["void"],
    returned=["back"],
)


def updates(spark, *events):
    """Build a bronze DataFrame from (hours since start, order ID, status[, price]) tuples."""
    rows = (
        make_bronze_row(
            seq,
            order_id,
            ingested_at=at(hours=hours),
            delivery_status=status,
            price=(price or [100])[0],
        )
        for seq, (hours, order_id, status, *price) in enumerate(events)
    )
    return make_df(spark, BRONZE_SCHEMA, rows)


def test_backlog_uses_latest_message_per_order_before_each_hour(spark):
    events = [
        (0.5, "a", "new", 1e30),
        (0.7, "b", "new", 5),
        (0.9, "b", " SENT", 3),
        (2, "a", "done"),
        (3, "b", "void"),
    ]
    backlog_df = open_backlog(
        updates(spark, *events, (23.5, "a", "new", NAN), (48.5, "a", "done")),
        CUSTOM_STATUS_LABELS,
    )
    assert values(backlog_df.drop("region")) == [
        (at(hours=1), "new", 1, 1e30),
        (at(hours=1), "sent", 1, 3),
        (at(hours=2), "new", 1, 1e30),
        (at(hours=2), "sent", 1, 3),
        (at(hours=3), "sent", 1, 3),
        (at(hours=24), "new", 1, 0),
    ]


def test_delivery_curve_counts_failed_and_open_orders_at_risk_until_censored(spark):
    pending_events = [(0, order_id, "new") for order_id in "abcde"]
    terminal_events = [
        (1.9, "a", "done"),
        (2, "b", "void"),
        (3, "b", "done"),
        (4, "c", "done"),
        (4.5, "d", "done"),
    ]
    curve_df = delivery_curve(
        updates(spark, *pending_events, *terminal_events, (5, "never pending", "done")),
        CUSTOM_STATUS_LABELS,
    )
    actual = values(curve_df, "wait_hours", "at_risk", "deliveries", "delivered_share")
    assert actual == [
        (1, 5, 1, pytest.approx(1 / 5)),
        (4, 3, 2, pytest.approx(1 - 4 / 5 / 3)),
    ]


def test_funnel_measures_status_duration_from_first_message(spark):
    events = [
        (0, "a", "new"),
        (0, "b", "new"),
        (1, "a", "new"),
        (2, "a", "sent"),
        (4, "b", "sent"),
        (5, "b", "done"),
    ]
    assert values(status_funnel(updates(spark, *events))) == [
        ("done", None, 1, None, None),
        ("new", "sent", 2, 3 * 3600, 4 * 3600),
        ("sent", None, 1, None, None),
        ("sent", "done", 1, 3600, 3600),
    ]


def test_gold_freshness_measures_delay_until_window_closing_order_arrives(spark):
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        [
            make_silver_row(11, 10),
            make_silver_row(71, 70),
            make_silver_row(150, 125),
            make_silver_row(400, 185),
        ],
    )
    assert values(gold_freshness(silver_df)) == [(at(0), 4, 2, (90 + 280) / 2, 280)]


def test_net_revenue_and_settled_orders_use_custom_status_labels(spark):
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        [
            make_silver_row(seq, 0, delivery_status=status)
            for seq, status in enumerate(["done", "void", "new"])
        ],
    )
    assert values(
        net_revenue(silver_df, updates(spark, (1, "o2", "Back")), CUSTOM_STATUS_LABELS)
    )[0][2:] == (300, 100, 100, 100)
    assert values(
        settled_orders(silver_df, CUSTOM_STATUS_LABELS), "order_id", "failed"
    ) == [("o0", False), ("o1", True)]


def test_superseded_versions_are_retracted_even_after_replay(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    initial_rows = [
        make_bronze_row(1, "mended", price=NAN),
        make_bronze_row(2, "moved", 70),
        make_bronze_row(3, "void", 130),
        make_bronze_row(4, "kept"),
    ]
    follow_corrections(
        source.add(*initial_rows), lake.silver, lake.gold
    ).awaitTermination()
    assert values(lake.gold.read(), "order_count") == [1, 1, 2]

    corrections = [
        make_bronze_row(5, "mended", price=7),
        make_bronze_row(6, "moved", 10**6),
        make_bronze_row(7, "void", 130, delivery_status="Cancelled"),
    ]
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        follow_corrections(
            source.add(*corrections),
            lake.silver,
            FailAfterWriteTable(spark, lake.gold.path),
        ).awaitTermination()
    ignored_rows = [
        make_bronze_row(0, "kept", price=1),
        make_bronze_row(8, "kept", region=None),
    ]
    follow_corrections(
        source.add(*ignored_rows), lake.silver, lake.gold
    ).awaitTermination()
    actual = values(lake.gold.read(), "window_start", "total_sales", "order_count")
    assert actual == [(at(0), 107, 2), (at(999_960), 100, 1)]
    assert values(get_current_versions(lake.silver.read()), "ingest_seq") == [
        4,
        5,
        6,
        7,
    ]


def test_future_dated_order_is_quarantined_without_advancing_watermark(
    spark, lake, tmp_path
):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    week = 7 * 86_400
    first_batch = [
        make_bronze_row(10, "a", 10),
        make_bronze_row(20, "ahead", 9 * week),
        make_bronze_row(30, "at the limit", 630),
    ]
    second_batch = [
        make_bronze_row(week, "late", 20),
        make_bronze_row(week + 1, "a"),
        make_bronze_row(week + 2, "b", week),
    ]

    def add_batches():
        for day, rows in ((1, first_batch), (8, second_batch)):
            source.add(*rows)
            yield date(2024, 1, day)

    for _ in range(2):
        assert values(
            run_with_future_quarantine(source.add(), add_batches(), lake)
        ) == [
            (date(2024, 1, 1), 3, 1, 0, at(570), at(9 * week - 60), 1, 1),
            (date(2024, 1, 8), 2, 0, 1, at(week - 60), at(9 * week - 60), 2, 2),
        ]
    assert values(lake.table("held_orders").read(), "order_id", "ingested_at") == [
        ("ahead", at(20))
    ]


@pytest.mark.parametrize("gold_until", [60, 120])
def test_streaming_cutover_resumes_from_existing_tables_even_if_gold_lags(
    spark, lake, tmp_path, gold_until
):
    source = FileStreamInput(spark, tmp_path, BRONZE_SCHEMA)
    history = [
        make_silver_row(seq, seconds) for seq, seconds in enumerate([10, 70, 130, 190])
    ]
    lake.silver.replace(make_df(spark, SILVER_SCHEMA, history))
    lake.gold.replace(
        windowed_sales(make_df(spark, SILVER_SCHEMA, history[: gold_until // 60]))
    )
    first_batch = [
        make_bronze_row(5, "o2", 140),
        make_bronze_row(6, "late", 80),
        make_bronze_row(7, "open", 125),
    ]
    for batch in (
        first_batch,
        [make_bronze_row(8, "o0"), make_bronze_row(9, "z", 240)],
    ):
        hand_over_to_streaming(lake.silver, lake.gold)
        StreamGroup.chain(start_from_bronze(source.add(*batch), lake), TRIGGER_DRAIN)
    assert values(lake.silver.read(), "order_id") == [
        "late",
        "o0",
        "o1",
        "o2",
        "o3",
        "open",
        "z",
    ]
    assert values(lake.gold.read(), "window_start", "total_sales") == [
        (at(0), 100),
        (at(60), 100),
        (at(120), 200),
    ]
    assert count_late_orders_since_cutover(lake.silver, lake.gold) == 1

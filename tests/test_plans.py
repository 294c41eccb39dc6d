"""Query plan checks for large tables: column pruning, minimal shuffles and partial aggregation."""

import re

import pytest

from ordertide.operators.bronze import parse_orders
from ordertide.operators.gold import GOLD_INPUT_COLUMNS, windowed_sales
from ordertide.operators.silver import clean_orders, drop_incomplete_rows
from ordertide.reports import dashboard, products, quality, sales, topic
from ordertide.sources.shop import Shop


@pytest.fixture(scope="module")
def shop(spark, odd_shop):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Shop(session, odd_shop)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_filter_after_parsing_does_not_reparse_or_shuffle(shop, plan_of):
    parsed_df = parse_orders(shop.topic.read())
    base_plan = plan_of(parsed_df)
    filtered_plan = plan_of(drop_incomplete_rows(parsed_df))
    assert "Exchange" not in filtered_plan
    assert filtered_plan.count("from_json") == base_plan.count("from_json") > 0


def test_silver_partially_deduplicates_before_single_shuffle(shop, plan_of):
    post_shuffle, pre_shuffle = plan_of(clean_orders(shop.bronze.read())).split(
        "Exchange"
    )
    assert "partial_min_by" in pre_shuffle
    assert "Filter" in post_shuffle and "+- Filter" not in pre_shuffle


def test_gold_partially_aggregates_before_single_shuffle(shop, plan_of):
    _, pre_shuffle = plan_of(windowed_sales(shop.silver.read())).split("Exchange")
    assert "partial_sum" in pre_shuffle
    assert "PushedFilters: [IsNotNull(timestamp)]" in pre_shuffle


def test_top_products_by_province_applies_group_limit_before_shuffle(shop, plan_of):
    plan = plan_of(products.top_by_province(shop.silver.read(), shop.products.read()))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize(
    ("report", "table", "columns"),
    [
        (windowed_sales, "silver", set(GOLD_INPUT_COLUMNS)),
        (sales.rollup, "silver", {*GOLD_INPUT_COLUMNS, "customer_id"}),
        (dashboard.average_order_value, "silver", {"timestamp", "total_amount"}),
        (quality.heavy_hitters, "silver", {"customer_id", "product_id"}),
        (topic.offset_gaps, "topic", {"msg_partition", "msg_offset", "broker_time"}),
    ],
)
def test_scan_prunes_unused_columns(shop, plan_of, report, table, columns):
    assert get_scanned_columns(plan_of(report(getattr(shop, table).read()))) == columns

"""Tests for every named query on sample, edge-case and empty datasets.

The edge-case dataset runs with broadcast joins disabled to exercise the code paths used for very large tables.
"""

import json
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ordertide.plans.catalog import load_expected_sql, get_named_queries
from tests.compare import assert_same_table, run_sql
from tests.odd_shop import write_empty_dataset


class QueryResults:
    """Named query results for one data folder, computed concurrently in a background thread pool."""

    def __init__(self, spark, folder, names, executor):
        self.folder = folder
        self._runs = {name: executor.submit(self._run, spark, name) for name in names}

    def table(self, name):
        return self._runs[name].result()[0]

    def plan(self, name):
        return self._runs[name].result()[1]

    def rows(self, name):
        return self.table(name).to_pylist()

    def source(self, table, *non_null_columns):
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [
            row
            for row in rows
            if all(row[column] is not None for column in non_null_columns)
        ]

    def _run(self, spark, name):
        result_df = get_named_queries()[name](spark, self.folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, big_data_spark, data_root, odd_shop, tmp_path_factory):
    datasets = {
        "sample": (spark, str(data_root / "sf0.01")),
        "odd": (big_data_spark, odd_shop),
        "empty": (spark, write_empty_dataset(tmp_path_factory.mktemp("empty_shop"))),
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    names = dict.fromkeys(
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    )
    executor = ThreadPoolExecutor(5)
    yield QueryResults(*datasets[request.param], names, executor)
    executor.shutdown(cancel_futures=True)


def parametrize_query(name):
    return pytest.mark.parametrize("name", [name])


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def split_train_holdout(orders):
    holdout_start = max(
        (order["timestamp"].date() - timedelta(days=6) for order in orders),
        default=None,
    )
    holdout_mask = [order["timestamp"].date() >= holdout_start for order in orders]
    return (
        [
            order
            for order, is_holdout in zip(orders, holdout_mask)
            if is_holdout is select_holdout
        ]
        for select_holdout in (False, True)
    )


@pytest.mark.parametrize("name", load_expected_sql())
def test_result_matches_reference_sql(results, name):
    assert_same_table(
        results.table(name), run_sql(load_expected_sql()[name], results.folder)
    )


@pytest.mark.parametrize("name", get_named_queries())
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_udf(results, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", results.plan(name)
    )


@parametrize_query("topic_to_raw_bronze")
def test_raw_bronze_preserves_payloads(results, name):
    def get_metadata(row):
        return row["msg_partition"], row["msg_offset"], row["topic"], row["broker_time"]

    def decode_payload(value):
        return None if value is None else value.decode(errors="replace")

    expected = Counter(
        (get_metadata(row), decode_payload(row["msg_value"]))
        for row in results.source("order_messages")
    )
    assert (
        Counter((get_metadata(row), row["payload"]) for row in results.rows(name))
        == expected
    )


@parametrize_query("topic_to_archive")
def test_archive_lines_parse_to_source_values(results, name):
    def build_expected_record(payload):
        try:
            value = json.loads((payload or b"").decode())
        except ValueError:
            return False, None, None
        order_id = value.get("order_id") if isinstance(value, dict) else None
        return True, order_id if isinstance(order_id, str) else None, json.dumps(value)

    actual = Counter(
        (
            row["valid"],
            row["order_id"],
            json.dumps(json.loads(row["line"])) if row["valid"] else None,
        )
        for row in results.rows(name)
    )
    assert actual == Counter(
        build_expected_record(row["msg_value"])
        for row in results.source("order_messages")
    )


@parametrize_query("approx_heavy_hitters")
def test_heavy_hitters_include_frequent_ids_and_exclude_rare_ids(results, name):
    orders = results.source("order_history")
    counts = Counter(
        (key_type, order[f"{key_type}_id"])
        for order in orders
        for key_type in ("customer", "product")
    )
    estimates = {
        (row["key_type"], row["key_value"]): row["approx_orders"]
        for row in results.rows(name)
    }
    tolerance = 0.001 * len(orders)
    assert {
        key
        for key, count in counts.items()
        if count >= 2 * tolerance and key[1] is not None
    } <= set(estimates)
    assert all(key[1] is not None and counts[key] >= tolerance for key in estimates)
    assert all(
        abs(estimate - counts[key]) <= tolerance for key, estimate in estimates.items()
    )


@parametrize_query("approx_distinct_customers")
def test_distinct_customer_estimates_are_within_tolerance(results, name):
    customer_ids = defaultdict(list)
    for order in results.source("order_history", "timestamp", "customer_id"):
        day = order["timestamp"].date()
        for grain, start in {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "all": None,
        }.items():
            customer_ids[order["region"], grain, start].append(order["customer_id"])
    actual = {
        (row["region"], row["grain"], row["period_start"]): row
        for row in results.rows(name)
    }
    assert {key: row["order_count"] for key, row in actual.items()} == {
        key: len(ids) for key, ids in customer_ids.items()
    }
    assert all(
        is_within_tolerance(row["approx_customers"], len(set(customer_ids[key])))
        for key, row in actual.items()
    )


@parametrize_query("approx_order_value_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(results, name):
    amounts = defaultdict(list)
    for order in results.source("order_history", "timestamp"):
        if math.isfinite(order["total_amount"]):
            amounts[order["region"], order["category"]].append(order["total_amount"])
    assert len(results.rows(name)) == len(amounts)
    for row in results.rows(name):
        group, size = (
            sorted(amounts[row["region"], row["category"]]),
            row["order_count"],
        )
        assert size == len(group)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            candidates = [
                amount
                for rank, amount in enumerate(group, 1)
                if abs(rank - quantile * size) <= 0.002 * size + 1
            ]
            assert row[column] in candidates


@parametrize_query("stream_active_customers")
def test_active_customer_estimates_are_within_tolerance(results, name):
    orders = results.source("order_history", "timestamp")
    orders_by_hour = defaultdict(list)
    max_event_time = max((order["timestamp"] for order in orders), default=None)
    for order in orders:
        hour = order["timestamp"].replace(minute=0, second=0, microsecond=0)
        if hour + timedelta(minutes=61) <= max_event_time:
            orders_by_hour[hour].append(order)
    assert len(results.rows(name)) == len(orders_by_hour)
    for row in results.rows(name):
        hour = orders_by_hour[row["window_start"]]
        assert row["order_count"] == len(hour)
        assert is_within_tolerance(
            row["approx_customers"],
            len({order["customer_id"] for order in hour} - {None}),
        )
        assert is_within_tolerance(
            row["approx_provinces"], len({order["city_province"] for order in hour})
        )


@parametrize_query("province_sales_forecast")
def test_weekly_forecast_covers_every_hour_of_every_known_province(results, name):
    orders = [
        order
        for order in results.source("order_history", "timestamp")
        if math.isfinite(order["total_amount"])
    ]
    training, holdout = split_train_holdout(orders)
    actual_sales = Counter()
    for order in holdout:
        hour = order["timestamp"].replace(minute=0, second=0, microsecond=0)
        actual_sales[order["region"], order["city_province"], hour] += order[
            "total_amount"
        ]
    forecasts = {
        (row["region"], row["city_province"], row["hour_start"]): row
        for row in results.rows(name)
    }
    assert Counter(key[:2] for key in forecasts) == {
        (order["region"], order["city_province"]): 168 for order in training
    }
    assert all(
        math.isclose(row["actual_sales"], actual_sales[key])
        for key, row in forecasts.items()
    )
    assert all(0 <= row["forecast_sales"] < math.inf for row in forecasts.values())


@parametrize_query("stream_live_sales_forecast")
def test_live_forecasts_cover_15_minutes_from_issue_time(results, name):
    horizons = defaultdict(list)
    for row in results.rows(name):
        horizons[row["issued_at"], row["region"], row["city_province"]].append(
            row["window_start"] - row["issued_at"]
        )
        assert 0 <= row["forecast_sales"] < math.inf
    assert bool(horizons) == bool(results.source("order_history"))
    assert all(
        sorted(offsets) == [timedelta(minutes=minute) for minute in range(15)]
        for offsets in horizons.values()
    )


@parametrize_query("order_failure_risk")
def test_every_settled_holdout_order_has_risk_score(results, name):
    outcomes = {"delivered": False, "cancelled": True, "returned": True}
    orders = results.source("order_history", "timestamp", "delivery_status")
    labels = {
        order["ingest_seq"]: outcomes.get(order["delivery_status"].strip(" ").lower())
        for order in orders
    }
    _, holdout = split_train_holdout(
        [order for order in orders if labels[order["ingest_seq"]] is not None]
    )
    expected = sorted(
        (order["ingest_seq"], labels[order["ingest_seq"]]) for order in holdout
    )
    assert (
        sorted((row["ingest_seq"], row["failed"]) for row in results.rows(name))
        == expected
    )
    assert all(0 <= row["risk"] <= 1 for row in results.rows(name))


@parametrize_query("customer_segments")
def test_every_customer_gets_one_of_five_segments(results, name):
    orders = results.source("order_history", "timestamp", "customer_id")
    counts = Counter(
        order["customer_id"] for order in orders if math.isfinite(order["total_amount"])
    )
    assert sorted(
        (row["customer_id"], row["order_count"]) for row in results.rows(name)
    ) == sorted(counts.items())
    assert {row["segment"] for row in results.rows(name)} <= set(range(5))


@parametrize_query("product_recommendations")
def test_every_customer_gets_up_to_five_unpurchased_products(results, name):
    training, _ = split_train_holdout(
        results.source("order_history", "timestamp", "customer_id", "product_id")
    )
    catalogue = {order["product_id"] for order in training}
    purchased = defaultdict(set)
    recommended = defaultdict(dict)
    for order in training:
        purchased[order["customer_id"]].add(order["product_id"])
    for row in results.rows(name):
        recommended[row["customer_id"]][row["product_id"]] = row["rank_no"]
    assert set(recommended) <= set(purchased)
    for customer, products in purchased.items():
        assert set(recommended[customer]) <= catalogue - products
        assert sorted(recommended[customer].values()) == list(
            range(1, min(5, len(catalogue - products)) + 1)
        )


@parametrize_query("archive_message_index")
def test_valid_messages_are_indexed_once_with_contiguous_line_numbers(results, name):
    def is_valid(payload):
        try:
            return bool([json.loads((payload or b"").decode())])
        except ValueError:
            return False

    expected = [
        (row["msg_partition"], row["msg_offset"])
        for row in results.source("order_messages")
        if is_valid(row["msg_value"])
    ]
    assert sorted(
        (row["msg_partition"], row["msg_offset"]) for row in results.rows(name)
    ) == sorted(expected)
    lines_by_file = defaultdict(list)
    for row in sorted(
        results.rows(name), key=lambda row: (row["msg_partition"], row["msg_offset"])
    ):
        lines_by_file[row["file_name"]].append(row["line_no"])
    assert all(
        numbers == list(range(1, min(len(numbers), 100) + 1))
        for numbers in lines_by_file.values()
    )


@parametrize_query("sales_star_schema")
def test_sales_facts_join_to_first_dimension_record_per_id(results, name):
    def get_first_records_by_key(table, key):
        return {
            row[key]: row
            for row in sorted(
                results.source(table, key), key=lambda row: -row["line_no"]
            )
        }

    customers = get_first_records_by_key("dim_customers", "customer_id")
    products = get_first_records_by_key("dim_products", "product_id")
    orders = {row["ingest_seq"]: row for row in results.source("order_history")}
    facts = results.rows(name)
    assert sorted(fact["ingest_seq"] for fact in facts) == sorted(orders)
    for fact in facts:
        order, product = orders[fact["ingest_seq"]], products.get(
            fact["product_id"], {}
        )
        assert all(
            fact[column] == order[column]
            for column in ("customer_id", "product_id", "region", "city_province")
        )
        assert fact["home_province"] == customers.get(order["customer_id"], {}).get(
            "city_province"
        )
        assert (fact["product_name"], fact["list_price"]) == (
            product.get("product_name"),
            product.get("price"),
        )
    natural_keys = {
        "customer": ["customer_id"],
        "product": ["product_id"],
        "place": ["region", "city_province"],
    }
    for dimension, key_columns in natural_keys.items():
        key_pairs = {
            (fact[f"{dimension}_key"], tuple(fact[column] for column in key_columns))
            for fact in facts
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs).keys() - {None})
            == len({natural_key for _, natural_key in key_pairs})
        )


@parametrize_query("customer_erasure")
def test_erasure_removes_only_requested_customers(results, name):
    customers = results.source("dim_customers")
    erasure_requests = [
        row
        for row in customers
        if (row["email"] or "").lower().strip(" ").endswith("@mail.invalid")
    ]
    erased_ids = {row["customer_id"] for row in erasure_requests} - {None}
    records = [
        ("customers", None, row["line_no"], row["customer_id"])
        for row in customers
        if row["customer_id"] not in erased_ids
    ]
    for store, table in {"bronze": "bronze_orders", "silver": "order_history"}.items():
        records += [
            (store, None, row["ingest_seq"], row["customer_id"])
            for row in results.source(table)
        ]
    for row in results.source("archive_lines"):
        payload = json.loads(row["line"])
        customer_id = payload.get("customer_id") if isinstance(payload, dict) else None
        records.append(
            (
                "archive",
                row["file_name"],
                row["line_no"],
                customer_id if isinstance(customer_id, str) else None,
            )
        )
    expected = Counter(
        (
            *location,
            None if customer_id in erased_ids else customer_id,
            customer_id in erased_ids,
        )
        for *location, customer_id in records
    )
    assert Counter(tuple(row.values()) for row in results.rows(name)) == expected

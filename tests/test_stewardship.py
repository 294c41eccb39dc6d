"""Tests for retention, the star schema and erasure across multiple runs. All customer data is synthetic."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ordertide.functions.times import DAY, HOUR
from ordertide.jobs.erasure import (
    CustomerDataStores,
    customer_references,
    erase_customers,
)
from ordertide.jobs.retention import apply_gold_retention
from ordertide.jobs.warehouse import check_foreign_keys, publish_star_schema, read_sales
from ordertide.operators import joins
from ordertide.operators.frequent import hot_keys
from ordertide.operators.gold import windowed_sales
from ordertide.schemas import (
    BRONZE_SCHEMA,
    CUSTOMER_DIMENSION_SCHEMA,
    PRODUCT_DIMENSION_SCHEMA,
    SILVER_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from ordertide.sources.lake import Lake
from ordertide.sources.tables import CheckFailedError, ParquetTable
from tests.builders import at, make_bronze_row, make_df, make_silver_row, values

# Archive lines before and after erasing customer c1. None means the line must stay unchanged.
ERASURE_CASES = {
    '{"customer_id": "c1", "price": 1.50}': '{"customer_id": null, "price": 1.50}',
    '[{"a": {"customer_id" :"c1"}}, {"customer_id": "c2"}]': '[{"a": {"customer_id" :null}}, {"customer_id": "c2"}]',
    r'{"customer\u005Fid": "\u00631", "customer_id": 5}': r'{"customer\u005Fid": null, "customer_id": 5}',
    r'{"note": "\"customer_id\": \"c1\"", "x\"customer_id": "c1", "Customer_id": "c1"}': None,
    '["customer_id", "c1"]': None,
    '{"customer_id": "c1"': None,
}


def test_retention_rolls_up_old_hourly_rows_to_daily(spark, lake):
    event_seconds = [10, 70, HOUR, 2 * DAY, 2 * DAY + 60, 3 * DAY]
    lake.gold.replace(
        windowed_sales(
            make_df(
                spark,
                SILVER_SCHEMA,
                [make_silver_row(*event) for event in enumerate(event_seconds)],
            )
        )
    )

    def run_retention(*retention_days):
        apply_gold_retention(lake.gold, *retention_days)
        return values(
            lake.gold.read(), "window_start", "grain", "minute_rows", "total_sales"
        )

    recent_rows = [(at(days=2), "hour", 2, 200), (at(days=3), "minute", 1, 100)]
    assert run_retention(1, 4) == [
        (at(0), "hour", 2, 200),
        (at(hours=1), "hour", 1, 100),
        *recent_rows,
    ]
    assert (
        run_retention(1, 3)
        == run_retention(9, 9)
        == [(at(0), "day", 3, 300), *recent_rows]
    )


def test_surrogate_keys_are_stable_when_dimension_members_change(spark, lake):
    def publish(*customer_ids):
        silver_df = make_df(
            spark,
            SILVER_SCHEMA,
            [
                make_silver_row(seq, 0, customer_id=customer_id)
                for seq, customer_id in enumerate(customer_ids)
            ],
        )
        publish_star_schema(
            silver_df,
            make_df(spark, CUSTOMER_DIMENSION_SCHEMA, []),
            make_df(spark, PRODUCT_DIMENSION_SCHEMA, []),
            lake,
        )
        return dict(values(read_sales(lake), "customer_id", "customer_key"))

    assert publish("m", None, "z") == {None: 1, "m": 2, "z": 3}
    assert publish("a", None, "z") == {None: 1, "a": 4, "z": 3}
    with pytest.raises(CheckFailedError, match="place_key 9 finds 0 members"):
        check_foreign_keys(
            lake.table("fact_sales").read().withColumn("place_key", lit(9)), lake
        )


def test_erasure_removes_nested_ids_and_deletes_only_versions_it_replaced(spark, lake):
    stores = CustomerDataStores(*map(lake.table, CustomerDataStores._fields))
    requests_df = make_df(spark, "customer_id string", [("c1",), (None,)])
    stores.customers.replace(
        make_df(
            spark,
            CUSTOMER_DIMENSION_SCHEMA,
            [{"customer_id": customer_id} for customer_id in ("c1", "c1", "C1", None)],
        )
    )
    stores.bronze.replace(
        make_df(
            spark,
            BRONZE_SCHEMA,
            [make_bronze_row(1, "a"), make_bronze_row(2, "b", customer_id="c2")],
        )
    )
    stores.silver.replace(make_df(spark, SILVER_SCHEMA, [make_silver_row(1, 0)]))
    stores.archive.replace(
        make_df(
            spark,
            TEXT_LINE_SCHEMA,
            [("f", *numbered_line) for numbered_line in enumerate(ERASURE_CASES)],
        )
    )
    old_version_path = shutil.copytree(
        f"{stores.silver.path}/version=00000001",
        f"{stores.silver.path}/version=00000000",
    )

    for expected_counts in ([1, 1, 3], [0, 0, 0]):
        result = erase_customers(requests_df, stores)
        assert [df.count() for df in result.changed.values()] == expected_counts
        assert (values(result.unreadable_lines), result.earlier_copies) == (
            [("f", 5)],
            [old_version_path],
        )
    assert [values(table.read(), "customer_id") for table in stores[:3]] == [
        [None, "C1"],
        [None, "c2"],
        [None],
    ]
    lines = [line for _, line in values(stores.archive.read(), "line_no", "line")]
    assert lines == [
        redacted or original for original, redacted in ERASURE_CASES.items()
    ]
    assert sorted(path.name[-1] for path in Path(lake.root).glob("*/version=*")) == [
        "0",
        "2",
        "2",
        "2",
        "2",
    ]


def create_edge_case_stores(spark, folder):
    """Return erasure requests for customer c1 and stores with null and duplicate customer IDs and row keys."""
    stores = CustomerDataStores(
        *map(Lake(spark, str(folder)).table, CustomerDataStores._fields)
    )
    customers = [
        {"line_no": line_no, "customer_id": customer_id}
        for line_no, customer_id in enumerate(["c1", "c1", "", None])
    ]
    stores.customers.replace(make_df(spark, CUSTOMER_DIMENSION_SCHEMA, customers))
    orders = [(1, "c1"), (2, None), (3, "c2"), (3, "c2"), (None, "c1")]
    stores.bronze.replace(
        make_df(
            spark,
            BRONZE_SCHEMA,
            [
                {"ingest_seq": seq, "customer_id": customer_id}
                for seq, customer_id in orders
            ],
        )
    )
    stores.silver.replace(
        make_df(
            spark,
            SILVER_SCHEMA,
            [make_silver_row(1, 0, customer_id="c2"), make_silver_row(2, 0)],
        )
    )
    lines = [
        ("f", 1, '{"customer_id": "c1"}'),
        (None, 1, '{"customer_id": "c2"}'),
        ("f", 2, None),
        ("f", 3, ""),
    ]
    stores.archive.replace(make_df(spark, TEXT_LINE_SCHEMA, lines))
    return make_df(spark, "customer_id string", [("c1",), ("c1",), (None,)]), stores


@pytest.mark.parametrize("session", ["spark", "big_data_spark"])
def test_erased_rows_are_flagged_despite_null_and_duplicate_keys(
    request, session, tmp_path
):
    requests_df, stores = create_edge_case_stores(
        request.getfixturevalue(session), tmp_path
    )
    result = erase_customers(requests_df, stores)
    assert values(result.unreadable_lines) == [("f", 2), ("f", 3)]
    assert values(customer_references(stores, result)) == [
        ("archive", None, 1, "c2", False),
        ("archive", "f", 1, None, True),
        ("archive", "f", 2, None, False),
        ("archive", "f", 3, None, False),
        ("bronze", None, None, None, True),
        ("bronze", None, 1, None, True),
        ("bronze", None, 2, None, False),
        ("bronze", None, 3, "c2", False),
        ("bronze", None, 3, "c2", False),
        ("customers", None, 2, "", False),
        ("customers", None, 3, None, False),
        ("silver", None, 1, "c2", False),
        ("silver", None, 2, None, True),
    ]


def test_erasure_scans_each_store_for_hot_keys_once(
    big_data_spark, tmp_path, monkeypatch
):
    requests_df, stores = create_edge_case_stores(big_data_spark, tmp_path)
    scan_counts = Counter()

    def spy_hot_keys(df, keys):
        scan_counts.update(
            name
            for name, table in stores._asdict().items()
            if table.path in str(df.inputFiles())
        )
        return hot_keys(df, keys)

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    erase_customers(requests_df, stores)
    # For the archive, hot key detection runs on the parsed customer references, not the raw lines.
    assert scan_counts == {"customers": 1, "bronze": 1, "silver": 1}


@pytest.mark.parametrize("name", CustomerDataStores._fields)
def test_incompletely_erased_store_is_not_published(big_data_spark, tmp_path, name):
    class StaleWriteTable(ParquetTable):
        def replace(self, df, check=None):
            super().replace(self.read(), check)

    requests_df, stores = create_edge_case_stores(big_data_spark, tmp_path)
    faulty_table = StaleWriteTable(big_data_spark, getattr(stores, name).path)
    with pytest.raises(CheckFailedError, match=f"{name} would still hold"):
        erase_customers(requests_df, stores._replace(**{name: faulty_table}))
    assert len(list(Path(faulty_table.path).glob("version=*"))) == 1


def test_requested_id_in_archive_line_with_null_key_fails_validation(spark, tmp_path):
    requests_df, stores = create_edge_case_stores(spark, tmp_path)
    stores.archive.append(
        make_df(spark, TEXT_LINE_SCHEMA, [(None, 2, '{"customer_id": "c1"}')])
    )
    with pytest.raises(CheckFailedError, match="archive would still hold"):
        erase_customers(requests_df, stores)

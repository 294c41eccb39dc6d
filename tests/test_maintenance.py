"""Tests for load, merge and rebuild jobs, covering rejected records and idempotency."""

import re

import pytest
from pyspark.sql.functions import lit

from ordertide.functions.times import DAY
from ordertide.jobs import dimensions, merge, rebuild
from ordertide.operators.gold import windowed_sales
from ordertide.schemas import (
    BRONZE_SCHEMA,
    CUSTOMER_SCHEMA,
    CUSTOMER_DIMENSION_SCHEMA,
    PRODUCT_SCHEMA,
    SILVER_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from ordertide.sources.dimensions import read_dimension
from ordertide.sources.lines import read_lines
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import CheckFailedError
from tests.builders import (
    NAN,
    FailAfterWriteTable,
    at,
    make_bronze_row,
    make_df,
    make_silver_row,
    values,
)


def export(spark, *lines):
    return make_df(
        spark,
        TEXT_LINE_SCHEMA,
        [("export.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{line_no}\r\n" for line_no in range(1, 201))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    expected = [f"{name}{line_no}" for name in "ab" for line_no in range(1, 201)]
    global_df, per_file_df = (
        read_lines(session, str(tmp_path), across_files)
        for across_files in (True, False)
    )
    assert values(global_df, "line_no", "line") == list(enumerate(expected, 1))
    assert all(
        line[1:] == str(line_no)
        for line_no, line in values(per_file_df, "line_no", "line")
    )


def test_csv_parsing_preserves_quotes_spaces_and_leading_zeros(spark, tmp_path):
    # A synthetic customer in a file that starts with a byte order mark (BOM).
    path = tmp_path / "customers.csv"
    path.write_text(
        ",".join(CUSTOMER_SCHEMA.names)
        + '\n#1," Bình ""Bé"", Jr",, 0912 ,north,Hà Nội,21.5,\n',
        "utf-8-sig",
    )
    actual = values(read_dimension(spark, str(path), CUSTOMER_SCHEMA))
    assert actual == [
        (2, "#1", ' Bình "Bé", Jr', None, " 0912 ", "north", "Hà Nội", 21.5, None)
    ]


def test_each_line_is_loaded_skipped_or_rejected_with_file_and_line_number(spark, lake):
    lines = [
        ",".join(PRODUCT_SCHEMA.names),
        "",
        "p1,Phone,,9.99",
        "p1,Later,x,1",
        ",No id,x,1",
        'p2,A,x,"1,000"',
        "p3,B",
        " ",
    ]
    dimensions.load_products(
        export(spark, *lines), lake.table("products"), lake.table("bad")
    )
    assert values(lake.table("products").read()) == [("p1", "Phone", None, 9, 3)]
    reasons = {5: "no_product_id", 6: "bad_price", 7: "field_count", 8: "field_count"}
    assert values(lake.table("bad").read()) == [
        ("export.csv", line_no, lines[line_no - 1], reason)
        for line_no, reason in reasons.items()
    ]


def test_oversized_line_does_not_fail_load(spark, lake):
    # Synthetic lines, deliberately corrupted.
    commas = "," * 30_000
    lines_df = export(spark, f"p1{commas}", f'p2,"{commas}","""\0",1')
    dimensions.load_products(lines_df, lake.table("products"), lake.table("bad"))
    assert values(lake.table("products").read()) == [("p2", commas, '"\0', 1, 2)]
    assert values(lake.table("bad").read(), "line", "reason") == [
        (f"p1{commas}", "field_count")
    ]


def test_merge_customers_is_idempotent(spark, lake):
    table = lake.table("customers")
    existing_rows = [
        {"line_no": 1, "customer_id": "kept"},
        {"line_no": 2, "customer_id": "moved", "region": "north"},
    ]
    dimensions.init_customer_dimension(
        make_df(spark, CUSTOMER_DIMENSION_SCHEMA, existing_rows), table
    )
    lines_df = export(spark, "moved,,,,,,,", "new,,,,,,,")
    first_result = values(
        dimensions.merge_customers(lines_df, table), "customer_id", "region", "action"
    )
    assert first_result == [
        ("kept", None, "unchanged"),
        ("moved", None, "updated"),
        ("new", None, "inserted"),
    ]
    assert values(table.read(), "customer_id", "region") == [
        row[:2] for row in first_result
    ]
    assert (
        values(dimensions.merge_customers(lines_df, table), "action")
        == ["unchanged"] * 3
    )


def test_merge_orders_counts_late_orders_once_across_retries(spark, lake):
    lake.silver.replace(
        make_df(
            spark,
            SILVER_SCHEMA,
            [make_silver_row(1, 10), make_silver_row(2, 70, order_id=None)],
        )
    )
    rebuild.rebuild_gold(lake.silver.read(), lake.gold)
    batch_df = make_df(
        spark,
        BRONZE_SCHEMA,
        [
            make_bronze_row(0, "o1"),
            make_bronze_row(1, None),
            make_bronze_row(2, "a"),
            make_bronze_row(3, "b", 130),
        ],
    )

    with pytest.raises(ConnectionError):
        merge.merge_orders(
            batch_df, lake.silver, FailAfterWriteTable(spark, lake.gold.path)
        )
    for expected_counts in ([1, 0, 1], [0, 0, 0]):
        merged_windows = values(
            merge.merge_orders(batch_df, lake.silver, lake.gold),
            "window_start",
            "added_orders",
        )
        assert [count for _, count in merged_windows] == expected_counts
    assert (
        values(merge.merge_into_silver(batch_df, lake.silver).filter("inserted")) == []
    )
    assert values(lake.gold.read(), "window_start", "total_sales") == [
        (at(0), 200),
        (at(60), 100),
        (at(120), 100),
    ]
    assert values(lake.gold.read()) == values(windowed_sales(lake.silver.read()))


def test_successive_merges_accumulate_in_same_window(spark, lake):
    lake.silver.replace(make_df(spark, SILVER_SCHEMA, [make_silver_row(1, 10)]))
    rebuild.rebuild_gold(lake.silver.read(), lake.gold)
    for order_id in "ab":
        merge.merge_orders(
            make_df(spark, BRONZE_SCHEMA, [make_bronze_row(2, order_id, 20)]),
            lake.silver,
            lake.gold,
        )
    assert values(lake.gold.read(), "total_sales") == [300]


def test_recompute_pushes_down_filters_for_affected_dates(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    silver_df = materialize(
        make_df(
            session,
            SILVER_SCHEMA,
            [make_silver_row(day, day * DAY) for day in range(9)],
        )
    )
    recomputed_df = merge.recompute_affected_windows(
        silver_df.filter("ingest_seq IN (1, 2, 7)"), silver_df, "1 minute"
    )
    recomputed_df.explain()
    pushed_bounds = re.findall(
        r"(?:GreaterThanOrEqual|LessThan)\(timestamp,2024-01-0(\d)",
        capsys.readouterr().out,
    )
    assert pushed_bounds == ["2", "4", "8", "9"]
    assert values(recomputed_df, "total_sales") == [200] * 3


def test_infinite_coordinate_is_rejected(spark, lake):
    dimensions.load_customers(
        export(spark, "c1,,,,,,1e999,1e2"), lake.table("customers"), lake.table("bad")
    )
    assert values(lake.table("bad").read(), "reason") == ["bad_latitude"]


def test_merge_and_reconcile_preserve_window_duration(spark, lake):
    lake.silver.replace(make_df(spark, SILVER_SCHEMA, [make_silver_row(1, 10)]))
    rebuild.rebuild_gold(lake.silver.read(), lake.gold, "1 hour")
    merge.merge_orders(
        make_df(spark, BRONZE_SCHEMA, [make_bronze_row(2, "a", 600)]),
        lake.silver,
        lake.gold,
    )
    assert values(lake.gold.read(), "window_end", "total_sales") == [(at(hours=1), 200)]

    lake.silver.append(make_df(spark, SILVER_SCHEMA, [make_silver_row(3, 1200)]))
    merge.reconcile_gold(lake.silver.read(), lake.gold)
    assert values(lake.gold.read(), "window_end", "total_sales") == [(at(hours=1), 300)]


def test_rebuild_checks_detect_duplicate_ids_and_mismatched_totals(spark):
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        [make_silver_row(1, 0, order_id=None), make_silver_row(2, 90, order_id=None)],
    )
    with pytest.raises(CheckFailedError, match="more than once"):
        rebuild.check_unique_orders(silver_df)
    for column, wrong_total in [
        ("total_sales", 100.01),
        ("total_sales", NAN),
        ("total_items", 2),
    ]:
        with pytest.raises(CheckFailedError, match="but silver has"):
            rebuild.check_gold_totals(
                windowed_sales(silver_df).withColumn(column, lit(wrong_total)),
                silver_df,
            )

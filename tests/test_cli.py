"""End-to-end CLI tests, from CSV files and order requests to the dashboard and archive recovery."""

import json
import shlex
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordertide.cli import build_parser, options, run
from ordertide.cli.answers import REPORTS, TOPIC_REPORTS
from ordertide.cli.feeds import LIVE_TABLES
from ordertide.schemas import (
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_REQUEST_SCHEMA,
    PRODUCT_SCHEMA,
)
from ordertide.sources.lake import Lake
from tests.builders import at, make_message, make_order, values, write_parquet


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Create a folder with two synthetic CSV files and three order requests."""
    folder = tmp_path_factory.mktemp("cli")
    (folder / "customers.csv").write_text(
        ",".join(CUSTOMER_SCHEMA.names) + "\nc1,An,,,north,Hà Nội,21.5,105.5\n", "utf-8"
    )
    (folder / "products.csv").write_text(
        ",".join(PRODUCT_SCHEMA.names) + "\np1,Phone,phones,100\n"
    )
    orders = [
        (f"o{seconds}", at(seconds), "c1", "p1", 2, "cash", "pending")
        for seconds in (10, 20, 200)
    ]
    write_parquet(folder / "orders.parquet", ORDER_REQUEST_SCHEMA, orders)
    return folder


@pytest.fixture(scope="module")
def ordertide(spark, home):
    """Publish the sample orders to `~/topic` and return a CLI runner that expands `~` to `home`."""

    def run_commands(*commands):
        for command in commands:
            run(spark, shlex.split(command.replace("~", str(home))))

    run_commands(
        "load-products --export ~/products.csv --lake ~/shop",
        "publish --orders ~/orders.parquet --customers ~/customers.csv --products ~/shop/products --topic ~/topic",
    )
    return run_commands


@pytest.fixture(scope="module")
def shop_lake(spark, home, ordertide):
    """Return the `~/shop` lake with its dimensions, medallion layers and dead-letter table."""
    ordertide(
        "load-customers --export ~/customers.csv --lake ~/shop",
        "drain --topic ~/topic --lake ~/shop",
        "validate --topic ~/topic --lake ~/shop",
    )
    return Lake(spark, str(home / "shop"))


def run_commands_concurrently(ordertide, *commands):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ordertide, commands))


def test_all_reports_run_on_streamed_lake(spark, home, ordertide, shop_lake):
    run_commands_concurrently(
        ordertide,
        *(f"report {name} --lake ~/shop --output ~/reports/{name}" for name in REPORTS),
        *(
            f"inspect-topic {name} --topic ~/topic --output ~/reports/{name}"
            for name in TOPIC_REPORTS
        ),
    )
    assert values(
        spark.read.parquet(f"{home}/reports/top_products"),
        "product_name",
        "total_sales",
    ) == [("Phone", 600)]
    assert (
        values(spark.read.parquet(f"{home}/reports/schema_drift"), "message_count")
        == [3] * 14
    )


def test_all_live_tables_update_from_streamed_lake(ordertide, shop_lake):
    dimension_args = "--customers ~/shop/customers --products ~/products.csv"
    run_commands_concurrently(
        ordertide,
        *(f"live {name} --lake ~/shop" for name in LIVE_TABLES),
        "forecast --lake ~/shop",
        "corrections --lake ~/shop --status cancelled=void,annulled",
        "dedup --orders ~/orders.parquet --table ~/shop/orders --horizon 5",
        f"category-sales --orders ~/orders.parquet {dimension_args} --table ~/shop/category_sales",
    )
    assert values(shop_lake.table("net_gold").read(), "total_sales") == [200, 400]
    assert values(shop_lake.table("sliding_sales").read(), "total_sales") == [400, 400]
    assert values(
        shop_lake.table("category_sales").read(), "category", "total_sales"
    ) == [("phones", 400)]
    assert [
        shop_lake.table(name).read().count()
        for name in ("status_log", "orders", "forecasts")
    ] == [3, 3, 15]


def test_model_jobs_train_on_lake_and_write_results(ordertide, shop_lake):
    jobs = ("forecast-week", "assess-risks", "recommend", "segment")
    run_commands_concurrently(ordertide, *(f"{job} --lake ~/shop" for job in jobs))
    expected_counts = {
        "week_forecast": 168,
        "risks": 3,
        "recommendations": 0,
        "segments": 1,
    }
    assert {
        name: shop_lake.table(name).read().count() for name in expected_counts
    } == expected_counts


def test_streamed_gold_is_reconciled_in_place_and_rebuilt_into_another_lake(
    spark, home, ordertide, shop_lake
):
    ordertide(
        "reconcile-gold --lake ~/shop --since 2024-01-01",
        "rebuild-gold --lake ~/shop --into ~/rebuilt",
    )
    assert values(shop_lake.gold.read(), "total_sales") == [400]
    assert values(Lake(spark, str(home / "rebuilt")).gold.read(), "total_sales") == [
        200,
        400,
    ]


def test_per_layer_commands_populate_dashboard(spark, home, ordertide, capsys):
    ordertide(
        "bronze --topic ~/topic --table ~/lake/bronze --checkpoint ~/progress --raw",
        "silver --bronze ~/lake/bronze --table ~/lake/silver",
        "gold --silver ~/lake/silver --table ~/lake/gold",
        "dashboard --lake ~/lake",
        "live daily_totals --lake ~/lake",
        "sql 'SELECT city_province, total_sales FROM gold' --lake ~/lake",
    )
    lake = Lake(spark, str(home / "lake"))
    assert ("average_order_value", "all", 200) in values(lake.table("dashboard").read())
    assert values(lake.table("daily_totals").read(), "total_sales") == [600]
    assert "400.0" in capsys.readouterr().out
    assert (home / "progress" / "offsets").is_dir()


def test_bronze_contains_accepted_and_rescued_orders(spark, home, ordertide):
    payloads = [
        make_order("good"),
        make_order("quoted", price="250"),
        make_order("lost", price="free"),
    ]
    write_parquet(
        home / "mixed.parquet",
        MESSAGE_SCHEMA,
        [make_message(*entry) for entry in enumerate(payloads)],
    )
    ordertide(
        "validate --topic ~/mixed.parquet --lake ~/checked",
        "bronze --topic ~/checked/accepted --table ~/checked/bronze",
        *["rescue --lake ~/checked"] * 2,
    )
    bronze = Lake(spark, str(home / "checked")).bronze
    assert values(bronze.read(), "order_id", "price") == [
        ("good", 100),
        ("quoted", 250),
    ]


def test_merge_orders_rejects_silver_written_by_stream(ordertide, shop_lake):
    with pytest.raises(ValueError, match="append them to bronze"):
        ordertide("merge-orders --load ~/shop/bronze --lake ~/shop")


def test_recovers_lake_from_archive(spark, home, ordertide):
    ordertide(
        "archive --topic ~/topic --folder ~/archive --max-records 2 --in-arrival-order",
        "replay --archive ~/archive --lake ~/recovered",
        "rebuild-silver --lake ~/recovered",
        "merge-orders --load ~/recovered/bronze --lake ~/recovered",
        "merge-statuses --lake ~/recovered",
    )
    lake = Lake(spark, str(home / "recovered"))
    assert values(lake.gold.read(), "window_start", "total_sales") == [
        (at(0), 400),
        (at(180), 200),
    ]
    assert values(lake.table("statuses").read(), "delivery_status") == ["pending"] * 3


def test_fetch_looks_up_order_in_index(ordertide, capsys):
    ordertide(
        "archive --topic ~/topic --folder ~/indexed --index ~/index",
        "fetch o20 --folder ~/indexed --index ~/index",
    )
    assert json.loads(capsys.readouterr().out)["order_id"] == "o20"


def test_star_schema_retention_erasure_and_cutover(
    spark, home, ordertide, shop_lake, capsys
):
    (home / "requests.txt").write_text("c1\n")
    lake = Lake(spark, str(home / "copy"))
    lake.bronze.replace(shop_lake.bronze.read())
    ordertide(
        "star-schema --lake ~/shop --into ~/copy",
        "retain-gold --lake ~/shop --into ~/retained --minute-days 0",
        "load-customers --export ~/customers.csv --lake ~/copy",
        "rebuild-silver --lake ~/copy",
        "erase --requests ~/requests.txt --lake ~/copy",
        "cutover --lake ~/copy",
        "drain --topic ~/topic --lake ~/copy",
    )
    assert values(lake.table("fact_sales").read(), "customer_key") == [1] * 3
    assert values(
        Lake(spark, str(home / "retained")).gold.read(), "grain", "total_sales"
    ) == [("hour", 400)]
    assert (
        values(lake.silver.read(), "customer_id"),
        values(lake.gold.read(), "total_sales"),
    ) == ([None] * 3, [400])
    assert capsys.readouterr().out.startswith("0 orders have come too late")


def test_list_prints_names_with_descriptions(spark, capsys):
    run(spark, ["list"])
    assert "query sales_trend\n    Total sales per minute.\n" in capsys.readouterr().out


def test_named_query_writes_output_before_scratch_cleanup(
    spark, home, ordertide, odd_shop
):
    ordertide(f"query gold_rebuild --data {odd_shop} --output ~/result")
    assert spark.read.parquet(str(home / "result")).count() > 0


def test_serve_defaults_to_latest_offsets_and_one_minute_trigger(spark, tmp_path):
    # The credentials and broker address are dummy values.
    (tmp_path / "login").write_text("shop\nmade-up-password\n")
    command = f"serve --topic orders --brokers broker:9093 --login-file {tmp_path}/login --lake /lake"
    args = build_parser().parse_args(
        [*command.split(), "--kafka-option", "maxOffsetsPerTrigger=500"]
    )
    topic = options.topic(spark, args)
    assert (args.interval, topic.starting_offsets, topic.credentials.username) == (
        "60 seconds",
        "latest",
        "shop",
    )
    assert topic.read_options()["maxOffsetsPerTrigger"] == "500"

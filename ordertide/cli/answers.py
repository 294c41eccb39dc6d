"""Read-only subcommands for queries and reports."""

from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordertide.cli import options
from ordertide.cli.feeds import LIVE_TABLES
from ordertide.cli.options import LAKE, TOPIC, Command, Option
from ordertide.jobs.serving import run_read_only_query, read_table, register_lake
from ordertide.models import demand, sales_forecast
from ordertide.plans.catalog import get_named_queries
from ordertide.reports import (
    customers,
    dashboard,
    delivery,
    lateness,
    products,
    quality,
    recovery,
    sales,
    topic,
)

# Report name -> (report function, *input table names).
REPORTS = {
    "kpis": (dashboard.kpis, "gold"),
    "sales_trend": (dashboard.sales_trend, "gold"),
    "region_share": (dashboard.region_share, "gold"),
    "average_order_value": (dashboard.average_order_value, "silver"),
    "province_revenue": (dashboard.province_revenue, "silver"),
    "rollup": (sales.rollup, "silver"),
    "category_payment_mix": (sales.category_payment_mix, "silver"),
    "gapless_trend": (sales.gapless_trend, "silver"),
    "daily_growth": (sales.daily_growth, "silver"),
    "net_revenue": (sales.net_revenue, "silver", "bronze"),
    "anomalies": (sales.anomalies, "silver"),
    "order_value_quantiles": (sales.order_value_quantiles, "silver"),
    "customer_ranking": (customers.value_ranking, "silver", "customers"),
    "cohort_retention": (customers.cohort_retention, "silver"),
    "identity_clusters": (customers.identity_clusters, "customers", "silver"),
    "top_products": (products.top_by_province, "silver", "products"),
    "revenue_concentration": (products.revenue_concentration, "silver"),
    "price_history": (products.price_history, "silver"),
    "product_demand": (demand.forecast_demand, "silver"),
    "forecast_baselines": (sales_forecast.backtest_baselines, "silver"),
    "status_funnel": (delivery.status_funnel, "bronze"),
    "open_backlog": (delivery.open_backlog, "bronze"),
    "delivery_curve": (delivery.delivery_curve, "bronze"),
    "bronze_quality": (quality.bronze_quality, "bronze"),
    "layer_reconciliation": (quality.reconcile_layers, "bronze"),
    "duplicate_conflicts": (quality.duplicate_conflicts, "bronze"),
    "dimension_mismatches": (
        quality.dimension_mismatches,
        "silver",
        "customers",
        "products",
    ),
    "province_spellings": (quality.province_spellings, "silver"),
    "heavy_hitters": (quality.heavy_hitters, "silver"),
    "hidden_orders": (recovery.hidden_orders, "bronze"),
    "repairable_orders": (
        recovery.repair_from_dimensions,
        "bronze",
        "customers",
        "products",
    ),
    "late_orders": (lateness.late_orders, "silver"),
    "delay_tradeoff": (lateness.delay_tradeoff, "silver"),
    "gold_freshness": (lateness.gold_freshness, "silver"),
}
TOPIC_REPORTS = {
    "offset_gaps": topic.offset_gaps,
    "lag": topic.throughput_and_lag,
    "schema_drift": topic.schema_drift,
}


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a read-only SQL query against the bronze, silver and gold views."""
    register_lake(options.lake(spark, arguments))
    _write_or_show(run_read_only_query(spark, arguments.question), arguments)


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report over a lake's tables."""
    lake, (report_fn, *table_names) = (
        options.lake(spark, arguments),
        REPORTS[arguments.name],
    )
    status_kwargs = options.status_label_kwargs(report_fn, arguments)
    _write_or_show(
        report_fn(*(read_table(lake, name) for name in table_names), **status_kwargs),
        arguments,
    )


def inspect_topic(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report over a topic's messages."""
    _write_or_show(
        TOPIC_REPORTS[arguments.name](options.topic(spark, arguments).read()), arguments
    )


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query over a shop's data folder."""
    _write_or_show(
        get_named_queries()[arguments.name](spark, arguments.data), arguments
    )


def format_catalog() -> str:
    """Format the available live tables, reports and named queries, each with its subcommand and summary."""
    choices = {
        "live": {name: job for name, (job, _) in LIVE_TABLES.items()},
        "report": {name: report_fn for name, (report_fn, *_) in REPORTS.items()},
        "inspect-topic": TOPIC_REPORTS,
        "query": get_named_queries(),
    }
    return "\n".join(
        f"{subcommand} {name}\n    {function.__doc__.splitlines()[0]}"
        for subcommand, functions in choices.items()
        for name, function in functions.items()
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _name_option(names: Iterable[str]) -> Option:
    return Option("name", "one of: %(choices)s", choices=list(names), metavar="NAME")


_OUTPUT = Option(
    "--output",
    "a new folder for the whole result as Parquet (default: print a preview)",
)

COMMANDS = (
    Command(sql, [Option("question", "a SELECT statement"), *LAKE, _OUTPUT]),
    Command(report, [_name_option(REPORTS), *LAKE, options.STATUSES, _OUTPUT]),
    Command(inspect_topic, [_name_option(TOPIC_REPORTS), *TOPIC, _OUTPUT]),
    Command(
        query,
        [
            _name_option(get_named_queries()),
            Option("--data", "the shop's data folder", required=True),
            _OUTPUT,
        ],
    ),
)

"""Subcommands that train models on a lake's silver table and write the results to the same lake."""

from argparse import Namespace

from pyspark.sql import SparkSession

from ordertide.cli import options
from ordertide.cli.options import LAKE, Command, Option
from ordertide.models import failure_risk, recommendations, sales_forecast, segments


def forecast_week(spark: SparkSession, arguments: Namespace) -> None:
    """Forecast the coming week's hourly sales per province."""
    lake = options.lake(spark, arguments)
    if arguments.backtest:
        sales_forecast.backtest_sales_forecast(
            lake.silver.read(),
            lake.table("week_forecast_backtest"),
            lake.table("week_forecast_errors"),
        )
    else:
        lake.table("week_forecast").replace(
            sales_forecast.forecast_next_week(lake.silver.read())
        )


def assess_risks(spark: SparkSession, arguments: Namespace) -> None:
    """Train on settled orders and score each open order's probability of cancellation or return."""
    lake = options.lake(spark, arguments)
    status_kwargs = options.status_label_kwargs(failure_risk.settled_orders, arguments)
    if arguments.backtest:
        outputs = (
            lake.folder("risks_backtest_model"),
            lake.table("risks_backtest"),
            lake.table("risks_log_loss"),
        )
        failure_risk.backtest_failure_risk(
            lake.silver.read(), *outputs, **status_kwargs
        )
    else:
        risks_df = failure_risk.score_open_orders(
            lake.silver.read(), lake.folder("risk_model"), **status_kwargs
        )
        lake.table("risks").replace(risks_df)


def recommend(spark: SparkSession, arguments: Namespace) -> None:
    """Recommend five new products to every customer."""
    lake = options.lake(spark, arguments)
    if arguments.backtest:
        recommendations.backtest_recommendations(
            lake.silver.read(),
            lake.table("recommendations_backtest"),
            lake.table("recommendation_hits"),
        )
    else:
        lake.table("recommendations").replace(
            recommendations.recommend_products(lake.silver.read())
        )


def segment(spark: SparkSession, arguments: Namespace) -> None:
    """Group the customers into five segments by recency, frequency and spend."""
    lake = options.lake(spark, arguments)
    lake.table("segments").replace(
        segments.segment_customers(lake.silver.read(), lake.folder("segment_model"))
    )


_BACKTEST = Option(
    "--backtest",
    "hold out the newest week, and store a score beside a baseline's",
    action="store_true",
)

COMMANDS = (
    Command(forecast_week, [*LAKE, _BACKTEST]),
    Command(assess_risks, [*LAKE, _BACKTEST, options.STATUSES]),
    Command(recommend, [*LAKE, _BACKTEST]),
    Command(segment, LAKE),
)

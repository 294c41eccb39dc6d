"""Forecasting and ML queries. Those evaluated on a holdout week log model and baseline scores."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.models import (
    demand,
    failure_risk,
    recommendations,
    sales_forecast,
    segments,
)
from ordertide.plans.figures import log_metrics
from ordertide.sources.lake import Lake
from ordertide.sources.scratch import short_lived_scratch
from ordertide.sources.shop import Shop


def province_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's hourly sales per province from prior weeks, and return forecasts with actuals."""
    lake = Lake.scratch(spark)
    forecasts = lake.table("forecasts")
    metrics = lake.table("forecast_errors")
    with short_lived_scratch(spark):
        sales_forecast.backtest_sales_forecast(
            Shop(spark, data_dir).silver.read(), forecasts, metrics
        )
    log_metrics(metrics)
    return forecasts.read()


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline forecasts of each province's daily sales."""
    return sales_forecast.backtest_baselines(Shop(spark, data_dir).silver.read())


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's unit demand for each product from its smoothed level and trend."""
    return demand.forecast_demand(Shop(spark, data_dir).silver.read())


def order_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability for the latest week's orders with a terminal status, training on prior weeks."""
    lake = Lake.scratch(spark)
    predictions = lake.table("risks")
    metrics = lake.table("risk_log_loss")
    with short_lived_scratch(spark):
        failure_risk.backtest_failure_risk(
            Shop(spark, data_dir).silver.read(),
            lake.folder("risk_model"),
            predictions,
            metrics,
        )
    log_metrics(metrics)
    return predictions.read().drop("payment_method")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend (RFM)."""
    return segments.segment_customers(
        Shop(spark, data_dir).silver.read(), Lake.scratch(spark).folder("segment_model")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, training on orders before the latest week."""
    lake = Lake.scratch(spark)
    predictions = lake.table("recommendations")
    metrics = lake.table("recommendation_hits")
    with short_lived_scratch(spark):
        recommendations.backtest_recommendations(
            Shop(spark, data_dir).silver.read(), predictions, metrics
        )
    log_metrics(metrics)
    return predictions.read()

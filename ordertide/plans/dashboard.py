"""Sales dashboard queries and SQL access to the medallion layers."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.serving import (
    run_read_only_query,
    refresh_dashboard,
    register_views,
)
from ordertide.operators.gold import windowed_sales
from ordertide.reports import dashboard
from ordertide.sources.lake import Lake
from ordertide.sources.shop import Shop


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the layers and publish all dashboard metrics to one serving table."""
    lake = Lake.scratch(spark)
    serving_table = lake.table("dashboard")
    refresh_dashboard(lake, serving_table, Shop(spark, data_dir).topic.read_stream())
    return serving_table.read()


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, total items and active provinces."""
    return dashboard.kpis(_build_gold(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue divided by order count."""
    return dashboard.average_order_value(Shop(spark, data_dir).silver.read())


def province_revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and one map point for each province."""
    return dashboard.province_revenue(Shop(spark, data_dir).silver.read())


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per minute."""
    return dashboard.sales_trend(_build_gold(spark, data_dir))


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of sales and of items."""
    return dashboard.region_share(_build_gold(spark, data_dir))


def layer_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the layers as views and query each province's busiest minute and row counts with SQL."""
    shop = Shop(spark, data_dir)
    register_views(
        bronze=shop.bronze.read(),
        silver=shop.silver.read(),
        gold=_build_gold(spark, data_dir),
    )
    return run_read_only_query(spark, dashboard.BUSIEST_MINUTES_SQL)


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_sales(Shop(spark, data_dir).silver.read())

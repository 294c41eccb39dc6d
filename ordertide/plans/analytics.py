"""Sales, customer and product analyses of the order history."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.reports import customers, delivery, products, sales
from ordertide.sources.lake import Lake
from ordertide.sources.shop import Shop


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from province and day to region, day and grand totals."""
    return sales.rollup(Shop(spark, data_dir).silver.read())


def category_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and payment method, with marginal totals and shares."""
    return sales.category_payment_mix(Shop(spark, data_dir).silver.read())


def gapless_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled sales per minute, with a moving average and a daily running total."""
    return sales.gapless_trend(Shop(spark, data_dir).silver.read())


def daily_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily sales with the previous day and the same weekday a week earlier."""
    return sales.daily_growth(Shop(spark, data_dir).silver.read())


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region net of cancellations and returns, using each order's latest status."""
    shop = Shop(spark, data_dir)
    return sales.net_revenue(shop.silver.read(), shop.bronze.read())


def delivery_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and elapsed time of each delivery status transition."""
    return delivery.status_funnel(Shop(spark, data_dir).updates.read())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of orders awaiting shipment or delivery per region at the end of each hour."""
    return delivery.open_backlog(Shop(spark, data_dir).updates.read())


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of orders delivered by elapsed hours, per province."""
    return delivery.delivery_curve(Shop(spark, data_dir).updates.read())


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in a region's hourly orders relative to the same hour on other days."""
    return sales.anomalies(Shop(spark, data_dir).silver.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per region and category."""
    return sales.order_value_quantiles(Shop(spark, data_dir).silver.read())


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region by day, by week and overall, from stored daily sketches."""
    sketches = Lake.scratch(spark).table("buyer_sketches")
    sketches.replace(
        customers.build_daily_buyer_sketches(Shop(spark, data_dir).silver.read())
    )
    return customers.estimate_distinct_buyers(sketches.read())


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and spend (RFM), with their overall rank and home province."""
    shop = Shop(spark, data_dir)
    return customers.value_ranking(shop.silver.read(), shop.customers.read())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and spend for customer cohorts defined by first-order week."""
    return customers.cohort_retention(Shop(spark, data_dir).silver.read())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked transitively by shared emails and phones, and report each cluster's orders."""
    shop = Shop(spark, data_dir)
    return customers.identity_clusters(shop.customers.read(), shop.silver.read())


def top_products_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each province."""
    shop = Shop(spark, data_dir)
    return products.top_by_province(shop.silver.read(), shop.products.read())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price periods from the prices recorded on its orders."""
    return products.price_history(Shop(spark, data_dir).silver.read())


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and split them into the first 80%, the next 15% and the rest (ABC analysis)."""
    return products.revenue_concentration(Shop(spark, data_dir).silver.read())

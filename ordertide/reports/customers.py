"""Customer profile, value, retention and identity resolution reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    hll_union_agg,
    inline,
    lit,
    regexp_replace,
    struct,
    zeroifnull,
)

from ordertide.functions.numbers import order_count, total_sales
from ordertide.functions.sketches import distinct_estimate, distinct_sketch
from ordertide.functions.text import normalize_text
from ordertide.functions.times import week_start, utc_date
from ordertide.operators.components import connected_components
from ordertide.operators.dimensions import deduplicate_dimension
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.operators.silver import drop_incomplete_rows, filter_timestamped_orders
from ordertide.operators.totals import global_aggregate
from ordertide.sources.scratch import materialize, stored


def build_customer_profiles(silver: DataFrame) -> DataFrame:
    """Return each customer's order count, spend, first and last order time, and recency as of the latest order."""
    by_customer = filter_timestamped_orders(silver, "customer_id", finite=True).groupBy(
        "customer_id"
    )
    profiles = materialize(
        by_customer.agg(
            order_count(),
            total_sales(),
            F.min("timestamp").alias("first_order_at"),
            F.max("timestamp").alias("last_order_at"),
        )
    )
    last_date = utc_date("last_order_at")
    return profiles.withColumn(
        "recency_days",
        datediff(global_aggregate(profiles, F.max(last_date)), last_date),
    )


def value_ranking(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer profiles with home province and overall spend rank. Ties share a rank."""
    profiles = build_customer_profiles(silver)
    spend_counts = profiles.groupBy("total_sales").agg(count("*").alias("tied"))
    cumulative_counts = running(
        spend_counts, [], [desc("total_sales")], sums={"so_far": col("tied")}
    )
    ranks = cumulative_counts.select(
        "total_sales", (col("so_far") - col("tied") + 1).alias("spend_rank")
    )
    provinces = customers.select(
        "line_no", "customer_id", col("city_province").alias("home_province")
    )
    ranked = lookup(profiles, ranks, ["total_sales"]).join(
        deduplicate_dimension(provinces, "customer_id"), "customer_id", "left"
    )
    return ranked.select(
        "customer_id", "home_province", *profiles.columns[1:], "spend_rank"
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention and sales for customer cohorts, grouped by week of first order."""
    week = week_start(utc_date("timestamp")).alias("week")
    # Pre-aggregate by customer and week to keep window partitions small, even for high-volume customers.
    activity = (
        filter_timestamped_orders(silver, "customer_id")
        .groupBy("customer_id", week)
        .agg(total_sales())
    )
    cohorts = (
        activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        retention,
        "total_sales",
    )


def build_daily_buyer_sketches(silver: DataFrame) -> DataFrame:
    """Count orders with a customer ID and build a HyperLogLog sketch of their `buyers`, per region and UTC date."""
    by_day = filter_timestamped_orders(silver, "customer_id").groupBy(
        "region", utc_date("timestamp").alias("order_date")
    )
    return by_day.agg(order_count(), distinct_sketch("customer_id").alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct customers per region by merging the daily sketches."""
    starts = {
        "day": col("order_date"),
        "week": week_start("order_date"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    merged = (
        sketches.select("*", inline(array(*periods)))
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_union_agg("buyers").alias("buyers"),
        )
    )
    return merged.withColumn("approx_customers", distinct_estimate("buyers")).drop(
        "buyers"
    )


@stored
def identity_clusters(customers: DataFrame, silver: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or phone, and return each with its cluster's ID, size and order count."""
    valid_customers = drop_incomplete_rows(customers, ["customer_id"])
    components = connected_components(
        _build_contact_edges(valid_customers)
    ).withColumnRenamed("node", "customer_id")
    order_counts = (
        drop_incomplete_rows(silver, ["customer_id"])
        .groupBy("customer_id")
        .agg(order_count())
    )
    accounts = materialize(
        valid_customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("component"),
            "order_count",
        )
    )
    clusters = accounts.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        zeroifnull(F.sum("order_count")).alias("cluster_orders"),
    )
    return lookup(accounts.drop("order_count"), clusters, ["component"]).drop(
        "component"
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link accounts that share a contact to the lowest customer ID among them, avoiding all-pairs edges."""
    normalized = {
        "email": normalize_text("email"),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }
    structs = (
        struct(lit(kind).alias("kind"), value.alias("contact"))
        for kind, value in normalized.items()
    )
    contacts = customers.select(
        col("customer_id").alias("node"), inline(array(*structs))
    ).filter("contact != ''")
    id_bounds = contacts.groupBy("kind", "contact").agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    shared_contacts = materialize(
        id_bounds.filter(col("other") != col("greatest")).drop("greatest")
    )
    return lookup(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "node", "other"
    )

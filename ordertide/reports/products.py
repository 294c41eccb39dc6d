"""Product sales, price history and catalog change reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from ordertide.functions.numbers import is_finite, total_items, total_sales
from ordertide.operators.dimensions import (
    filter_valid_records,
    deduplicate_dimension,
    parse_products,
)
from ordertide.operators.keyed import top_per_key
from ordertide.operators.ordered import number_changes, running
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize

# A product gets the first tier whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_TIER_THRESHOLDS = {"A": 0.8, "B": 0.95}
LAST_TIER = "C"


def top_by_province(
    silver: DataFrame, products: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top `places` products by revenue in each province, with their catalog names."""
    orders = filter_timestamped_orders(silver, "product_id", finite=True)
    sales = orders.groupBy(*PROVINCE_COLUMNS, "product_id").agg(
        total_sales(), total_items()
    )
    top_products = top_per_key(
        sales, PROVINCE_COLUMNS, [desc("total_sales"), "product_id"], places
    )
    product_names = deduplicate_dimension(
        products.select("line_no", "product_id", "product_name"), "product_id"
    )
    enriched = top_products.join(product_names, "product_id", "left")
    return enriched.select(
        *PROVINCE_COLUMNS,
        "rank_no",
        "product_id",
        "product_name",
        "total_sales",
        "total_items"
    )


def revenue_concentration(silver: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share and ABC tier."""
    by_product = filter_timestamped_orders(silver, "product_id", finite=True).groupBy(
        "product_id"
    )
    # Materialize first: a floating-point sum recomputed on retry could cross a range boundary.
    sales = materialize(by_product.agg(total_sales()).filter(col("total_sales") > 0))
    sums = {"rank_no": lit(1), "sales_so_far": col("total_sales")}
    ranked = running(sales, [], [desc("total_sales"), "product_id"], sums=sums)

    grand_total = global_aggregate(sales, F.sum("total_sales"))
    prior_share = (col("sales_so_far") - col("total_sales")) / grand_total
    tier = coalesce(
        *(
            when(prior_share < threshold, name)
            for name, threshold in ABC_TIER_THRESHOLDS.items()
        ),
        lit(LAST_TIER)
    )
    cumulative_share = (col("sales_so_far") / grand_total).alias("cumulative_share")
    return ranked.select(
        "product_id", "rank_no", "total_sales", cumulative_share, tier.alias("tier")
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each product from the prices recorded on its orders."""
    # Silver defaults missing prices to 0.
    priced_orders = filter_timestamped_orders(silver, "product_id").filter(
        is_finite("price") & (col("price") > 0)
    )
    orders = priced_orders.select("product_id", "timestamp", "ingest_seq", "price")
    numbered = number_changes(
        orders, ["product_id"], ["timestamp", "ingest_seq"], "price"
    )
    # Each order belongs to one period. A price change emits an extra row to close the previous period.
    period_flags = when(col("previous") != col("price"), lit([True, False])).otherwise(
        lit([True])
    )
    is_in_period = col("belongs")
    period_no = (col("change_no") + is_in_period.cast("int")).alias("period_no")
    return (
        numbered.withColumn("belongs", explode(period_flags))
        .groupBy("product_id", period_no)
        .agg(
            F.min(when(is_in_period, col("price"))).alias("price"),
            F.min(when(is_in_period, col("timestamp"))).alias("valid_from"),
            F.min(when(~is_in_period, col("timestamp"))).alias("valid_to"),
            count_if(is_in_period).alias("order_count"),
        )
    )


def find_catalog_changes(products: DataFrame, export: DataFrame) -> DataFrame:
    """Return the products that a partial export would add, reprice or relabel."""

    def as_struct(df: DataFrame, name: str) -> DataFrame:
        attributes = struct("product_name", "category", "price").alias(name)
        return deduplicate_dimension(df, "product_id").select("product_id", attributes)

    joined = as_struct(filter_valid_records(parse_products(export)), "new").join(
        as_struct(products, "old"), "product_id", "left"
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(~col("old.price").eqNullSafe(col("new.price")), "repriced")
        .otherwise("relabelled")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        "product_id",
        change_type.alias("change"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        try_divide("new.price", "old.price").alias("price_ratio"),
    )

"""Publish the silver layer as a star schema: a sales fact table with foreign keys to three dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json, zeroifnull

from ordertide.operators.dimensions import deduplicate_dimension
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.operators.silver import with_order_date
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.lake import Lake
from ordertide.sources.scratch import materialize, short_lived_scratch
from ordertide.sources.tables import CheckFailedError, Table

FACT_TABLE = "fact_sales"
# Maps each dimension to the order columns that form its natural key.
NATURAL_KEYS = {
    "customer": ["customer_id"],
    "product": ["product_id"],
    "place": list(PROVINCE_COLUMNS),
}


def publish_star_schema(
    silver: DataFrame, customers: DataFrame, products: DataFrame, warehouse: Lake
) -> None:
    """Overwrite `dim_customer`, `dim_product`, `dim_place` and `fact_sales`.

    Unknown and null ids also get dimension rows, so no order is dropped or duplicated. Dimension rows are never
    deleted, surrogate keys are stable, and dimensions are written first, so existing facts keep their referential
    integrity if a run fails partway.
    """
    home_province = col("city_province").alias("home_province")
    list_price = col("price").alias("list_price")
    dimension_sources = {
        "customer": deduplicate_dimension(customers, "customer_id").select(
            "customer_id", home_province
        ),
        "product": deduplicate_dimension(products, "product_id").select(
            "product_id", "product_name", list_price
        ),
        "place": silver.select(*PROVINCE_COLUMNS).limit(0),
    }
    with short_lived_scratch(warehouse.spark):
        facts = with_order_date(silver)
        for name, natural_key in NATURAL_KEYS.items():
            table = _get_dimension_table(warehouse, name)
            table.replace(
                _members(
                    table,
                    f"{name}_key",
                    silver.select(natural_key),
                    dimension_sources[name],
                )
            )
            key_lookup = table.read().select(_null_safe_key(natural_key), f"{name}_key")
            keyed_facts, silver_keys = facts.select(
                "*", _null_safe_key(natural_key)
            ), silver.select(_null_safe_key(natural_key))
            facts = lookup(
                keyed_facts, key_lookup, ["_identity"], typical_rows=silver_keys
            ).drop("_identity")
        columns = [
            "ingest_seq",
            "order_date",
            *(f"{name}_key" for name in NATURAL_KEYS),
            "quantity",
            "total_amount",
        ]
        warehouse.table(FACT_TABLE).replace(
            facts.select(columns),
            check=lambda written_df: check_foreign_keys(written_df, warehouse),
        )


def read_sales(warehouse: Lake) -> DataFrame:
    """Return the published fact table joined with its dimension attributes."""
    facts = sales = warehouse.table(FACT_TABLE).read()
    attribute_cols = []
    for name in NATURAL_KEYS:
        dimension_df = _get_dimension_table(warehouse, name).read()
        sales = lookup(sales, dimension_df, [f"{name}_key"], typical_rows=facts)
        attribute_cols += dimension_df.drop(f"{name}_key").columns
    return sales.select(
        *facts.drop("quantity", "total_amount").columns,
        *attribute_cols,
        "quantity",
        "total_amount",
    )


def check_foreign_keys(facts: DataFrame, warehouse: Lake) -> None:
    """Raise `CheckFailedError` unless every foreign key in `facts` matches exactly one dimension row."""
    for name in NATURAL_KEYS:
        key = f"{name}_key"
        dimension_keys = (
            _get_dimension_table(warehouse, name)
            .read()
            .select(key, lit(1).alias("members"))
        )
        all_keys = dimension_keys.union(facts.select(key, lit(0)))
        violation = (
            all_keys.groupBy(key)
            .agg(F.sum("members").alias("members"))
            .filter("members != 1")
            .first()
        )
        if violation:
            raise CheckFailedError(
                f"{key} {violation[key]} finds {violation.members} members"
            )


def _get_dimension_table(warehouse: Lake, name: str) -> Table:
    return warehouse.table(f"dim_{name}")


def _null_safe_key(natural_key: list[str]) -> Column:
    return to_json(array(*natural_key)).alias("_identity")


def _members(
    table: Table, surrogate_key: str, fact_keys: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return one dimension row per natural key in `fact_keys`, `source_df` or the existing table.

    Existing rows keep their surrogate keys, and new rows get the next available ones.
    """
    natural_key = fact_keys.columns
    empty_df = fact_keys.limit(0).withColumn(surrogate_key, lit(None).cast("long"))
    existing_df = (
        table.read().select(surrogate_key, *natural_key) if table.exists() else empty_df
    )
    attribute_cols = source_df.drop(*natural_key).columns
    combined_df = fact_keys.unionByName(
        source_df, allowMissingColumns=True
    ).unionByName(existing_df, allowMissingColumns=True)
    dimension_df = materialize(
        combined_df.groupBy(natural_key).agg(
            *(F.max(name).alias(name) for name in (surrogate_key, *attribute_cols))
        )
    )
    new_df = running(
        dimension_df.filter(col(surrogate_key).isNull()).drop(surrogate_key),
        [],
        natural_key,
        sums={surrogate_key: lit(1)},
    )
    new_keyed_df = new_df.withColumn(
        surrogate_key,
        col(surrogate_key)
        + zeroifnull(global_aggregate(existing_df, F.max(surrogate_key))),
    )
    return (
        dimension_df.filter(col(surrogate_key).isNotNull())
        .unionByName(new_keyed_df)
        .select(surrogate_key, *natural_key, *attribute_cols)
    )

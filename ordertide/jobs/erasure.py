"""Processing of customer erasure requests. Orders are retained as sales with a null customer id."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, posexplode, when

from ordertide.functions.payloads import (
    is_json,
    nullify_strings_by_key,
    string_field,
    extract_strings_by_key,
)
from ordertide.operators.joins import fits_broadcast, lookup
from ordertide.sources.scratch import materialize, stored
from ordertide.sources.tables import CheckFailedError, Table

log = logging.getLogger(__name__)
_LOCATION_COLUMNS = ["file_name", "line_no"]


class CustomerDataStores(NamedTuple):
    """The tables that contain customer data. `archive` holds lines with their `file_name` and `line_no`."""

    customers: Table
    bronze: Table
    silver: Table
    archive: Table


class ErasureResult(NamedTuple):
    """The locations of the `changed` rows per store, and the items that need manual follow-up.

    `unreadable_lines` are not valid JSON and were left unchanged. `earlier_copies` are folders of superseded data from
    other runs. This library only deletes data written by the current run, so their owner must expire them.
    """

    changed: dict[str, DataFrame]
    unreadable_lines: DataFrame
    earlier_copies: list[str]


def erase_customers(requests: DataFrame, stores: CustomerDataStores) -> ErasureResult:
    """Delete the records of each `customer_id` in `requests`, and set the id to null in orders and archive lines.

    A store is rewritten only if it contains a requested id, and published only after verifying that none remain.
    A rerun therefore completes a failed run and is otherwise a no-op. Tables written by a stream are rejected: run the
    erasure on a copy, then pass the copy to `hand_over_to_streaming`.
    """
    requested_ids = materialize(
        requests.select("customer_id")
        .dropna()
        .distinct()
        .withColumn("_is_requested", lit(True))
    )
    can_broadcast = fits_broadcast(requested_ids)
    join_requested_ids = partial(
        lookup, table=requested_ids, keys=["customer_id"], small=can_broadcast
    )

    def contains_requested_ids(df: DataFrame) -> bool:
        customer_ids = df.select("customer_id")
        # Ids are deduplicated for the shuffle join, so skew detection can be skipped.
        return not join_requested_ids(
            customer_ids if can_broadcast else customer_ids.distinct(),
            how="left_semi",
            typical_rows=customer_ids.limit(0),
        ).isEmpty()

    @stored
    def find_affected_lines(lines: DataFrame) -> DataFrame:
        # A non-broadcast join reads the references twice, so materialize them to avoid reparsing the lines.
        references = (
            _extract_customer_ids(lines)
            if can_broadcast
            else materialize(_extract_customer_ids(lines))
        )
        return (
            join_requested_ids(references, how="left_semi")
            .groupBy(_LOCATION_COLUMNS)
            .agg(collect_list("nth").alias("_mentions"))
        )

    if contains_requested_ids(stores.customers.read()):
        _rewrite_and_verify(
            stores.customers,
            join_requested_ids(stores.customers.read(), how="left_anti"),
            contains_requested_ids,
        )

    changed = {}
    for name, table in {"bronze": stores.bronze, "silver": stores.silver}.items():
        orders = table.read()
        joined = join_requested_ids(orders)
        affected = materialize(
            joined.filter("_is_requested").select(
                *_location_columns(name, col("ingest_seq"))
            )
        )
        if not affected.isEmpty():
            redacted_id = when(col("_is_requested").isNull(), col("customer_id"))
            _rewrite_and_verify(
                table,
                joined.withColumn("customer_id", redacted_id).select(orders.columns),
                contains_requested_ids,
            )
        changed[name] = affected

    lines = stores.archive.read()
    affected = find_affected_lines(lines)
    if not affected.isEmpty():
        positions = col("_mentions")
        redacted_line = when(
            positions.isNotNull(),
            nullify_strings_by_key(col("line"), "customer_id", positions),
        )
        # The join key is unique per line, so skew detection can be skipped.
        joined = lookup(lines, affected, _LOCATION_COLUMNS, typical_rows=lines.limit(0))
        rewritten = joined.withColumn("line", coalesce(redacted_line, "line")).select(
            lines.columns
        )
        _rewrite_and_verify(
            stores.archive,
            rewritten,
            lambda written: contains_requested_ids(_extract_customer_ids(written)),
        )
    changed["archive"] = affected.select(
        *_location_columns("archive", col("line_no"), col("file_name"))
    )

    unreadable = materialize(
        stores.archive.read().filter(~is_json(col("line"))).select(_LOCATION_COLUMNS)
    )
    earlier_copies = [
        folder for table in stores for folder in table.discard_earlier_copies()
    ]
    log.info(
        "%d archive lines are unreadable; copies to expire: %s",
        unreadable.count(),
        earlier_copies or "none",
    )
    return ErasureResult(changed, unreadable, earlier_copies)


def customer_references(
    stores: CustomerDataStores, erasure: ErasureResult
) -> DataFrame:
    """Return each stored row's location, top-level `customer_id` and `erased` flag. Positions must be numeric."""
    payload_customer_id = string_field(col("line"), "customer_id")
    store_references = [
        stores.customers.read().select(
            *_location_columns("customers", col("line_no")), "customer_id"
        ),
        stores.bronze.read().select(
            *_location_columns("bronze", col("ingest_seq")), "customer_id"
        ),
        stores.silver.read().select(
            *_location_columns("silver", col("ingest_seq")), "customer_id"
        ),
        stores.archive.read().select(
            *_location_columns("archive", col("line_no"), col("file_name")),
            payload_customer_id,
        ),
    ]
    references = reduce(DataFrame.union, store_references)
    changed = reduce(DataFrame.union, erasure.changed.values())
    # Put `position` first because it decides nearly every comparison when the join sorts.
    join_keys = ("position", "store", "file_name")
    join_conditions = [
        col(f"kept.{name}").eqNullSafe(col(f"changed.{name}")) for name in join_keys
    ]
    flagged = references.alias("kept").join(
        changed.withColumn("erased", lit(True)).alias("changed"),
        join_conditions,
        "left",
    )
    return flagged.select("kept.*", "erased").fillna({"erased": False})


def _extract_customer_ids(lines: DataFrame) -> DataFrame:
    """Return one row per `customer_id` at any depth, with the line's location and the occurrence index `nth`."""
    return lines.select(
        *_LOCATION_COLUMNS,
        posexplode(extract_strings_by_key(col("line"), "customer_id")).alias(
            "nth", "customer_id"
        ),
    )


def _location_columns(
    store: str, position: Column, file_name: Column | None = None
) -> list[Column]:
    return [
        lit(store).alias("store"),
        lit(file_name).cast("string").alias("file_name"),
        position.alias("position"),
    ]


def _rewrite_and_verify(
    table: Table, df: DataFrame, contains_requested_ids: Callable[[DataFrame], bool]
) -> None:
    def check_erased(written: DataFrame) -> None:
        if contains_requested_ids(written):
            raise CheckFailedError(
                f"{table.path} would still hold a customer who asked to be erased"
            )

    table.replace(df, check_erased)

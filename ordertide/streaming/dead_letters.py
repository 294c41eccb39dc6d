"""Quarantine invalid messages before they become defaults and nulls downstream, and reprocess the recoverable ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.bronze import parse_raw_orders, to_raw_bronze
from ordertide.operators.joins import lookup
from ordertide.operators.silver import drop_incomplete_rows
from ordertide.operators.validation import validate_messages
from ordertide.schemas import ARRIVAL_SORT_COLUMNS
from ordertide.sources.tables import Load, Table
from ordertide.streaming.runner import TRIGGER_DRAIN, append_stream, start_foreach_batch


def route_messages(
    messages_df: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    trigger: str = TRIGGER_DRAIN,
) -> StreamingQuery:
    """Append each message, payload unchanged, to either `valid_table` or, with a failure reason, `quarantine_table`.

    The query uses the checkpoint of `valid_table`. If the job fails between the two writes, the
    replayed batch completes the second write without duplicating the first.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        # Anti-join against the quarantined rows, so payloads are parsed only once without caching.
        invalid_df = quarantine_table.append(
            validate_messages(batch_df).filter(col("reason").isNotNull()), load
        )
        valid_table.append(
            lookup(
                batch_df,
                invalid_df.select(*ARRIVAL_SORT_COLUMNS).distinct(),
                ARRIVAL_SORT_COLUMNS,
                "left_anti",
            ),
            load,
        )

    valid_table.create(messages_df.schema)
    quarantine_table.create(validate_messages(messages_df).schema)
    return start_foreach_batch(
        messages_df, write_batch, valid_table.checkpoint_location, trigger
    )


def reprocess_dead_letters(
    dead_letters_df: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Append the quarantined messages that contain a complete order when quoted numbers and nesting are allowed.

    Messages with any other error are left in quarantine. Recovered rows have the bronze schema, so `table`
    can be the same bronze table that receives the valid messages, provided it uses a separate checkpoint.
    """
    revalidated_df = validate_messages(
        dead_letters_df.drop("reason", "bad_fields"), forgiving=True
    )
    valid_df = revalidated_df.filter(col("reason").isNull())
    return append_stream(
        drop_incomplete_rows(
            parse_raw_orders(to_raw_bronze(valid_df)), ["price", "quantity"]
        ),
        table,
        trigger,
    )

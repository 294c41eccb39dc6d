"""Streaming sales forecasts from the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from ordertide.models.minute_forecast import (
    FORECAST_SCHEMA,
    forecast_minutes,
    update_minute_profile,
)
from ordertide.sources.tables import Load, Table
from ordertide.streaming.runner import TRIGGER_DRAIN, start_foreach_batch


def forecast_live(
    gold_df: DataFrame,
    profile_table: Table,
    forecast_table: Table,
    trigger: str = TRIGGER_DRAIN,
    horizon_minutes: int = 15,
) -> StreamingQuery:
    """Update the profile as gold windows close, and append each province's sales forecast for the next `horizon_minutes`.

    Forecasts reflect gold's full history, but each batch reads only its own windows and the profile, whose size is
    bounded by the number of minutes in a day. A replayed batch produces the same forecast.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        forecast_origin = batch_df.agg(F.max(unix_seconds("window_end"))).first()[0]
        if forecast_origin is not None:
            profile_table.replace(
                update_minute_profile(
                    batch_df, profile_table.read() if profile_table.exists() else None
                )
            )
            forecast_table.append(
                forecast_minutes(
                    profile_table.read(), forecast_origin, horizon_minutes
                ),
                load,
            )
            profile_table.discard_earlier_copies()

    forecast_table.create(FORECAST_SCHEMA)
    return start_foreach_batch(
        gold_df, write_batch, forecast_table.checkpoint_location, trigger
    )

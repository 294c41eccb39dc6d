"""Time-based train/holdout split that reserves the latest week for evaluating a model on unseen orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date

from ordertide.functions.times import DAY, utc_date

HOLDOUT_DAYS = 7


@dataclass(frozen=True)
class HoldoutSplit:
    """Training and holdout sets, split at the UTC midnight that starts `first_day` (days since the epoch)."""

    training: DataFrame
    held_out: DataFrame
    first_day: int

    @property
    def start(self) -> Column:
        """The start timestamp of the holdout period."""
        return _epoch_day_to_timestamp(self.first_day)


def get_latest_epoch_day(df: DataFrame, time_col: str = "timestamp") -> int:
    """Return the UTC date of the latest row as days since the epoch, or 0 if there are no rows."""
    return df.agg(unix_date(utc_date(F.max(time_col)))).first()[0] or 0


def hold_out_last_week(df: DataFrame, time_col: str = "timestamp") -> HoldoutSplit:
    """Hold out the seven UTC days up to and including the date of the latest row."""
    first_day = get_latest_epoch_day(df, time_col) - HOLDOUT_DAYS + 1
    is_held_out = col(time_col) >= _epoch_day_to_timestamp(first_day)
    return HoldoutSplit(df.filter(~is_held_out), df.filter(is_held_out), first_day)


def _epoch_day_to_timestamp(day: int) -> Column:
    return timestamp_seconds(lit(day * DAY))

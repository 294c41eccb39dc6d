"""Parsing, formatting and bucketing of timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRICT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_HOUR_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_OFFSET_PATTERN})?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null. A space may replace the T, and the offset defaults to UTC.

    Spark's cast is too lenient for event times: it parses "2025" as January 1, "10:30" as today,
    and strings without an offset in the session time zone.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group)
        return when(extracted == "", default).otherwise(extracted)

    normalized = concat(
        regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 1),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    return (
        when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_utc(instant: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, like `2025-01-31 08:05:09`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def format_iso_time(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601, like `2025-01-31T08:05:09.120000+00:00`. A zero fraction is omitted."""
    micros = pmod(unix_micros(instant), 1_000_000)
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(
        replace(format_utc(instant), lit(" "), lit("T")), fraction, lit("+00:00")
    )


def floor_time(instant: Column | str, seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length `seconds`."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of local clock changes such as DST."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("long") * 1_000_000
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def period_of_day(instant: Column | str, seconds: int) -> Column:
    """Return the timestamp's zero-based bucket index within its UTC day, for buckets of length `seconds`."""
    return floor(pmod(unix_seconds(instant), DAY) / seconds).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday that starts the date's week."""
    return date_sub(date, weekday(date))

"""Date and time arithmetic in UTC, independent of the session time zone.

Arguments of the column functions are column names or SQL expressions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

from offerlens.functions.text import strip

HOUR = 3600
DAY = 24 * HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = "([+-])([01][0-9]|2[0-3]):([0-5][0-9])"

Instant = datetime | str


def to_instant(value: Instant) -> datetime:
    """Convert a value to a UTC datetime. The time defaults to midnight and the offset to UTC."""
    dt = datetime.fromisoformat(value.strip()) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def parse_timestamp(text: str) -> Column:
    """Parse `YYYY-MM-DD` or `YYYY-MM-DDTHH:MM:SS[Z|+HH:MM|-HH:MM]`, otherwise return null."""
    stripped = expr(strip(text))
    local_datetime = substring(concat(stripped, lit("T00:00:00")), 1, 19)
    local_seconds = unix_seconds(concat(local_datetime, lit("Z")).try_cast("timestamp"))
    sign, hours, minutes = (
        regexp_extract(stripped, _OFFSET_PATTERN + r"\z", n) for n in (1, 2, 3)
    )
    offset = hours.try_cast("int") * HOUR + minutes.try_cast("int") * 60
    signed_offset = when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    is_valid_format = stripped.rlike(
        rf"\A{_DATE_PATTERN}({_TIME_PATTERN}(Z|{_OFFSET_PATTERN})?)?\z"
    )
    return when(is_valid_format, timestamp_seconds(local_seconds - signed_offset))


def to_utc_date(ts: str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {DAY}) AS INT))")


def hour_start(ts: str = "ts") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {HOUR}))"
    )


def hour_of_day(ts: str = "ts") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(f"CAST(pmod(unix_seconds({ts}), {DAY}) DIV {HOUR} AS INT)")


def weekday(ts: str = "ts") -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(to_utc_date(ts)) + 1


def add_seconds(ts: str, seconds: int | str) -> Column:
    """Add seconds to a timestamp, preserving microsecond precision."""
    return expr(f"timestamp_micros(unix_micros({ts}) + 1000000L * ({seconds}))")


def seconds_between(start: str, end: str) -> Column:
    """Return the difference from `start` to `end` in whole seconds."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")


def hours_between(start: str, end: str) -> Column:
    """Return the difference from `start` to `end` in fractional hours."""
    return expr(f"(unix_seconds({end}) - unix_seconds({start})) / {HOUR}")

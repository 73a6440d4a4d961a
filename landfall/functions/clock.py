"""UTC hour folders, file timestamps and time arithmetic, independent of the session time zone.

TIMESTAMP_NTZ values and naive datetimes are treated as UTC. Spark's `date_format` and `date_trunc` are avoided because
they convert such values through the session time zone, which shifts those that fall in a daylight-saving gap.
"""

import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    replace,
    split_part,
    substring,
    timestamp_add,
    try_make_timestamp_ntz,
    typeof,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
HOUR_MICROS = 3_600_000_000
HOUR_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}"


def utc_time(moment: datetime | None = None) -> datetime:
    """Convert `moment` to a naive UTC datetime, defaulting to the current time."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def format_hour_folder(moment: datetime) -> str:
    """Format a run time as a `YYYY/MM/DD/HH` folder path in UTC."""
    moment = utc_time(moment)
    return f"{moment.year:04d}/{moment:%m/%d/%H}"


def check_period(period: str) -> str:
    """Validate that `period` is formatted as a year, month, day or hour folder, and return it."""
    if not re.fullmatch(r"[0-9]{4}(/[0-9]{2}){0,3}", period):
        raise ValueError(
            f"a period is YYYY, YYYY/MM, YYYY/MM/DD or YYYY/MM/DD/HH, not {period!r}"
        )
    return period


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal in UTC."""
    return lit(moment and utc_time(moment).isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a TIMESTAMP or TIMESTAMP_NTZ column to TIMESTAMP_NTZ in UTC."""
    ltz_as_utc = from_epoch("MICROSECOND", unix_micros(timestamp.cast("timestamp_ltz")))
    return when(typeof(timestamp) == "timestamp", ltz_as_utc).otherwise(
        timestamp.cast("timestamp_ntz")
    )


def hour_bucket(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY/MM/DD/HH` in UTC."""
    return _format_timestamp_prefix(timestamp, "YYYY-MM-DD HH", separator="/")


def day_bucket(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY/MM/DD` in UTC."""
    return _format_timestamp_prefix(timestamp, "YYYY-MM-DD", separator="/")


def compact_stamp(timestamp: Column) -> Column:
    """Format a timestamp as `YYYYMMDDHHMMSS` in UTC, dropping fractional seconds."""
    return _format_timestamp_prefix(timestamp, "YYYY-MM-DD HH:MM:SS", separator="")


def day_of_bucket(bucket: Column) -> Column:
    """Extract the `YYYY/MM/DD` part of an hour bucket."""
    return substring(bucket, 1, len("YYYY/MM/DD"))


def bucket_start(bucket: Column) -> Column:
    """Parse a `YYYY/MM/DD/HH` bucket into its start timestamp, or null if the date or hour is invalid."""
    year, month, day, hour = (
        split_part(bucket, lit("/"), lit(n)).try_cast("int") for n in (1, 2, 3, 4)
    )
    return when(
        year > 0, try_make_timestamp_ntz(year, month, day, hour, lit(0), lit(0))
    )


def epoch_hours(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_ntz_literal(EPOCH)).cast("decimal(24,6)") * 1_000_000
    ).cast("bigint")


def from_epoch(unit: str, offset: Column) -> Column:
    """Convert an offset from the Unix epoch, in a `unit` such as HOUR or MICROSECOND, to a TIMESTAMP_NTZ."""
    return timestamp_add(unit, offset, timestamp_ntz_literal(EPOCH))


def _format_timestamp_prefix(
    timestamp: Column, template: str, separator: str
) -> Column:
    """Truncate the UTC timestamp string to the length of `template` and replace its delimiters with `separator`."""
    text = substring(as_utc(timestamp).cast("string"), 1, len(template))
    for delimiter in "- :":
        if delimiter in template:
            text = replace(text, lit(delimiter), lit(separator))
    return text


def outermost_periods(periods: Iterable[str] | None) -> list[str]:
    """Deduplicate periods and drop those nested in another. None means all time and returns `[""]`."""
    outermost: list[str] = []
    for period in [""] if periods is None else sorted(map(check_period, periods)):
        if not outermost or not period.startswith(outermost[-1]):
            outermost.append(period)
    return outermost

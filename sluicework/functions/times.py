"""Timestamp parsing and bucketing. All functions are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    substring,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3_600

_ISO_EXTENDED = r"\d{4}-\d\d-\d\dT\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_ISO_BASIC = r"\d{8}T\d\d(?:\d\d(?:\d\d(?:[.,]\d+)?)?)?"
_ISO_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_DATE_TIME = rf"\A(?!0000)({_ISO_EXTENDED}|{_ISO_BASIC})({_ISO_ZONE})?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def parse_local_time(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 date-time as ``timestamp_ntz``, ignoring any offset; null if invalid."""
    local_time = regexp_extract(text, _ISO_DATE_TIME, 1)
    with_colons = regexp_replace(local_time, r"(?<=T\d\d|T\d{4})(?=\d)", ":")
    extended = regexp_replace(with_colons, r"\A(\d{4})(\d\d)", "$1-$2-")
    local_time = when(substring(text, 5, 1) == "-", local_time).otherwise(extended)
    return replace(local_time, lit(","), lit(".")).try_cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date-time as ``timestamp``, assuming UTC if it has no offset; null if invalid."""
    utc_offset = regexp_replace(regexp_extract(text, _ISO_DATE_TIME, 2), r"\A\z", "Z")
    return concat(parse_local_time(text).cast("string"), utc_offset).try_cast(
        "timestamp"
    )


def from_epoch(amount: Column, unit: str) -> Column:
    """Return the UTC timestamp ``amount`` whole units, such as ``HOUR``, after the Unix epoch."""
    return timestamp_add(unit, amount, _epoch())


def from_epoch_millis(millis: Column, first_year: int, last_year: int) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if outside the inclusive year range."""
    start, end = (
        datetime(year, 1, 1, tzinfo=UTC).timestamp() * 1000
        for year in (first_year, last_year + 1)
    )
    micros = floor(millis) * 1000 + rint((millis - floor(millis)) * 1000).cast("bigint")
    return when((millis >= start) & (millis < end), from_epoch(micros, "MICROSECOND"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact epoch seconds, as a decimal."""
    return (timestamp - _epoch()).cast("decimal(18,6)")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to integer epoch seconds, rounding down."""
    return floor(epoch_seconds(timestamp)).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch(unix_micros(timestamp), "MICROSECOND")


def run_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYYMMDD_HHMMSS``. ``date_format`` would shift times in a DST gap."""
    return translate(substring(timestamp.cast("string"), 1, 19), " -:", "_")

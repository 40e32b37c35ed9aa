"""Timestamp expressions that are independent of the session time zone."""

import zoneinfo
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# An ISO 8601 timestamp with a UTC offset. Group 1 captures the local date and time.
ISO_INSTANT = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset. Return null for any other input."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_offset_minutes(text: Column) -> Column:
    """Return the UTC offset of an ISO 8601 timestamp in minutes, e.g. 330 for `+05:30`."""
    local_as_utc = F.regexp_replace(text, ISO_INSTANT, "$1Z").try_cast("timestamp")
    return (micros_between(parse_instant(text), local_as_utc) / MICROS_PER_MINUTE).cast(
        "int"
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_units(micros: Column, micros_per_unit: int) -> Column:
    """Floor a duration to whole units, using integer division to avoid floating-point error."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(micros_per_unit)), F.lit(micros_per_unit)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor_units(micros_between(start, end), MICROS_PER_SECOND)


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_units(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def format_instant(
    timestamp: ColumnOrName, pattern: str, zone: Column | None = None
) -> Column:
    """Format a timestamp in the given time zone, defaulting to UTC."""
    local_timestamp = (
        timestamp if zone is None else F.from_utc_timestamp(timestamp, zone)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.date_format(
        F.timestamp_add("MICROSECOND", F.unix_micros(local_timestamp), epoch), pattern
    )


@cache
def _zone_names() -> str:
    """Return the IANA time zone names supported by the JVM as a space-separated string."""
    jvm = SparkSession.active()._jvm
    zone_id_cls = jvm.java.time.ZoneId
    jvm_zones = " ".join(
        jvm.String.join(" ", ids)
        for ids in (zone_id_cls.getAvailableZoneIds(), zone_id_cls.SHORT_IDS.keySet())
    )
    return " ".join(
        sorted(zoneinfo.available_timezones().intersection(jvm_zones.split()))
    )


def zone_or_utc(zone: Column) -> Column:
    """Return `zone` if it is a supported IANA name, else `UTC`. An unknown time zone would fail the Spark query."""
    return F.when(
        F.array_contains(F.split(F.lit(_zone_names()), " "), zone), zone
    ).otherwise("UTC")

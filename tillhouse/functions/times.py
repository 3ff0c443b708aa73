"""Helpers for event times, dates and window labels.

Times are represented as epoch milliseconds. Dates and labels use the shop's time zone, while
timestamp strings are parsed in a separately configured zone. Both default to UTC regardless of the
Spark session time zone, and can be overridden with the settings below. Invalid time values produce
null instead of an error.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHOP_ZONE_SETTING = "spark.tillhouse.shopTimeZone"
WRITTEN_ZONE_SETTING = "spark.tillhouse.writtenTimeZone"

MS_PER_SECOND = 1_000
MINUTE_MS = 60 * MS_PER_SECOND
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def get_time_zone(config_key: str, spark: SparkSession | None = None) -> str:
    """Return the time zone set under `config_key`, using the active session by default."""
    return (spark or SparkSession.active()).conf.get(config_key, "UTC")


def epoch_ms(text: Column, zone: str | None = None) -> Column:
    """Parse a valid timestamp in strict `yyyy-MM-dd HH:mm:ss` format to epoch milliseconds."""
    zone = zone or get_time_zone(WRITTEN_ZONE_SETTING)
    timestamp = F.concat(text, F.lit("Z" if zone == "UTC" else f" {zone}")).try_cast(
        "timestamp"
    )
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"), F.unix_millis(timestamp)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def _null_if_out_of_range(ms: Column) -> Column:
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def ms_to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_null_if_out_of_range(ms))


def floor_to_window(ms: Column, size_ms: int) -> Column:
    """Return the start of the epoch-aligned window that contains `ms`."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def to_local_time(ms: Column, zone: str | None = None) -> Column:
    """Shift epoch milliseconds so that, read as UTC, they give the shop's wall-clock time."""
    zone = zone or get_time_zone(SHOP_ZONE_SETTING)
    return (
        ms
        if zone == "UTC"
        else F.unix_millis(F.from_utc_timestamp(ms_to_timestamp(ms), zone))
    )


def day_of(ms: Column, zone: str | None = None) -> Column:
    """Convert epoch milliseconds to a local calendar date."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(to_local_time(ms, zone)) / DAY_MS).cast("int")
    )


def end_of_day_ms(day: Column) -> Column:
    """Return the midnight at the end of `day` in epoch milliseconds."""
    local_midnight = F.timestamp_millis((F.unix_date(day).cast("long") + 1) * DAY_MS)
    return F.unix_millis(
        F.to_utc_timestamp(local_midnight, get_time_zone(SHOP_ZONE_SETTING))
    )


def format_timestamp(ms: Column) -> Column:
    """Format a whole-second time as `yyyy-MM-dd HH:mm:ss`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "MILLISECOND", _null_if_out_of_range(to_local_time(ms)), epoch
    ).cast("string")


def window_bound_columns(start_ms: Column, size_ms: int) -> dict[str, Column]:
    """Return the `stt` and `edt` columns for the window that starts at `start_ms`."""
    return {
        "stt": format_timestamp(start_ms),
        "edt": format_timestamp(F.try_add(start_ms, F.lit(size_ms))),
    }


def age_in_years(birthday: Column, as_of_date: Column) -> Column:
    """Compute the age from a birthday string in 365-day years, truncated toward zero."""
    return (F.datediff(as_of_date, parse_date(birthday)) / 365).cast("int")


def start_of_day_ms(day: date) -> int:
    """Return the start of `day` in epoch milliseconds."""
    return to_epoch_ms(
        datetime.combine(day, time(), ZoneInfo(get_time_zone(SHOP_ZONE_SETTING)))
    )


def to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime (UTC if naive) to epoch milliseconds, truncated to whole seconds."""
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp()) * MS_PER_SECOND

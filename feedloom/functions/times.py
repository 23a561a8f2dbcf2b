"""Timestamp parsing and calendar attributes. The session time zone must be UTC."""

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.lambdas import bind_once

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_ISO_8601 = r"""(?x)
    \A (?<year>(?!0000)\d{4}) (?<dash>-?) (?<month>\d\d) \k<dash> (?<day>\d\d)
    (?: [T\x20] (?<hour>\d\d)
        (?: (?<colon>:?) (?<minute>\d\d) (?: \k<colon> (?<second>\d\d) (?: [.,] (?<fraction>\d+) )? )? )?
        (?<zone> Z | [+-]\d\d (?: :?\d\d )? )?
    )? \z"""

# The most common format, which Spark can cast directly.
_RFC_3339 = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)

# Capture groups: year; dash, week and weekday, or month and day; time of day; UTC offset sign, hours and minutes.
_ISO_8601_PARTS = r"""(?x)
    \A ((?!0000)\d{4}) (?: (-?) W(\d\d) (?: \2 ([1-7]) )? | (-?\d\d-?\d\d) )
    (?: ([T\x20][0-9:.,]+) (?: Z | ([+-]) ([01]\d|2[0-3]) (?: :?([0-5]\d) )? )? )? \z"""


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def day_start(day: date) -> datetime:
    """Return midnight UTC at the start of the day."""
    return datetime.combine(day, time(), UTC)


def local_date(moment: datetime, timezone: str) -> date:
    """Return the date of a datetime in the given time zone."""
    return to_utc(moment).astimezone(ZoneInfo(timezone)).date()


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999 (e.g. values sent in milliseconds)."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def _parse_iso_calendar_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 calendar date or date-time as a timestamp, returning null if invalid.

    Spark's cast accepts some non-ISO strings ('2026', '2026-1-8') and rejects some valid ones
    ('2026-01-08T05:00Z'), so the input is validated and normalized to the full format first.
    """
    normalized = F.regexp_replace(
        text,
        _ISO_8601,
        "${year}-${month}-${day} ${hour}:${minute}:${second}.${fraction}0${zone}",
    )
    zero_filled = F.regexp_replace(normalized, "(?<=[ :])(?=[:.])", "00")
    return F.when(text.rlike(_ISO_8601), zero_filled.try_cast("timestamp"))


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, including week dates and offsets beyond 18 hours, which Spark doesn't support."""
    (
        year,
        week,
        weekday,
        month_and_day,
        time_part,
        offset_sign,
        offset_hours,
        offset_minutes,
    ) = (
        F.regexp_extract(text, _ISO_8601_PARTS, group)
        for group in (1, 3, 4, 5, 6, 7, 8, 9)
    )

    def to_int(digits: Column, default: int | None = None) -> Column:
        return F.coalesce(digits.try_cast("int"), F.lit(default))

    # An ISO week belongs to the year of its Thursday, and week 1 contains January 4.
    monday = F.date_add(
        F.trunc(F.make_date(to_int(year), F.lit(1), F.lit(4)), "week"),
        (to_int(week) - 1) * 7,
    )
    week_date = F.when(
        F.year(F.date_add(monday, 3)) == to_int(year),
        F.date_add(monday, to_int(weekday, 1) - 1),
    )
    local_text = F.concat(
        F.when(week != "", week_date.cast("string")).otherwise(
            F.concat(year, month_and_day)
        ),
        time_part,
    )
    offset = (60 * to_int(offset_hours, 0) + to_int(offset_minutes, 0)) * F.when(
        offset_sign == "-", -1
    ).otherwise(1)
    return F.coalesce(
        _parse_iso_calendar_timestamp(text),
        _parse_iso_calendar_timestamp(local_text) - F.make_dt_interval(mins=offset),
    )


def from_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 date or date-time as a timestamp, returning null if invalid. The time zone defaults to UTC."""
    return F.coalesce(
        F.when(text.rlike(_RFC_3339), text.try_cast("timestamp")),
        bind_once(text, _parse_iso_timestamp),
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def is_within_hours_after(moment: Column, start: Column, hours: int) -> Column:
    """Check whether the timestamp is in the half-open interval [start, start + hours)."""
    return micros_between(start, moment).between(0, hours * MICROS_PER_HOUR - 1)


def is_in_date_range(moment: Column, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp is in the inclusive UTC date range, in a form that allows predicate pushdown."""
    return moment.between(
        day_start(start_date), datetime.combine(end_date, time.max, UTC)
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"The range of days ends ({end_date}) before it starts ({start_date})."
        )
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def hour_start(moment: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return F.date_trunc("hour", moment)


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(F.to_date(moment), "week")


def date_key(moment: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return F.year(moment) * 10_000 + F.month(moment) * 100 + F.day(moment)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD `date_key` back to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def is_weekend(day: Column) -> Column:
    """Check whether the day is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def time_of_day(hour: Column) -> Column:
    """Bucket an hour (0-23) into morning, afternoon, evening or night."""
    return (
        F.when(hour.between(5, 11), "morning")
        .when(hour.between(12, 16), "afternoon")
        .when(hour.between(17, 20), "evening")
        .otherwise("night")
    )

"""Instants, time text and time buckets. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName, to_column

SECOND = timedelta(seconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LOCAL_TIME = rf"\A{DAY_PATTERN}[T ]{CLOCK_PATTERN}(?:\.[0-9]{{1,6}})?"
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_micros(length: timedelta) -> int:
    """A duration in whole microseconds."""
    return length // timedelta(microseconds=1)


def in_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A ``datetime`` without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_lit(moment: datetime) -> Column:
    """A literal instant."""
    return F.timestamp_micros(F.lit(to_micros(in_utc(moment) - EPOCH)))


def lookback_dates(end: datetime, width: timedelta) -> list[str]:
    """The UTC days, as ``YYYY-MM-DD``, that the ``width`` up to and including ``end`` touches."""
    first = (in_utc(end) - width).date()
    last = in_utc(end).date()
    return [
        str(first + timedelta(days=days)) for days in range((last - first).days + 1)
    ]


def parse_time(text: ColumnOrName) -> Column:
    """Read ISO time text as an instant; text without an offset is UTC.

    Anything but a full date and clock time is null, including the partial forms that a cast accepts.
    """
    text = to_column(text)
    zoned = F.when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return zoned.try_cast("timestamp")


def extract_local_time(text: ColumnOrName) -> Column:
    """The ``YYYY-MM-DD HH:MM:SS`` that readable time text shows, its offset cut off and not applied."""
    return F.when(
        parse_time(text).isNotNull(), F.translate(F.substring(text, 1, 19), "T", " ")
    )


def parse_utc_offset(text: ColumnOrName) -> Column:
    """Read an offset such as ``05:30:00`` or ``-04:00:00`` as an interval; other text is null."""
    text = to_column(text)
    return F.when(text.rlike(rf"\A[+-]?{CLOCK_PATTERN}\z"), text).try_cast(
        "interval hour to second"
    )


def to_utc_ntz(time: ColumnOrName) -> Column:
    """What a UTC clock shows at an instant, as a timestamp without zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_timestamp_ntz(clock: Column) -> Column:
    """A timestamp without zone as ``YYYY-MM-DD HH:MM:SS``, its fraction cut."""
    return F.substring_index(clock.cast("string"), ".", 1)


def utc_day(time: ColumnOrName) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(time_bucket(time, timedelta(days=1)).cast("int"))


def utc_year(time: ColumnOrName) -> Column:
    """The UTC calendar year of an instant, which is its season."""
    return F.year(utc_day(time))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end`` minus ``start`` in seconds, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def shift_time(time: ColumnOrName, by: timedelta) -> Column:
    """Move an instant by elapsed time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(by))


def floor_time(time: ColumnOrName, width: timedelta = SECOND) -> Column:
    """The latest multiple of ``width`` since the epoch that is not after ``time``."""
    elapsed = F.unix_micros(time)
    return F.timestamp_micros(elapsed - F.pmod(elapsed, F.lit(to_micros(width))))


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """The number of whole ``width`` periods between the epoch and ``time``, rounded down."""
    elapsed = F.unix_micros(time)
    step = F.lit(to_micros(width))
    return F.call_function("div", elapsed - F.pmod(elapsed, step), step)


def time_grid(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """The instants from ``start`` up to and including ``end``; null if a bound is null or reversed."""
    first = F.unix_micros(start)
    last = F.unix_micros(end)
    ticks = F.sequence(first, last, F.lit(to_micros(step)).cast("bigint"))
    return F.when(
        first <= last, F.transform(ticks, lambda tick: F.timestamp_micros(tick))
    )

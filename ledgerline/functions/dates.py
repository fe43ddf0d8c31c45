"""Date and time expressions.

All of them work on UTC instants through epoch arithmetic, so their results
do not depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.config import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, utc_date


def timestamp_literal(ts: datetime) -> Column:
    """A TIMESTAMP literal for an instant (naive values are read as UTC)."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)))


def date_literal(ts: datetime) -> Column:
    """The UTC calendar day of an instant, as a DATE literal."""
    return F.to_date(F.lit(utc_date(ts).isoformat()))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp: a live bar at 14:23 and the midnight
    bar of the same day share their day."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC of a DATE, as a TIMESTAMP."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


_DATE_ONLY = r"^(\d{4})-(\d{2})-(\d{2})\z"
_DATE_SPACE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_DATE_T_TIME_Z = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)Z\z"


def _make_utc(text: Column, pattern: str, with_time: bool) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    hour, minute, second = (part(4), part(5), part(6)) if with_time else (F.lit(0), F.lit(0), F.lit(0))
    built = F.try_make_timestamp(part(1), part(2), part(3), hour, minute, second.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(pattern), built)


def parse_timestamp(text: Column) -> Column:
    """Parse a provider start date into a UTC TIMESTAMP.

    Accepted forms are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-ddTHH:mm:ssZ``; every other text (error strings, junk, text with
    surrounding spaces, impossible dates) and NULL give NULL.
    """
    return F.coalesce(
        _make_utc(text, _DATE_ONLY, with_time=False),
        _make_utc(text, _DATE_SPACE_TIME, with_time=True),
        _make_utc(text, _DATE_T_TIME_Z, with_time=True),
    )


_ISO_DAY = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def parse_iso_date(text: Column) -> Column:
    """Parse ``year-month-day`` card dates, month and day with one or two digits.

    ``2024-1-5`` gives 2024-01-05; anything else, impossible dates included,
    gives NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_DAY, i).cast("int")

    built = F.try_make_timestamp(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(_ISO_DAY), utc_day(built))


def freshness_cutoff(as_of: Column) -> Column:
    """The time a snapshot must reach to count as current: 23 hours before
    ``as_of``, and one more day when ``as_of`` falls on a Sunday (UTC)."""
    micros = F.unix_micros(as_of)
    sunday = F.dayofweek(utc_day(as_of)) == 1
    back = F.lit(23 * MICROS_PER_HOUR) + F.when(sunday, F.lit(MICROS_PER_DAY)).otherwise(F.lit(0))
    return F.timestamp_micros(micros - back)


def calendar_spine(last_day: Column, days: int) -> Column:
    """Array of the ``days`` consecutive dates ending on ``last_day``."""
    return F.sequence(F.date_sub(last_day, days - 1), last_day)

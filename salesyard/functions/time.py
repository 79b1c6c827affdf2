"""Instants and UTC calendar keys, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# The last second of year 9999 (UTC), the end of the supported timestamp range.
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_text_to_timestamp(c: Column) -> Column:
    """All-digit Unix seconds as a timestamp; NULL unless all digits (or out of range)."""
    seconds = c.try_cast("long")
    ok = c.rlike(r"^[0-9]+$") & (seconds <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_seconds(seconds))


def parse_instant(c: Column) -> Column:
    """ISO-8601 text to an instant: an offset or ``Z`` is applied, no zone means UTC.

    Needs a full date; a date alone is its midnight in UTC. Accepts ``T`` or a space
    before the time and optional fractions of a second; anything else gives NULL.
    """
    text = F.trim(c)
    date = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    zoned = text.rlike(date + r"[T ][0-9:.]+ ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    plain = text.rlike(date + r"[T ][0-9:.]+$")
    utc = F.when(zoned, text).when(plain, F.concat(text, F.lit("Z"))).when(text.rlike(date + "$"), F.concat(text, F.lit("T00:00:00Z")))
    return utc.try_cast("timestamp")


def _utc_day(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return _utc_day(ts)


def utc_month_key(ts: Column) -> Column:
    """The UTC ``yyyy-MM`` of an instant; NULL with it."""
    return F.date_format(_utc_day(ts), "yyyy-MM")


def utc_year(ts: Column) -> Column:
    """The UTC year of an instant."""
    return F.year(_utc_day(ts))

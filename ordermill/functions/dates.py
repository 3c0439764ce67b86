"""Date and timestamp helpers. Date arithmetic uses UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400
_LARGEST_LONG = 2**63 - 1


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    return F.lit(in_utc(moment))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_of(date: Column | str) -> Column:
    return F.trunc(date, "month")


def utc_day(moment: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _SECONDS_PER_DAY)


def next_month_start(month: Column | str) -> Column:
    """Return the month-end cutoff: 00:00 UTC on the first day of the next month."""
    return utc_midnight(F.add_months(month, 1))


def add_microseconds(moment: Column | str, microseconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + microseconds)


def newest_first_sort_key(moment: Column | str) -> Column:
    """Return an ascending sort key that orders timestamps newest first, with nulls last."""
    return F.coalesce(-F.unix_micros(moment), F.lit(_LARGEST_LONG))

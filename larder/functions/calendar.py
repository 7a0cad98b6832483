"""Calendar features, and UTC truncation that is independent of the session time zone."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_FEATURES = ("day_of_week", "month", "day_of_month", "is_weekend")

_SATURDAY = 5
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def calendar_features(date: Column) -> dict[str, Column]:
    """Return weekday (Monday is 0), month, day of month and a 0/1 weekend flag, keyed by name."""
    weekday = F.weekday(date)
    values = (
        weekday,
        F.month(date),
        F.dayofmonth(date),
        (weekday >= _SATURDAY).cast("int"),
    )
    return dict(zip(CALENDAR_FEATURES, values, strict=True))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def is_one_of(column: str, dates: Collection[datetime.date | None]) -> Column:
    """Build an ``IN`` predicate on a date column, also matching null if ``dates`` contains None."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(filter(None, dates)))
    in_dates = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return in_dates | F.isnull(column) if None in dates else in_dates

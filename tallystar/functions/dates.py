"""Date keys and calendar arithmetic that do not depend on the session time zone."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(ts: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def truncate_to_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(ts), "month")


def month_key(ts: Column | str) -> Column:
    """Convert a timestamp to an integer month key (yyyymm)."""
    return F.year(ts) * 100 + F.month(ts)


def date_key(ts: Column | str) -> Column:
    """Convert a timestamp to an integer date key (yyyymmdd)."""
    return month_key(ts) * 100 + F.dayofmonth(ts)


def month_index(ts: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(ts) * 12 + F.month(ts) - 1


def add_days(ts: Column | str, days: Column | str) -> Column:
    """Add whole days to a timestamp, preserving its time of day."""
    return F.timestamp_add("DAY", days, ts)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of full hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("long")


def last_date_on_or_before(key: Column) -> Column:
    """Return the latest valid date whose date key is at most `key`.

    Accepts any integer, because users write range bounds such as 20200299 or 20200000 that are
    not valid dates but still define a cutoff.
    """
    key = F.greatest(key, F.lit(0))
    year = F.floor(key / 10000)
    month = F.floor(key / 100) % 100
    day = key % 100
    year_start = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    month_start = F.add_months(year_start, (F.least(month, F.lit(12)) - 1).cast("int"))
    return F.when(
        month.between(1, 12),
        F.least(
            F.date_add(month_start, (day - 1).cast("int")), F.last_day(month_start)
        ),
    ).otherwise(F.last_day(month_start))


def within_date_keys(ts_col: str, from_key: int, to_key: int) -> Column:
    """Check whether a timestamp's date key falls within an inclusive range.

    Converts the bounds to timestamps, rather than the column to a date key, so that Spark can push
    both predicates down to the scan.
    """
    start = _first_midnight_on_or_after(from_key)
    stop = _first_midnight_on_or_after(to_key + 1)
    return (F.col(ts_col) >= start) & (F.col(ts_col) < stop)


def _first_midnight_on_or_after(key: int) -> Column:
    """Return midnight on the earliest valid date whose date key is at least `key`."""
    ordinals = range(1, date.max.toordinal() + 1)
    ordinal = 1 + bisect_left(
        ordinals, key, key=lambda n: int(f"{date.fromordinal(n):%Y%m%d}")
    )
    days_since_epoch = ordinal - date(1970, 1, 1).toordinal()
    return F.date_from_unix_date(F.lit(days_since_epoch)).cast("timestamp_ntz")

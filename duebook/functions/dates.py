"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    concat,
    last_day,
    lit,
    lpad,
    make_dt_interval,
    trunc,
    year,
)

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_period(column: str, since: date | None, until: date | None = None) -> Column:
    """Check whether a timestamp is between ``since`` and ``until``, inclusive. ``None`` means unbounded.

    Date bounds are interpreted as midnight, so pass a datetime as ``until`` to include the whole last day.
    """
    condition = lit(True)
    if since is not None:
        condition &= col(column) >= timestamp_ntz_literal(since)
    if until is not None:
        condition &= col(column) <= timestamp_ntz_literal(until)
    return condition


def in_trailing_days(
    column: str, run_date: date, days: int, *, include_today: bool
) -> Column:
    """Check whether a date or timestamp is in the ``days`` full days before ``run_date``, or optionally on that day."""
    end = run_date + timedelta(days=1) if include_today else run_date
    return (col(column) >= run_date - timedelta(days=days)) & (col(column) < end)


def truncate_to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_day(column), "month")


def format_month(month: Column, *, padded: bool) -> Column:
    """Format a month as ``2018-07`` if ``padded``, else ``2018-7``. Only zero-padded labels sort chronologically."""
    month_number = F.month(month).cast("string")
    return concat(
        year(month).cast("string"),
        lit("-"),
        lpad(month_number, 2, "0") if padded else month_number,
    )


def calendar_month_diff(end: str, start: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def is_month_end(column: str) -> Column:
    return col(column) == last_day(column)


def next_month_end(column: str) -> Column:
    return last_day(add_months(column, 1))


def epoch_micros(column: str) -> Column:
    """Convert a timezone-naive timestamp to microseconds since the Unix epoch, treating every day as 24 hours."""
    return call_function(
        "div",
        col(column) - timestamp_ntz_literal(_EPOCH),
        timedelta_to_interval(timedelta(microseconds=1)),
    )


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timedelta_to_interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))

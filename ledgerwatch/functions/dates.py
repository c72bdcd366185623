"""Calendar fields of ``transactiondate``. Times are wall-clock times: no time zone is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.settings import NIGHT_HOURS

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def week_no(date_expr: str = "transactiondate") -> str:
    """Return SQL for the seven-day bucket index of a date or timestamp, counted from 1970-01-01."""
    return f"floor(unix_date(date({date_expr})) / 7)"


def calendar_fields(night_hours: Sequence[int] = NIGHT_HOURS) -> dict[str, Column]:
    """Return the hour, weekday (Monday is 0), day name, month, and 0/1 weekend and night flags."""
    hours_sql = ", ".join(str(hour) for hour in night_hours) or "-1"
    day_names_sql = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return {
        "hour": F.expr("hour(transactiondate)"),
        "day_of_week": day_of_week(),
        "day_name": F.expr(f"array({day_names_sql})[weekday(transactiondate)]"),
        "month": F.expr("month(transactiondate)"),
        "is_weekend": F.expr("int(weekday(transactiondate) >= 5)"),
        "is_night": F.expr(f"int(hour(transactiondate) IN ({hours_sql}))"),
    }


def day_of_week() -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday("transactiondate")


def hour_bin() -> Column:
    """Return the start hour of the transaction's three-hour bin."""
    return F.expr("int(hour(transactiondate) DIV 3 * 3)")


def spend_date() -> Column:
    """Return the calendar date of the transaction."""
    return F.expr("date(transactiondate)")


def month_start() -> Column:
    """Truncate the transaction date to the first day of the month."""
    return F.trunc(spend_date(), "month")


def arrived_later_than(days: int) -> str:
    """Return a SQL predicate for records received over ``days`` days after their transaction."""
    return f"(received_at > transactiondate + INTERVAL {days} DAYS)"

"""Date helpers for order months, delivery times and dated folder names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from tillhouse.functions.sql import date_literal

LATE_AFTER_DAYS = 7

ORDER_MONTH = "trunc(order_date, 'month')"
DELIVERY_DAYS = "datediff(delivery_date, order_date)"
IS_LATE = f"({DELIVERY_DAYS} > {LATE_AFTER_DAYS})"


def date_array(dates: Iterable[date | None]) -> str:
    return f"cast(array({', '.join(map(date_literal, dates))}) as array<date>)"


def next_load_date(load_dates: Sequence[date]) -> str:
    """Return SQL for the date that follows a row's ``load_date`` in ascending ``load_dates``; null for the last."""
    dates_expr = date_array([*load_dates, None])
    return f"{dates_expr}[int(array_position({dates_expr}, load_date))]"


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def format_folder_date(day: date) -> str:
    """Format a date as yyyyMMdd."""
    return day.isoformat().replace("-", "")


def folder_day(name: str) -> date | None:
    """Parse a yyyyMMdd folder name as a date, or return ``None`` for any other name."""
    try:
        return datetime.strptime(name, "%Y%m%d").date() if len(name) == 8 else None
    except ValueError:
        return None

"""Delivery lead times and order backlog, measured against the company calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.dates import DELIVERY_DAYS, LATE_AFTER_DAYS
from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.operators.as_of import (
    DATE_BIN,
    date_bin_expr,
    explode_date_bins,
    effective_on,
)
from tillhouse.operators.joins import skew_aware_join


def delivery_working_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each delivered order's lead time in calendar days, working days and days missing from the calendar.

    The calendar is encoded as two bitmasks per 32-day bin. Each order is joined only to the bins it overlaps,
    usually one or two, and the set bits within its date range are counted.
    """
    orders, calendar = read_current_rows(spark, source_dir, "orders", "date")
    day_bit = "shiftleft(1L, unix_date(calendar_date) & 31)"
    calendar_masks = calendar.groupBy(
        *named_columns(**{DATE_BIN: date_bin_expr("calendar_date")})
    ).agg(
        *named_columns(
            known=f"bit_or({day_bit})",
            working=f"bit_or(if(working_day = 1, {day_bit}, 0L))",
        )
    )
    min_bin, max_bin = calendar_masks.selectExpr(
        f"coalesce(min({DATE_BIN}), 0)", f"coalesce(max({DATE_BIN}), 0)"
    ).first()
    start_bin, end_bin = (
        f"least(greatest({date_bin_expr(date_col)}, {min_bin}), {max_bin})"
        for date_col in ("order_date", "delivery_date")
    )
    delivered_orders = orders.filter("delivery_date >= order_date")
    binned_orders = delivered_orders.selectExpr(
        "*", f"explode(sequence({start_bin}, {end_bin})) as {DATE_BIN}"
    )

    def build_prefix_mask(date_col: str) -> str:
        return f"(shiftleft(1L, least(greatest(unix_date({date_col}) + 1 - 32 * {DATE_BIN}, 0), 32)) - 1)"

    def count_days(mask_col: str) -> str:
        range_mask = f"({build_prefix_mask('delivery_date')} - {build_prefix_mask('order_date')})"
        return f"int(coalesce(sum(bit_count({mask_col} & {range_mask})), 0))"

    return (
        skew_aware_join(binned_orders, calendar_masks, DATE_BIN, ["order_key"], "left")
        .groupBy("order_key", "store_key", *named_columns(calendar_days=DELIVERY_DAYS))
        .agg(
            *named_columns(
                working_days=count_days("working"), known_days=count_days("known")
            )
        )
        .selectExpr(
            "* except (known_days)", "calendar_days - known_days as unknown_days"
        )
    )


def delivery_open_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each store's open and overdue orders at the end of every calendar day before the latest load.

    An order emits +1 when it opens or becomes overdue, and -1 on delivery. Running totals of these deltas give a
    sparse backlog series per store, which is expanded to every calendar day with an as-of join.
    """
    source = open_tables(spark, source_dir)
    orders, stores, calendar = source.current_of("orders", "store", "date")
    report_dates = calendar.filter(
        f"calendar_date < {date_literal(source.latest_load('orders'))}"
    )
    report_dates = report_dates.select("calendar_date").distinct()
    start_date, end_date = map(
        date_literal,
        report_dates.selectExpr("min(calendar_date)", "max(calendar_date)").first(),
    )

    intervals = orders.filter("order_date is not null").selectExpr(
        "store_key",
        "delivery_date",
        f"stack(2, false, order_date, true, order_date + {LATE_AFTER_DAYS + 1}) as (is_overdue, since)",
    )
    daily_deltas = (
        intervals.filter("delivery_date is null or delivery_date > since")
        .selectExpr(
            "store_key",
            "is_overdue",
            "stack(2, since, 1, delivery_date, -1) as (day, step)",
        )
        .unionByName(
            stores.selectExpr(
                "store_key", "false as is_overdue", f"{start_date} as day", "0 as step"
            )
        )
        .filter(f"day <= {end_date}")
        .groupBy("store_key", *named_columns(day=f"greatest(day, {start_date})"))
        .agg(
            *named_columns(
                opened="sum(if(is_overdue, 0, step))",
                fell_due="sum(if(is_overdue, step, 0))",
            )
        )
    )
    running_window = "over (partition by store_key order by day)"
    backlog = daily_deltas.join(stores, "store_key", "left_semi").selectExpr(
        "store_key",
        "day",
        f"sum(opened) {running_window} as open_orders",
        f"sum(fell_due) {running_window} as overdue_orders",
    )
    binned_backlog = explode_date_bins(backlog, ["store_key"], "day", expr(end_date))
    binned_dates = report_dates.selectExpr(
        "calendar_date", f"{date_bin_expr('calendar_date')} as {DATE_BIN}"
    )
    return skew_aware_join(
        binned_backlog,
        binned_dates,
        DATE_BIN,
        ["store_key"],
        condition=effective_on("calendar_date", "day"),
    ).select("store_key", "calendar_date", "open_orders", "overdue_orders")

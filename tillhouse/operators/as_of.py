"""As-of joins: look up the time series record in effect on a given date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from tillhouse.functions.sql import quoted_names
from tillhouse.operators.joins import skew_aware_join

DATE_BIN = "_block"
EFFECTIVE_UNTIL = "_until"


def date_bin_expr(day: str) -> str:
    """Return a SQL expression for the index of the 32-day bin containing ``day``."""
    return f"shiftright(unix_date({day}), 5)"


def effective_on(day: str, since: str) -> str:
    return (
        f"{day} >= {since} and ({EFFECTIVE_UNTIL} is null or {day} < {EFFECTIVE_UNTIL})"
    )


def explode_date_bins(
    series: DataFrame, key: Sequence[str], since: str, horizon: Column
) -> DataFrame:
    """Explode each record into one row per date bin in which it is effective, up to the ``horizon`` date.

    A record is effective until the next one for its key. Joining on the bin turns a range join into an equi-join
    that compares a date with at most 32 records per key. The series must be unique by key and date, which
    also bounds each key's window by the number of days.
    """
    next_date = (
        f"lead({since}) over (partition by {quoted_names(key)} order by {since})"
    )
    intervals = series.withColumns(
        {EFFECTIVE_UNTIL: expr(next_date), "_horizon": horizon}
    ).filter(f"{since} <= _horizon")
    bins = f"sequence({date_bin_expr(since)}, {date_bin_expr(f'least({EFFECTIVE_UNTIL} - 1, _horizon)')})"
    return intervals.selectExpr("*", f"explode({bins}) as {DATE_BIN}").drop("_horizon")


def as_of_join(
    facts: DataFrame,
    series: DataFrame,
    key: Sequence[str],
    day: str,
    since: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join each fact to the latest record for its key with ``since`` on or before ``day``."""
    max_effective_date = series.agg(F.max(since)).scalar()
    binned_series = explode_date_bins(series, key, since, max_effective_date)
    binned_facts = facts.withColumn(
        DATE_BIN, least(day, max_effective_date)
    ).withColumn(DATE_BIN, expr(date_bin_expr(DATE_BIN)))
    return skew_aware_join(
        binned_facts,
        binned_series,
        [*key, DATE_BIN],
        spread_by,
        "left",
        effective_on(day, since),
    ).drop(DATE_BIN, EFFECTIVE_UNTIL)

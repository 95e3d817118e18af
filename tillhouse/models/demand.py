"""Monthly demand forecast by store and category.

Sales for a single store and category are too noisy to extrapolate, so the forecast is a product of factors,
each estimated at a grain with enough data: seasonality from overall and category sales, the level from the
store, and the category share from store and overall sales combined. The factors use order line counts rather
than units, so that a single bulk order isn't mistaken for a trend.
"""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ORDER_MONTH
from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import open_tables
from tillhouse.models.common import Scored, reported
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize
from tillhouse.tables import LINE_KEY

HORIZON_MONTHS = 3
# Exponential decay for the store level: each month's weight relative to the following month.
MONTHLY_DECAY = 0.85
# Prior strengths, as pseudo-counts of order lines. They shrink a store's category mix, a category's
# seasonality and a store-category pair's units per line toward the global average.
MIX_PRIOR_LINES = 400
SEASON_PRIOR_LINES = 200
SIZE_PRIOR_LINES = 5000
# A store with no sales last month is treated as closed if its expected line count exceeds this threshold.
CLOSED_IF_EXPECTED_LINES = 7
# Months below this fraction of last year's mean monthly lines hold only outlier dates and are excluded from seasonality.
TRADING_MONTH_SHARE = 0.1


def forecast_units(
    sales: DataFrame, products: DataFrame, as_of_date: date | None
) -> Scored:
    """Forecast the three months before the month of ``as_of_date``, training on all earlier months.

    The baselines are each store-category pair's last month and its trailing twelve-month mean.
    """
    horizon_start = (
        f"add_months(trunc({date_literal(as_of_date)}, 'month'), -{HORIZON_MONTHS})"
    )
    lines = sales.filter(
        "store_key is not null and order_date is not null and quantity > 0"
    )
    categories = products.filter("category_key is not null").select(
        "product_key", "category_key"
    )
    monthly = materialize(
        skew_aware_join(lines, categories, "product_key", LINE_KEY)
        .groupBy(
            "store_key",
            "category_key",
            *named_columns(age=f"int(months_between({horizon_start}, {ORDER_MONTH}))"),
        )
        .agg(*named_columns(units="sum(quantity)", lines="count(*)"))
    )
    actuals = monthly.selectExpr(
        "store_key", "category_key", "-age as ahead", "units as sold"
    )
    backtest = (
        _forecast(monthly.filter("age > 0"))
        .join(actuals, ["store_key", "category_key", "ahead"], "left")
        .selectExpr(
            "*",
            f"add_months({horizon_start}, ahead) as forecast_month",
            "coalesce(sold, 0) as actual_units",
        )
    )
    backtest = materialize(backtest)
    metrics = backtest.agg(
        *named_columns(
            absolute_error="sum(abs(forecast_units - actual_units))",
            last_month_error="sum(abs(last_month - actual_units))",
            yearly_mean_error="sum(abs(yearly_mean - actual_units))",
        )
    )
    forecasts = backtest.select(
        "store_key", "category_key", "forecast_month", "actual_units", "forecast_units"
    )
    return Scored(forecasts, metrics.first().asDict())


def _forecast(history: DataFrame) -> DataFrame:
    """Forecast from historical ``units`` and ``lines`` per store, category and ``age`` (months before the horizon)."""
    months = (
        history.groupBy("age")
        .agg(*named_columns(units="sum(units)", lines="sum(lines)"))
        .collect()
    )
    trading_months = _filter_trading_months(
        {month.age: month.lines for month in months}
    )
    seasonality, exposure = _calendar_effects(trading_months)
    is_trading = f"age in ({', '.join(map(str, [0, *trading_months]))})"
    total_lines = max(sum(month.lines for month in months), 1)
    mean_units_per_line = sum(month.units for month in months) / total_lines

    store_category_stats = history.groupBy("store_key", "category_key").agg(
        *named_columns(
            last_month="sum(if(age = 1, units, 0))",
            yearly_mean="sum(if(age <= 12, units, 0)) / 12",
            weighted=f"sum(lines * pow({MONTHLY_DECAY}, age))",
            oldest=f"max(if({is_trading}, age, 0))",
            units="sum(units)",
            lines="sum(lines)",
        )
    )
    store_window = "over (partition by store_key)"
    global_share = f"sum(lines) over (partition by category_key) / {total_lines}"
    factors = store_category_stats.select(
        "*",
        *named_columns(
            level=f"coalesce(try_divide(sum(weighted) {store_window}, {_double_array_literal(exposure)}[max(oldest) {store_window}]), 0)",
            was_silent=f"sum(last_month) {store_window} = 0",
            share=f"(lines + {MIX_PRIOR_LINES} * {global_share}) / (sum(lines) {store_window} + {MIX_PRIOR_LINES})",
            line_size=f"(units + {SIZE_PRIOR_LINES * mean_units_per_line}D) / (lines + {SIZE_PRIOR_LINES})",
        ),
    )
    expected_lines = f"level * share * {_double_array_literal(seasonality)}[11 - ahead] * coalesce(tilt, 1)"
    # The median minimizes absolute error, and for a sum of lines it is about half a line below the mean.
    median = f"greatest({expected_lines} - 0.5, 0) * line_size"
    return (
        factors.selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS - 1})) as ahead")
        .join(
            _category_seasonality(
                history.filter(is_trading), sum(trading_months.values())
            ),
            ["category_key", "ahead"],
            "left",
        )
        .selectExpr(
            "*",
            f"if(was_silent and level > {CLOSED_IF_EXPECTED_LINES}, 0, {median}) as forecast_units",
        )
    )


def _category_seasonality(history: DataFrame, total_lines: int) -> DataFrame:
    """Compute each category's seasonal index: its share in each month of the year relative to its overall share."""
    by_season = history.groupBy(
        "category_key", *named_columns(ahead="pmod(-age, 12)")
    ).agg(*named_columns(lines="sum(lines)"))
    expected_lines = f"sum(lines) over (partition by category_key) / {max(total_lines, 1)} * sum(lines) over (partition by ahead)"
    seasonal_index = (
        f"(lines + {SEASON_PRIOR_LINES}) / ({expected_lines} + {SEASON_PRIOR_LINES})"
    )
    return by_season.selectExpr("category_key", "ahead", f"{seasonal_index} as tilt")


def _filter_trading_months(lines_by_age: dict[int, int]) -> dict[int, int]:
    threshold = (
        TRADING_MONTH_SHARE
        * sum(lines for age, lines in lines_by_age.items() if age <= 12)
        / 12
    )
    return {age: lines for age, lines in lines_by_age.items() if lines > threshold}


def _calendar_effects(
    trading_months: dict[int, int],
) -> tuple[list[float], list[float]]:
    """Return the seasonal factors for ages 1 to 12 and the cumulative weighted exposure by age, starting at age 0."""
    by_season = [
        [lines for age, lines in trading_months.items() if (age - 1) % 12 == month]
        for month in range(12)
    ]
    mean = fmean(
        [fmean(line_counts) for line_counts in by_season if line_counts] or [1]
    )
    seasonality = [
        fmean(line_counts) / mean if line_counts else 1.0 for line_counts in by_season
    ]
    exposure = [0.0]
    for age in range(1, max(trading_months, default=0) + 1):
        exposure.append(
            exposure[-1]
            + (age in trading_months) * seasonality[(age - 1) % 12] * MONTHLY_DECAY**age
        )
    return seasonality, exposure


def _double_array_literal(values: list[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast units per store and category for the last three full months, training on earlier months."""
    source = open_tables(spark, source_dir)
    sales, products = source.current_of("sales", "product")
    return reported(
        "demand forecast", forecast_units(sales, products, source.latest_load("sales"))
    )

"""Weather KPIs per location, per area and month, and over rolling date windows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    grouping,
    isnotnull,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.dates import day_label
from skyledger.functions.numbers import from_hundredths, to_hundredths
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.days import drop_null_dates, shuffled_once, with_area
from skyledger.schema import (
    CATEGORY,
    DATE,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    PRECIP_TOTAL,
    TEMP_RANGE,
)

DAY_COUNT_CATEGORIES = {"hot_days": "Hot", "rainy_days": "Rainy", "mild_days": "Mild"}

# Fallback category displayed for a day with no data.
DEFAULT_CATEGORY = "Mild"


def history_kpis(weather: DataFrame) -> DataFrame:
    """Compute one row of KPIs per location over its full history. Also supports streaming input.

    Minimums, maximums and means are exact and rounded once, half to even. Infinities are skipped.
    """
    return _select_kpis(_aggregate_with_date_range(weather, LOCATION_ID))


def location_kpis(weather: DataFrame, today: date) -> DataFrame:
    """Compute `history_kpis` plus `today_category`, which never falls back to an earlier date."""
    # Aggregating strings forces a sort-based aggregation, so the full-table pass groups by category.
    category_if_today = when(col(DATE) == today, col(CATEGORY)).alias(CATEGORY)
    partial_totals = _aggregate_with_date_range(weather, LOCATION_ID, category_if_today)
    today_category = coalesce(F.min(CATEGORY), lit(DEFAULT_CATEGORY)).alias(
        "today_category"
    )
    totals = partial_totals.groupBy(LOCATION_ID).agg(
        *_merge_aggregates(partial_totals.columns[2:]), today_category
    )
    return _select_kpis(totals, "today_category")


def header_labels(today: date) -> dict[str, Column]:
    """Build header and footer labels for a `location_kpis` row, or for a location without one."""
    last_date_label = date_format("last_date", "MMM dd, yyyy")
    category = coalesce("today_category", lit(DEFAULT_CATEGORY))
    return {
        "period_label": concat(
            day_label(col("first_date")), lit(" : "), last_date_label
        ),
        "today_label": concat(lit("Today: "), category),
        "updated_label": concat(
            lit("Updated: "), date_format(lit(today), "MMMM dd, yyyy")
        ),
    }


def dashboard_headers(
    locations: DataFrame, weather: DataFrame, today: date
) -> DataFrame:
    """Return the name, date range, today's category and update date for each row of `locations`."""
    labels = [label.alias(name) for name, label in header_labels(today).items()]
    return locations.join(location_kpis(weather, today), LOCATION_ID, "left").select(
        LOCATION_ID, "location_name", *labels
    )


def category_mix(weather: DataFrame) -> DataFrame:
    """Return each category's day count, percentage and rank per location, most frequent first.

    Rows with a null category count towards `total_days` only.
    """
    counts = weather.groupBy(LOCATION_ID, CATEGORY).agg(count("*").alias("day_count"))
    location_window = Window.partitionBy(LOCATION_ID)
    total_days = F.sum("day_count").over(location_window)
    rank = row_number().over(location_window.orderBy(desc("day_count"), CATEGORY))
    return (
        counts.withColumn("total_days", total_days)
        .filter(isnotnull(CATEGORY))
        .select(
            LOCATION_ID,
            CATEGORY,
            "day_count",
            (100.0 * col("day_count") / total_days).alias("percent_of_days"),
            rank.alias("category_rank"),
            "total_days",
        )
    )


def area_rollup(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up KPIs by area and month, by area, and as a grand total.

    The table is pre-aggregated once by location and month, and only those partial aggregates are
    joined to their area and merged. Means are therefore weighted by row, not by location.
    """
    aggregates = _partial_aggregates()
    monthly = weather.groupBy(
        LOCATION_ID, trunc(DATE, "month").alias("month_start")
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    # A zero-count placeholder row ensures that empty input still produces a grand total.
    placeholder = weather.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in ("total_days", *DAY_COUNT_CATEGORIES))
    )
    level = (
        when(grouping("area") == 1, "total")
        .when(grouping("month_start") == 1, "area")
        .otherwise("area_month")
    )
    return (
        with_area(monthly, locations)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("area", "month_start")
        .agg(
            level.alias("rollup_level"),
            count_distinct(LOCATION_ID).alias("location_count"),
            *_merge_aggregates(aggregates),
        )
        .filter((col("total_days") > 0) | (col("rollup_level") == "total"))
        .select(
            "rollup_level",
            "area",
            "month_start",
            "location_count",
            "total_days",
            *_kpi_columns(),
        )
    )


@shuffled_once
def rolling_kpis(
    weather: DataFrame,
    days_before: int = 14,
    days_after: int = 13,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute temperature extremes, day counts and rainfall in a calendar window around each date."""
    daily = (
        drop_null_dates(weather)
        .groupBy(LOCATION_ID, DATE)
        .agg(
            count("*").alias("rows"),
            F.max(TEMP_MAX).alias(TEMP_MAX),
            F.min(TEMP_MIN).alias(TEMP_MIN),
            *(expr.alias(name) for name, expr in _day_count_aggregates().items()),
            zeroifnull(F.sum(to_hundredths(col(PRECIP_TOTAL)))).alias("rain"),
        )
    )
    rolling_window = (
        Window.partitionBy(LOCATION_ID)
        .orderBy(unix_date(DATE))
        .rangeBetween(-days_before, days_after)
    )
    return daily.select(
        LOCATION_ID,
        DATE,
        F.sum("rows").over(rolling_window).alias("period_rows"),
        F.max(TEMP_MAX).over(rolling_window).alias("highest_temp"),
        F.min(TEMP_MIN).over(rolling_window).alias("lowest_temp"),
        *(
            F.sum(name).over(rolling_window).alias(name)
            for name in DAY_COUNT_CATEGORIES
        ),
        from_hundredths(F.sum("rain").over(rolling_window)).alias("total_rainfall"),
    ).withColumn("irrigation_needed", ~rules.good_rainfall(col("total_rainfall")))


def _day_count_aggregates() -> dict[str, Column]:
    return {
        name: count_if(col(CATEGORY) == category)
        for name, category in DAY_COUNT_CATEGORIES.items()
    }


def _partial_aggregates() -> dict[str, Column]:
    """Return partial aggregates that can be merged losslessly, with measures in hundredths."""
    precip = to_hundredths(col(PRECIP_TOTAL))
    temp_range = to_hundredths(col(TEMP_RANGE))
    return {
        "total_days": count("*"),
        "highest": F.max(to_hundredths(col(TEMP_MAX))),
        "lowest": F.min(to_hundredths(col(TEMP_MIN))),
        "rain_sum": F.sum(precip),
        "rain_count": count(precip),
        "swing_sum": F.sum(temp_range),
        "swing_count": count(temp_range),
        **_day_count_aggregates(),
    }


def _aggregate_with_date_range(weather: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `_partial_aggregates` and the first and last date for each group."""
    aggregates = _partial_aggregates() | {
        "first_date": F.min(DATE),
        "last_date": F.max(DATE),
    }
    return weather.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _merge_aggregates(names: Iterable[str]) -> list[Column]:
    """Return expressions that merge the named partial aggregates across groups."""
    merge_funcs = {
        "highest": F.max,
        "lowest": F.min,
        "last_date": F.max,
        "first_date": F.min,
    }
    return [merge_funcs.get(name, F.sum)(name).alias(name) for name in names]


def _select_kpis(totals: DataFrame, *extra_cols: str) -> DataFrame:
    return totals.select(
        LOCATION_ID,
        "total_days",
        "first_date",
        "last_date",
        *_kpi_columns(),
        *extra_cols,
    )


def _kpi_columns() -> list[Column]:
    return [
        from_hundredths(col("highest"), 1).alias("peak_temp"),
        from_hundredths(col("lowest"), 1).alias("lowest_temp"),
        from_hundredths(col("rain_sum"), 2, col("rain_count")).alias(
            "avg_precipitation"
        ),
        from_hundredths(col("swing_sum"), 1, col("swing_count")).alias(
            "avg_temp_swing"
        ),
        *map(col, DAY_COUNT_CATEGORIES),
    ]

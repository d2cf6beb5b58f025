"""Build the datasets for the dashboard's charts.

Each function takes stored daily records or a filtered view of them. `keys` lists the columns that
identify which chart a row belongs to, such as `["request_id", "pos"]` for a view.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    dayname,
    inline,
    lit,
    struct,
    weekday,
    weekofyear,
    when,
)

from skyledger.functions.dates import day_label, epoch_millis, iso_year
from skyledger.functions.logic import holds
from skyledger.functions.rules import is_wet
from skyledger.operators.days import drop_null_dates, replace_nan_with_null
from skyledger.operators.groups import GroupSkew, join_aggregate
from skyledger.operators.ordering import OrderedWindow, transform_ordered_groups
from skyledger.schema import (
    CATEGORY,
    PRECIP_PROBABILITY,
    DATE,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    PRECIP_TOTAL,
    TEMP_RANGE,
)
from skyledger.scratch import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def temperature_trend(
    weather: DataFrame, today: date, keys: Sequence[str] = (LOCATION_ID,)
) -> DataFrame:
    """Return daily highs and lows, with a flag and a time axis position for today's marker."""
    return (
        replace_nan_with_null(weather)
        .select(*keys, DATE, TEMP_MAX, TEMP_MIN)
        .withColumns(_today_marker_columns(today))
    )


def precipitation_series(
    weather: DataFrame, keys: Sequence[str] = (LOCATION_ID,)
) -> DataFrame:
    """Return daily precipitation totals, flagging days with any precipitation as wet."""
    return (
        replace_nan_with_null(weather)
        .select(*keys, DATE, PRECIP_TOTAL)
        .withColumns(_wet_flag_columns())
    )


def scatter_points(
    weather: DataFrame, keys: Sequence[str] = (LOCATION_ID,)
) -> DataFrame:
    """Return daily highs against precipitation probability, labelled like 'Jan 05 - Mild'."""
    return (
        replace_nan_with_null(weather)
        .select(*keys, DATE, TEMP_MAX, PRECIP_PROBABILITY, CATEGORY)
        .withColumns(_label_columns())
    )


def temp_range_calendar(
    weather: DataFrame, keys: Sequence[str] = (LOCATION_ID,)
) -> DataFrame:
    """Return daily temperature ranges with their ISO week and weekday as axis labels."""
    return (
        replace_nan_with_null(weather)
        .select(*keys, DATE, TEMP_MAX, TEMP_MIN, TEMP_RANGE)
        .withColumns(_calendar_columns())
    )


def with_chart_columns(weather: DataFrame, today: date) -> DataFrame:
    """Add the derived columns of the four charts above, so one table can serve them all."""
    chart_columns = (
        _today_marker_columns(today)
        | _wet_flag_columns()
        | _label_columns()
        | _calendar_columns()
    )
    return replace_nan_with_null(weather).withColumns(chart_columns)


def chart_traces(view: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Build each location's indexed chart points from a filtered series and its category counts.

    The traces are `max`, `min` and `rain`; `band`, which runs forwards along the highs and back
    along the lows; and `mix`, with the day count of each category.
    """

    def build_point(
        trace: str,
        point_index: Column,
        value_col: str,
        date_col: Column,
        category: Column,
    ) -> Column:
        return struct(
            lit(trace).alias("trace_name"),
            point_index.cast("long").alias("point_no"),
            date_col.cast("date").alias(DATE),
            category.cast("string").alias(CATEGORY),
            col(value_col).cast("double").alias("point_value"),
        )

    index, null_col = col("step"), lit(None)
    traces = [
        ("max", index, TEMP_MAX),
        ("min", index, TEMP_MIN),
        ("rain", index, PRECIP_TOTAL),
        ("band", index, TEMP_MAX),
    ]
    traces.append(("band", 2 * col("points") - 1 - index, TEMP_MIN))
    series_points = array(
        *(build_point(*trace, col(DATE), null_col) for trace in traces)
    )
    category_point = build_point(
        "mix", col("category_rank"), "day_count", null_col, col(CATEGORY)
    )
    return (
        _with_point_index(view)
        .select(LOCATION_ID, inline(series_points))
        .unionByName(category_counts.select(LOCATION_ID, inline(array(category_point))))
    )


def weekly_range_grid(
    weather: DataFrame, keys: Sequence[str] = (LOCATION_ID,)
) -> DataFrame:
    """Pivot temperature ranges by weekday into one row per ISO week, averaging duplicate dates."""
    days = drop_null_dates(weather).withColumn("weekday", weekday(DATE))
    weekday_means = [
        avg(when(col("weekday") == index, col(TEMP_RANGE))).alias(f"range_{name}")
        for index, name in enumerate(WEEKDAYS)
    ]
    return days.groupBy(
        *keys, iso_year(col(DATE)).alias("iso_year"), weekofyear(DATE).alias("iso_week")
    ).agg(*weekday_means)


def _with_point_index(view: DataFrame) -> DataFrame:
    """Add the row index (`step`) and row count (`points`) within each location.

    Non-skewed locations are counted in the task that indexes them. Only skewed ones need a join.
    """
    skew = GroupSkew.of(view, [LOCATION_ID])

    def add_index_and_count(df: DataFrame, window: OrderedWindow) -> DataFrame:
        indexed = window.sum_before(df, "step", lit(1))
        if not window.sliced:
            return indexed.withColumn(
                "points", count("*").over(Window.partitionBy(LOCATION_ID))
            )
        point_counts = (
            view.filter(skew.condition)
            .groupBy(LOCATION_ID)
            .agg(count("*").alias("points"))
        )
        return join_aggregate(indexed, materialize(point_counts), [LOCATION_ID])

    return transform_ordered_groups(
        view, [LOCATION_ID], ["pos"], add_index_and_count, skew
    )


def _today_marker_columns(today: date) -> dict[str, Column]:
    return {
        "is_today": holds(col(DATE) == today),
        "today_millis": lit(epoch_millis(today)).cast("long"),
    }


def _wet_flag_columns() -> dict[str, Column]:
    return {"is_wet": holds(is_wet())}


def _label_columns() -> dict[str, Column]:
    return {"label": concat(day_label(col(DATE)), lit(" - "), CATEGORY)}


def _calendar_columns() -> dict[str, Column]:
    return {"iso_week": weekofyear(DATE).cast("string"), "weekday_name": dayname(DATE)}

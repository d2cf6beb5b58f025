"""Shared preprocessing that lets operators read stored daily records consistently."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from skyledger.functions.dates import parse_date
from skyledger.functions.numbers import nan_to_null
from skyledger.operators.groups import GroupSkew, estimate_num_partitions
from skyledger.operators.ordering import number_rows
from skyledger.schema import (
    DATE,
    DAY_COLUMNS,
    LOCATION_ID,
    NUMERIC_COLUMNS,
    STORED_COLUMNS,
    select_required,
)

UNKNOWN_AREA = "unknown"


def cast_to_stored_types(df: DataFrame) -> DataFrame:
    """Cast any stored columns present in `df` to their expected types.

    Other data stores represent dates as strings or timestamps and whole-number measurements as
    integers. Values that cannot be cast become null.
    """
    target_types = {
        LOCATION_ID: "bigint",
        DATE: "date",
        **dict.fromkeys(NUMERIC_COLUMNS, "double"),
    }
    casts = {
        name: (
            parse_date(col(name))
            if (name, dtype) == (DATE, "string")
            else col(name).try_cast(target_types[name])
        )
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
    }
    return df.withColumns(casts)


def stored_days(df: DataFrame) -> DataFrame:
    """Select and cast the stored columns in schema order, raising if any is missing."""
    return cast_to_stored_types(select_required(df, STORED_COLUMNS))


def replace_nan_with_null(weather: DataFrame) -> DataFrame:
    """Replace NaN with null in the numeric weather columns."""
    numeric_cols = [name for name in weather.columns if name in NUMERIC_COLUMNS]
    return weather.withColumns({name: nan_to_null(col(name)) for name in numeric_cols})


def filter_days(weather: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by `condition`, which must not match missing values.

    The first filter uses the stored values, so it is pushed down to the scan and skips row groups.
    NaN can pass it because Spark orders NaN above every number; the second filter removes those rows.
    """
    return replace_nan_with_null(weather.filter(condition)).filter(condition)


def drop_null_dates(weather: DataFrame) -> DataFrame:
    """Drop rows with a null date and replace NaN with null."""
    return replace_nan_with_null(weather.filter(isnotnull(DATE)))


def with_positions(weather: DataFrame, skew: GroupSkew | None = None) -> DataFrame:
    """Add a zero-based row number `pos` per location, ordered by date and then the other columns.

    Null dates sort last. Positions are consecutive even when there are gaps between dates.
    """
    skew = skew or GroupSkew.of(weather, [LOCATION_ID])
    days = replace_nan_with_null(weather.select(*STORED_COLUMNS))
    return number_rows(days, [LOCATION_ID], DAY_COLUMNS, "pos", skew).select(
        LOCATION_ID, "pos", *DAY_COLUMNS
    )


def shuffled_once(
    operator: Callable[..., DataFrame],
    if_crowded: Callable[..., DataFrame] | None = None,
) -> Callable[..., DataFrame]:
    """Decorate an operator that groups by location and date, then by location, to save a shuffle.

    Duplicate dates are rare, so the first aggregation barely reduces the data and non-skewed
    locations are repartitioned once for both. Skewed locations keep both shuffles, since the first
    aggregation is what reduces them. If it may not, pass an alternative for them as `if_crowded`.
    """

    @wraps(operator)
    def wrapper(weather: DataFrame, *args, **kwargs) -> DataFrame:
        skew = GroupSkew.of(weather, [LOCATION_ID])
        num_partitions = estimate_num_partitions(
            weather.sparkSession, skew.ordinary_rows
        )
        repartition_args = (
            (num_partitions, LOCATION_ID) if num_partitions else (LOCATION_ID,)
        )
        return skew.route(
            weather,
            ordinary=lambda df: operator(
                df.repartition(*repartition_args), *args, **kwargs
            ),
            crowded=lambda df: (if_crowded or operator)(df, *args, **kwargs),
        )

    return wrapper


def with_area(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each row's `area`, which is 'unknown' if the location has none or is not listed."""
    areas = locations.select(LOCATION_ID, "area")
    return df.join(areas, LOCATION_ID, "left").fillna(UNKNOWN_AREA, ["area"])

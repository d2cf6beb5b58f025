"""Reconcile two stores and flag a store's invalid and duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from skyledger.functions.logic import any_of, names_if_true
from skyledger.functions.rules import LIMITS, Limits
from skyledger.operators.days import shuffled_once, stored_days, replace_nan_with_null
from skyledger.operators.groups import GroupSkew, sum_counts_by_key
from skyledger.operators.ordering import number_rows
from skyledger.schema import (
    DATE,
    LOCATION_ID,
    MONTH,
    NUMERIC_COLUMNS,
    STORED_COLUMNS,
    VALUE_COLUMNS,
)


def reconcile(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Count, per location, the dates that match, differ or exist in only one store.

    A date matches if both stores contain the same set of distinct rows for it.
    """
    primary_days = stored_days(primary).withColumn("in_primary", lit(1))
    fallback_days = stored_days(fallback).withColumn("in_fallback", lit(1))
    compare = shuffled_once(_compare_locations, if_crowded=_compare_skewed_locations)
    return compare(primary_days.unionByName(fallback_days, allowMissingColumns=True))


def _compare_locations(both_stores: DataFrame) -> DataFrame:
    return _count_date_outcomes(_compare_dates(both_stores))


def _compare_skewed_locations(both_stores: DataFrame) -> DataFrame:
    """Compare skewed locations, partitioning by date to bound task size, as all rows may be distinct."""
    date_skew = GroupSkew.of(both_stores, [LOCATION_ID, DATE])
    return _count_date_outcomes(date_skew.summarize(both_stores, _compare_dates))


def _compare_dates(both_stores: DataFrame) -> DataFrame:
    versions = sum_counts_by_key(STORED_COLUMNS, replace_nan_with_null(both_stores))
    in_primary = col("in_primary") > 0
    in_fallback = col("in_fallback") > 0
    return versions.groupBy(LOCATION_ID, DATE).agg(
        bool_and(in_primary & in_fallback).alias("equal"),
        F.sum("in_primary").alias("in_primary"),
        F.sum("in_fallback").alias("in_fallback"),
    )


def _count_date_outcomes(date_comparisons: DataFrame) -> DataFrame:
    in_primary = col("in_primary") > 0
    in_fallback = col("in_fallback") > 0
    has_date = isnotnull(DATE)
    is_equal = col("equal")
    return date_comparisons.groupBy(LOCATION_ID).agg(
        count_if(has_date & ~in_fallback).alias("only_primary"),
        count_if(has_date & ~in_primary).alias("only_fallback"),
        count_if(has_date & is_equal).alias("dates_equal"),
        count_if(has_date & in_primary & in_fallback & ~is_equal).alias(
            "dates_different"
        ),
        F.sum(when(has_date, 0).otherwise(col("in_primary"))).alias("undated_primary"),
        F.sum(when(has_date, 0).otherwise(col("in_fallback"))).alias(
            "undated_fallback"
        ),
    )


def with_removal_reason(weather: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Add a removal `reason` to each row, or null for the row to keep per location and date.

    The complete, in-range row that sorts first by value is kept. Valid rows are range-partitioned
    by month in a single shuffle, and only heavily duplicated dates are split further.
    """
    keys = [LOCATION_ID, DATE]
    reason = col("reason")
    validated = weather.withColumn("reason", _invalid_reason(limits))
    valid_rows = validated.filter(reason.isNull()).withColumn(
        MONTH, trunc(DATE, "month")
    )
    skew = GroupSkew.of(weather, [LOCATION_ID]).narrowed(weather, keys)

    def number_unskewed_rows(df: DataFrame) -> DataFrame:
        partitioned = df.repartitionByRange(MONTH, *keys)
        return number_rows(
            partitioned, [MONTH, *keys], VALUE_COLUMNS, "copy", GroupSkew(None)
        )

    def number_skewed_rows(df: DataFrame) -> DataFrame:
        return number_rows(df, keys, VALUE_COLUMNS, "copy", skew)

    return (
        skew.route(valid_rows, number_unskewed_rows, number_skewed_rows)
        .withColumn("reason", when(col("copy") > 0, "duplicates"))
        .drop(MONTH, "copy")
        .unionByName(validated.filter(reason.isNotNull()))
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the row count and an order-independent checksum, without shuffling the data."""
    columns = sorted(df.columns)
    # Spark's hash functions skip nulls, so include the null mask in the hash.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return df.agg(
        count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    )


def _invalid_reason(limits: Limits) -> Column:
    missing_flags = [*map(isnull, STORED_COLUMNS), *map(isnan, NUMERIC_COLUMNS)]
    violations = {
        "nulls": any_of(missing_flags),
        "temperature": limits.temperature_fault(),
        "precipitation": limits.precipitation_fault(),
    }
    return coalesce(*names_if_true(violations))

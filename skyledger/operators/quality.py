"""Run the six data quality checks, report their results and find the failing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.logic import all_of, holds, count_true, names_if_true
from skyledger.functions.rules import LIMITS, RULES, Limits, Rules, temperature_swing
from skyledger.operators.days import (
    filter_days,
    with_area,
    cast_to_stored_types,
    replace_nan_with_null,
)
from skyledger.operators.groups import sum_counts_by_key, join_aggregate
from skyledger.schema import (
    CATEGORY,
    PRECIP_PROBABILITY,
    DATE,
    DAY_COLUMNS,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    PRECIP_TOTAL,
    STORED_COLUMNS,
    TEMP_RANGE,
    missing_columns,
)
from skyledger.scratch import materialize

# Checks in reporting order, mapped to the columns they require by name.
CHECKS = {
    "row_count": (),
    "nulls": (),
    "duplicates": (DATE,),
    "temperature": (TEMP_MAX, TEMP_MIN),
    "precipitation": (PRECIP_PROBABILITY, PRECIP_TOTAL),
    "schema": DAY_COLUMNS,
}


def count_violations_by_date(
    table: DataFrame, keys: Sequence[str], limits: Limits = LIMITS
) -> DataFrame:
    """Count rows, null values and rows failing each range check per group and date.

    A range check's count is null if a required column is missing.
    """
    days = replace_nan_with_null(cast_to_stored_types(table))
    present_columns = [name for name in DAY_COLUMNS if name in days.columns]
    range_violations = {
        "temperature": limits.temperature_fault(),
        "precipitation": limits.precipitation_fault(),
    }
    return days.groupBy(*keys, *([DATE] if DATE in present_columns else [])).agg(
        F.count("*").alias("row_count"),
        F.sum(count_true(isnull(name) for name in present_columns)).alias("nulls"),
        *(
            _null_if_columns_missing(table, check, count_if(condition))
            for check, condition in range_violations.items()
        ),
    )


def duplicate_row_count(row_count: Column) -> Column:
    """Return a date's duplicate count: its full row count if greater than one, otherwise zero."""
    return when(row_count > 1, row_count).otherwise(0)


def quality_counters(
    table: DataFrame, keys: Sequence[str] = (LOCATION_ID,), limits: Limits = LIMITS
) -> DataFrame:
    """Return one row per group, with a column for each check's observed value.

    All six are computed in a single scan. `schema` counts the stored columns missing from the table.
    """
    return (
        count_violations_by_date(table, keys, limits)
        .groupBy(*keys)
        .agg(
            *(F.sum(check).alias(check) for check in ("row_count", "nulls")),
            _null_if_columns_missing(
                table, "duplicates", F.sum(duplicate_row_count(col("row_count")))
            ),
            *(F.sum(check).alias(check) for check in ("temperature", "precipitation")),
            lit(len(missing_columns(table, DAY_COLUMNS))).cast("long").alias("schema"),
        )
    )


def check_outcomes(limits: Limits = LIMITS) -> dict[str, Column]:
    """Return each check's pass condition over `quality_counters`. Checks that could not run fail."""
    no_violations = {check: holds(col(check) == 0) for check in CHECKS}
    return no_violations | {"row_count": limits.enough_rows(col("row_count"))}


def failed_check_names(limits: Limits = LIMITS) -> Column:
    """Return the comma-separated failed checks of a `quality_counters` row, or null if all passed."""
    failures = {check: ~passed for check, passed in check_outcomes(limits).items()}
    return nullif(concat_ws(", ", *names_if_true(failures)), lit(""))


def verdicts(counters: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Unpivot each `quality_counters` row into six rows of check_name, passed, observed and all_passed."""
    outcomes = check_outcomes(limits)
    check_results = [
        struct(
            lit(check).alias("check_name"),
            passed.alias("passed"),
            col(check).alias("observed"),
        )
        for check, passed in outcomes.items()
    ]
    keys = [name for name in counters.columns if name not in CHECKS]
    return counters.select(
        *keys,
        inline(array(*check_results)),
        all_of(outcomes.values()).alias("all_passed"),
    )


def quality_report(table: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return the results of all six checks for each location in the table."""
    return verdicts(quality_counters(table, limits=limits), limits)


def schema_report(table: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return the six check results per location, listing each check's missing required columns."""
    missing_by_check = {
        check: missing_columns(table, names) for check, names in CHECKS.items()
    }
    missing_labels = [
        when(col("check_name") == check, ", ".join(names))
        for check, names in missing_by_check.items()
        if names
    ]
    return (
        quality_report(table, limits)
        .drop("all_passed")
        .withColumn(
            "missing_columns", coalesce(*missing_labels, lit(None).cast("string"))
        )
    )


def quality_by_area(
    weather: DataFrame, locations: DataFrame, limits: Limits = LIMITS
) -> DataFrame:
    """Count checked, failed and ready locations per area and check, including those with no rows."""
    stored_counters = quality_counters(weather, limits=limits)
    counters = sum_counts_by_key(
        [LOCATION_ID], stored_counters, locations.select(LOCATION_ID)
    )
    return (
        verdicts(with_area(counters, locations), limits)
        .groupBy("area", "check_name")
        .agg(
            F.count("*").alias("locations_checked"),
            count_if(~col("passed")).alias("locations_failed"),
            F.sum("observed").alias("observed_total"),
            count_if("all_passed").alias("locations_ready"),
        )
    )


def row_counts(
    weather: DataFrame, locations: DataFrame, limits: Limits = LIMITS
) -> DataFrame:
    """Check each stored or listed location's row count against the exact and minimum count rules."""
    stored_counts = weather.groupBy(LOCATION_ID).agg(F.count("*").alias("row_count"))
    listed_locations = locations.select(LOCATION_ID, lit(True).alias("listed"))
    count = zeroifnull("row_count")
    return stored_counts.join(listed_locations, LOCATION_ID, "full").select(
        LOCATION_ID,
        count.alias("row_count"),
        (count == limits.expected_rows).alias("passed_exact"),
        (count >= limits.expected_rows).alias("passed_at_least"),
        holds(col("listed")).alias("listed"),
    )


def null_counts(weather: DataFrame) -> DataFrame:
    """Count null and NaN values per location and column, omitting zero counts."""
    return (
        replace_nan_with_null(weather)
        .groupBy(LOCATION_ID)
        .agg(*(count_if(isnull(name)).alias(name) for name in DAY_COLUMNS))
        .unpivot(LOCATION_ID, list(DAY_COLUMNS), "column_name", "null_count")
        .filter(col("null_count") > 0)
    )


def duplicate_rows(weather: DataFrame) -> DataFrame:
    """Return all rows with a duplicate (location, date) key. Null dates compare as equal."""
    duplicate_keys = (
        weather.groupBy(LOCATION_ID, DATE)
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    # Materialize the duplicate keys so Spark sees how few there are and can avoid shuffling the table.
    days = replace_nan_with_null(weather.select(*STORED_COLUMNS))
    return join_aggregate(days, materialize(duplicate_keys), [LOCATION_ID, DATE])


def find_invalid_temperatures(weather: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return rows that fail the temperature check, flagging which values are invalid."""
    return filter_days(weather, limits.temperature_fault()).select(
        LOCATION_ID,
        DATE,
        TEMP_MAX,
        TEMP_MIN,
        holds(limits.bad_temperature(TEMP_MAX)).alias("max_invalid"),
        holds(limits.bad_temperature(TEMP_MIN)).alias("min_invalid"),
    )


def find_invalid_precipitation(
    weather: DataFrame, limits: Limits = LIMITS
) -> DataFrame:
    """Return rows that fail the precipitation check, flagging which values are invalid."""
    return filter_days(weather, limits.precipitation_fault()).select(
        LOCATION_ID,
        DATE,
        PRECIP_PROBABILITY,
        PRECIP_TOTAL,
        holds(limits.bad_chance()).alias("probability_invalid"),
        holds(limits.bad_rain()).alias("total_invalid"),
    )


def find_inconsistent_days(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return rows whose stored temperature range or category differs from the recomputed value."""
    with_expected = replace_nan_with_null(weather).select(
        LOCATION_ID,
        DATE,
        TEMP_RANGE,
        temperature_swing().alias("expected_range"),
        CATEGORY,
        rules.category().alias("expected_category"),
    )
    is_consistent = equal_null(TEMP_RANGE, "expected_range") & equal_null(
        CATEGORY, "expected_category"
    )
    return with_expected.filter(~is_consistent)


def _null_if_columns_missing(table: DataFrame, check: str, observed: Column) -> Column:
    missing = missing_columns(table, CHECKS[check])
    return (lit(None).cast("long") if missing else observed).alias(check)

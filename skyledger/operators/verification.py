"""Verify forecasts against the observations reported by later fetches.

Values are used as delivered, with no imputation, rounding or batch rejection. Out-of-range values
are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions.dates import utc_date
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.rules import LIMITS, RULES, Limits, Rules, is_wet
from skyledger.operators.cleaning import parse_raw
from skyledger.operators.groups import join_aggregate
from skyledger.schema import (
    PRECIP_PROBABILITY,
    DATE,
    FEED_COLUMN_MAP,
    FETCHED_AT,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    PRECIP_TOTAL,
)

LEAD_DAYS = "lead_days"

# Maps each observable measure to its observation column.
OBSERVED_COLUMNS = {
    TEMP_MAX: "observed_max",
    TEMP_MIN: "observed_min",
    PRECIP_TOTAL: "observed_rain",
}

# Infinite precipitation cannot be used in error metrics, but still indicates a wet day.
_ANY_RAIN = "any_rain"
_OBSERVED_ALIASES = {**OBSERVED_COLUMNS, _ANY_RAIN: OBSERVED_COLUMNS[PRECIP_TOTAL]}


def get_valid_readings(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Parse raw rows, null out invalid values and add `lead_days` (date minus UTC fetch date)."""
    valid_measures = {
        TEMP_MAX: when(~limits.bad_temperature(TEMP_MAX), col(TEMP_MAX)),
        TEMP_MIN: when(~limits.bad_temperature(TEMP_MIN), col(TEMP_MIN)),
        PRECIP_TOTAL: when(~limits.bad_rain(), finite_or_null(col(PRECIP_TOTAL))),
        _ANY_RAIN: when(~limits.bad_rain(), col(PRECIP_TOTAL)),
        PRECIP_PROBABILITY: when(~limits.bad_chance(), col(PRECIP_PROBABILITY)),
    }
    lead_days = datediff(DATE, utc_date(col(FETCHED_AT)))
    return (
        parse_raw(raw)
        .drop("bad_date")
        .withColumns({**valid_measures, LEAD_DAYS: lead_days})
    )


def get_forecasts(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return readings dated on or after their fetch date."""
    return get_valid_readings(raw, limits).filter(col(LEAD_DAYS) >= 0)


def get_observations(
    raw: DataFrame, measures: Sequence[str], limits: Limits = LIMITS
) -> DataFrame:
    """Return each measure's latest non-null observation per location and date.

    Only values fetched after that date count as observations. Ties resolve to the largest value.
    """

    def get_latest_value(name: str) -> Column:
        observation = when(isnotnull(name), struct(FETCHED_AT, name))
        return F.max(observation)[name].alias(_OBSERVED_ALIASES[name])

    past_readings = get_valid_readings(raw, limits).filter(col(LEAD_DAYS) < 0)
    return past_readings.groupBy(LOCATION_ID, DATE).agg(
        *map(get_latest_value, measures)
    )


def join_forecasts_to_observations(
    raw: DataFrame,
    measures: Sequence[str] = tuple(OBSERVED_COLUMNS),
    limits: Limits = LIMITS,
) -> DataFrame:
    """Join forecasts to observations on location and date. A measure may be null on either side."""
    # Force a sort-merge join: both sides grow with the feed, and Spark greatly underestimates the
    # size of compressed text.
    observations = get_observations(raw, measures, limits).hint("merge")
    return join_aggregate(get_forecasts(raw, limits), observations, [LOCATION_ID, DATE])


def temp_max_forecast_pairs(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return pairs that have both a forecast and an observed maximum temperature."""
    return join_forecasts_to_observations(raw, [TEMP_MAX], limits).dropna(
        subset=[TEMP_MAX, OBSERVED_COLUMNS[TEMP_MAX]]
    )


def rain_forecast_pairs(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return pairs that have both a forecast precipitation probability and an observed total."""
    return join_forecasts_to_observations(raw, [_ANY_RAIN], limits).dropna(
        subset=[PRECIP_PROBABILITY, OBSERVED_COLUMNS[PRECIP_TOTAL]]
    )


def errors_by_lead_time(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Compute bias, MAE and RMSE per measure and lead time."""

    def build_error_metrics(name: str) -> Column:
        error = col(name) - col(OBSERVED_COLUMNS[name])
        return struct(
            lit(FEED_COLUMN_MAP[name]).alias("measure_name"),
            LEAD_DAYS,
            count(error).alias("pair_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )

    pairs = join_forecasts_to_observations(raw, limits=limits)
    return _aggregate_and_unpivot_by_lead(
        pairs, [build_error_metrics(name) for name in OBSERVED_COLUMNS]
    ).filter(col("pair_count") > 0)


def rain_reliability(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Compute the observed rain frequency per lead time and 10-point forecast probability bin."""
    probability_bin = least(floor(col(PRECIP_PROBABILITY) / 10) * 10, lit(90)).cast(
        "int"
    )
    return (
        rain_forecast_pairs(raw, limits)
        .groupBy(LEAD_DAYS, probability_bin.alias("probability_bin"))
        .agg(
            count("*").alias("pair_count"),
            avg(PRECIP_PROBABILITY).alias("mean_probability"),
            (
                100.0 * count_if(is_wet(OBSERVED_COLUMNS[PRECIP_TOTAL])) / count("*")
            ).alias("wet_percent"),
        )
    )


def advisory_hit_rates(
    raw: DataFrame, rules: Rules = RULES, limits: Limits = LIMITS
) -> DataFrame:
    """Compute the contingency table, hit rate and false alarm ratio per advisory rule and lead time."""
    backtests = {
        "frost": (rules.frost, TEMP_MIN),
        "heat": (rules.heat, TEMP_MAX),
        "wet_road": (rules.wet_road, PRECIP_TOTAL),
    }

    def build_contingency_table(
        rule_name: str, predicted: Column, observed: Column
    ) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            LEAD_DAYS,
            count_if(predicted & observed).alias("hits"),
            count_if(~predicted & observed).alias("misses"),
            count_if(predicted & ~observed).alias("false_alarms"),
            count_if(~predicted & ~observed).alias("correct_negatives"),
        )

    contingency_tables = [
        build_contingency_table(rule_name, rule(name), rule(OBSERVED_COLUMNS[name]))
        for rule_name, (rule, name) in backtests.items()
    ]
    hits = col("hits")
    misses = col("misses")
    false_alarms = col("false_alarms")
    return (
        _aggregate_and_unpivot_by_lead(
            join_forecasts_to_observations(raw, limits=limits), contingency_tables
        )
        .filter(hits + misses + false_alarms + col("correct_negatives") > 0)
        .withColumn("hit_rate", try_divide(hits, hits + misses))
        .withColumn("false_alarm_ratio", try_divide(false_alarms, hits + false_alarms))
    )


def _aggregate_and_unpivot_by_lead(
    pairs: DataFrame, aggregations: Sequence[Column]
) -> DataFrame:
    """Compute all aggregations per lead time in one pass, then unpivot them to one row each."""
    return (
        pairs.groupBy(LEAD_DAYS)
        .agg(array(*aggregations).alias("results"))
        .select(inline("results"))
    )

"""Forecast feed metrics: health, freshness, coverage and the latest outlook."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.dates import utc_date, utc_hour
from skyledger.functions.logic import any_of, holds
from skyledger.functions.numbers import exact_sum
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.cleaning import parse_raw
from skyledger.operators.groups import join_aggregate
from skyledger.operators.payloads import (
    FETCH_KEYS,
    accepted_payloads,
    clean_payloads,
    get_latest_payloads,
    validate_payloads,
    transport_error_conditions,
)
from skyledger.schema import (
    DATE,
    FETCHED_AT,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    PAYLOAD_ID,
    PRECIP_TOTAL,
)
from skyledger.scratch import materialize

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Return one narrow row per payload with its rejection `reason`, if any, and delivery count."""
    return (
        validate_payloads(payloads)
        .groupBy(*FETCH_KEYS, "reason")
        .agg(count("*").alias("deliveries"))
    )


def hourly_health(outcomes: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """Count deliveries in `outcomes` and payloads by outcome in `new_outcomes`, per UTC hour.

    Both inputs come from `fetch_outcomes`. Pass the same DataFrame twice unless some of its
    payloads have already been counted.
    """
    hour = utc_hour(col(FETCHED_AT)).alias("hour_start")
    reason = col("reason")
    delivery_counts = outcomes.groupBy(hour).agg(
        F.sum("deliveries").alias("deliveries")
    )
    fetch_counts = new_outcomes.groupBy(hour).agg(
        count("*").alias("fetches"),
        count_if(reason == "no_response").alias("no_response"),
        count_if(reason == "http_error").alias("http_errors"),
        count_if(~reason.isin("no_response", "http_error")).alias("malformed"),
        count_if(reason.isNull()).alias("accepted"),
    )
    return delivery_counts.join(fetch_counts, "hour_start", "left").fillna(0)


def feed_freshness(
    locations: DataFrame, payloads: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each location's last accepted fetch, subsequent failure count and missed day count.

    Covers locations in either input. A fetch is expected on every UTC day from `first_day` to
    `last_day`. A location is stale if it has no accepted fetch since the start of `last_day`.
    """
    fetches = materialize(fetch_outcomes(payloads))
    accepted_at = when(isnull("reason"), col(FETCHED_AT))
    accepted_date = utc_date(accepted_at)
    fetch_stats = fetches.groupBy(LOCATION_ID).agg(
        count("*").alias("fetches"),
        count(accepted_at).alias("accepted_fetches"),
        F.max(accepted_at).alias("last_accepted_at"),
        count_distinct(
            when(accepted_date.between(first_day, last_day), accepted_date)
        ).alias("days_served"),
    )
    last_accepted = col("last_accepted_at")
    failure_counts = (
        join_aggregate(fetches.filter(isnotnull("reason")), fetch_stats, [LOCATION_ID])
        .filter(~holds(col(FETCHED_AT) <= last_accepted))
        .groupBy(LOCATION_ID)
        .agg(count("*").alias("failures_since"))
    )
    expected_days = (last_day - first_day).days + 1
    return (
        fetch_stats.join(failure_counts, LOCATION_ID, "left")
        .join(locations.select(LOCATION_ID), LOCATION_ID, "full")
        .fillna(0)
        .select(
            LOCATION_ID,
            "fetches",
            "accepted_fetches",
            last_accepted,
            "failures_since",
            (expected_days - col("days_served")).cast("int").alias("days_missed"),
            (~holds(utc_date(last_accepted) >= last_day)).alias("is_stale"),
        )
    )


def approximate_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct locations, location-days and cumulative location-days per UTC fetch date.

    Rows are aggregated into fixed-size daily HyperLogLog sketches, so the cumulative union only
    reads the sketches.
    """
    location_day_hash = when(isnotnull(DATE), xxhash64(LOCATION_ID, DATE))
    daily_sketches = (
        parse_raw(raw)
        .groupBy(utc_date(col(FETCHED_AT)).alias("fetch_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(LOCATION_ID, _HLL_PRECISION).alias("locations"),
            hll_sketch_agg(location_day_hash, _HLL_PRECISION).alias("location_days"),
        )
    )
    cumulative_sketch = hll_union_agg("location_days").over(
        Window.orderBy("fetch_date")
    )
    return daily_sketches.select(
        "fetch_date",
        "row_count",
        hll_sketch_estimate("locations").alias("approx_locations"),
        hll_sketch_estimate("location_days").alias("approx_location_days"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_location_days_so_far"),
    )


def filter_forecast_days(cleaned: DataFrame) -> DataFrame:
    """Keep only forecast rows: those dated on or after their UTC fetch date."""
    return cleaned.filter(col(DATE) >= utc_date(col(FETCHED_AT)))


def get_latest_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest accepted payload for each location.

    The latest payload is nearly always valid, so older ones are decoded only where it is rejected.
    """
    successful_fetches = payloads.filter(~any_of(transport_error_conditions().values()))
    latest = materialize(
        validate_payloads(get_latest_payloads(successful_fetches)).drop("body")
    )
    fallback_locations = latest.filter(isnotnull("reason")).select(LOCATION_ID)
    fallback_payloads = accepted_payloads(
        validate_payloads(
            join_aggregate(
                successful_fetches, fallback_locations, [LOCATION_ID], "left_semi"
            )
        )
    )
    return accepted_payloads(latest).unionByName(get_latest_payloads(fallback_payloads))


def latest_outlook(payloads: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Summarize the forecast days in each location's latest valid payload."""
    latest_payloads = materialize(get_latest_valid_payloads(payloads))
    conditions = rules.conditions("frost", "heat", "traffic_risk")
    ideal_day_sort_key = when(rules.ideal(), struct(-rules.outdoor_score(), DATE))
    outlook = (
        filter_forecast_days(clean_payloads(latest_payloads, rules))
        .groupBy(LOCATION_ID)
        .agg(
            count("*").alias("forecast_days"),
            F.max(TEMP_MAX).alias("highest_temp"),
            F.min(TEMP_MIN).alias("lowest_temp"),
            exact_sum(col(PRECIP_TOTAL)).alias("total_rainfall"),
            *(
                count_if(condition).alias(f"{name}_days")
                for name, condition in conditions.items()
            ),
            F.min(ideal_day_sort_key)[DATE].alias("best_outdoor_date"),
        )
    )
    zero_fill_cols = [
        "forecast_days",
        "total_rainfall",
        *(f"{name}_days" for name in conditions),
    ]
    return (
        latest_payloads.select(LOCATION_ID, PAYLOAD_ID)
        .join(outlook, LOCATION_ID, "left")
        .fillna(0, zero_fill_cols)
    )

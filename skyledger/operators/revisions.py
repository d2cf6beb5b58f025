"""Track daily forecast revisions across fetches. `cleaned` is the output of `clean_batches`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    lit,
    max_by,
    struct,
)

from skyledger.functions.dates import utc_date
from skyledger.functions.logic import holds
from skyledger.functions.numbers import nan_to_null
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.cleaning import clean_batches, parse_raw
from skyledger.operators.days import drop_null_dates
from skyledger.operators.groups import (
    GroupSkew,
    join_aggregate,
    first_row_per_group,
    nulls_last,
    build_key_prefilter,
    estimate_num_partitions,
    semi_join,
)
from skyledger.operators.kpis import DEFAULT_CATEGORY
from skyledger.operators.ordering import OrderedWindow, transform_ordered_groups
from skyledger.schema import (
    BATCH_KEYS,
    CATEGORY,
    PRECIP_PROBABILITY,
    DATE,
    FETCHED_AT,
    TEMP_MAX,
    LOCATION_ID,
    TEMP_MIN,
    MEASURES,
)
from skyledger.scratch import materialize

_DAY_KEYS = (LOCATION_ID, DATE)


def get_latest_daily_records(cleaned: DataFrame) -> DataFrame:
    """Return the latest record per location and date, breaking ties by ascending measures."""
    dated = cleaned.filter(isnotnull(DATE))
    return first_row_per_group(
        dated, _DAY_KEYS, [desc(FETCHED_AT), *nulls_last(MEASURES)]
    )


def version_history(raw: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Build an SCD Type 2 history of each day's cleaned measures.

    A version is valid until a fetch returns different values; the current version has a null
    `valid_to`. Reverting to earlier values starts a new version.
    """
    measures = struct(*MEASURES)
    change_flag = (~measures.eqNullSafe(col("previous.measures"))).cast("int")

    def add_version_columns(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.max_before(
            df, "previous", struct(FETCHED_AT, measures.alias("measures"))
        )
        df = df.withColumn("changed", change_flag).drop("previous")
        df = window.next_value(df, "next_fetch", col(FETCHED_AT))
        return window.sum_before(df, "changes_before", col("changed"))

    def build_versions(cleaned: DataFrame, skew: GroupSkew) -> DataFrame:
        readings = _deduplicate_batch_dates(cleaned).select(
            *_DAY_KEYS, FETCHED_AT, *MEASURES
        )
        version_no = (col("changes_before") + col("changed")).alias("version_no")
        return (
            transform_ordered_groups(
                readings, _DAY_KEYS, [FETCHED_AT], add_version_columns, skew
            )
            .groupBy(*_DAY_KEYS, version_no)
            .agg(
                F.min(FETCHED_AT).alias("valid_from"),
                max_by("next_fetch", FETCHED_AT).alias("valid_to"),
                count("*").alias("batch_count"),
                *(F.min(name).alias(name) for name in MEASURES),
            )
        )

    def build_by_batch_and_day(df: DataFrame) -> DataFrame:
        return build_versions(
            clean_batches(df, rules), GroupSkew.of(parse_raw(df), _DAY_KEYS)
        )

    def build_by_location(df: DataFrame) -> DataFrame:
        # Partitioning by location co-locates each batch and each day, so all steps share one shuffle.
        repartition = (
            location_skew.spread
            if estimate_num_partitions(raw.sparkSession, location_skew.ordinary_rows)
            else None
        )
        return build_versions(
            clean_batches(df, rules, arrange=repartition), GroupSkew(None)
        )

    location_skew = GroupSkew.of(raw, [LOCATION_ID])
    return location_skew.route(
        raw, ordinary=build_by_location, crowded=build_by_batch_and_day
    )


def stale_forecast_audit(
    weather: DataFrame, cleaned: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Summarize, per location, how stored rows differ from the latest values for the same dates."""
    latest = get_latest_daily_records(cleaned).select(
        *_DAY_KEYS,
        col(TEMP_MAX).alias("newest_high"),
        col(TEMP_MIN).alias("newest_low"),
        col(CATEGORY).alias("newest_category"),
    )
    abs_change = nan_to_null(F.abs(col("newest_high") - col(TEMP_MAX)))
    return (
        join_aggregate(drop_null_dates(weather), latest.hint("merge"), _DAY_KEYS)
        .groupBy(LOCATION_ID)
        .agg(
            count("*").alias("rows_compared"),
            count_if(~equal_null(CATEGORY, "newest_category")).alias(
                "category_changes"
            ),
            count_if(rules.frost("newest_low") & ~holds(rules.frost())).alias(
                "missed_frosts"
            ),
            avg(abs_change).alias("mean_abs_max_change"),
            F.max(abs_change).alias("largest_max_change"),
        )
    )


def weather_at_requests(
    requests: DataFrame, raw: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """As-of join each request to the latest weather fetched for its UTC date by the request time.

    Requests and fetches are unioned into one timeline per location and date, and the latest fetch
    is forward-filled. This avoids pairing a request with fetches it does not use.
    """
    fetch_columns = [FETCHED_AT, TEMP_MAX, PRECIP_PROBABILITY, CATEGORY]
    request_events = requests.select(
        LOCATION_ID,
        utc_date(col("requested_at")).alias(DATE),
        col("requested_at").alias("at"),
        lit(True).alias("is_request"),
        "request_id",
    )
    cleaned = clean_batches(
        raw.filter(build_key_prefilter(requests, LOCATION_ID)), rules
    )
    fetch_events = _deduplicate_batch_dates(
        semi_join(cleaned, request_events, _DAY_KEYS)
    ).select(
        *_DAY_KEYS,
        col(FETCHED_AT).alias("at"),
        lit(False).alias("is_request"),
        struct(*fetch_columns).alias("fetch"),
    )
    timeline = materialize(
        request_events.unionByName(fetch_events, allowMissingColumns=True)
    )

    def forward_fill_fetch(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.max_before(df, "latest", col("fetch"))

    order_by = ["at", "is_request"]
    return (
        transform_ordered_groups(
            timeline,
            _DAY_KEYS,
            order_by,
            forward_fill_fetch,
            GroupSkew.of(timeline, _DAY_KEYS),
        )
        .filter("is_request")
        .select("request_id", *_DAY_KEYS, "latest.*")
        .fillna(DEFAULT_CATEGORY, [CATEGORY])
    )


def _deduplicate_batch_dates(cleaned: DataFrame) -> DataFrame:
    return first_row_per_group(
        cleaned.filter(isnotnull(DATE)), [*BATCH_KEYS, DATE], nulls_last(MEASURES)
    )

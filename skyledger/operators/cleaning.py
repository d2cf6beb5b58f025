"""Parse, impute, round and classify raw text rows to produce clean daily records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from skyledger.functions.dates import is_bad_date, parse_date
from skyledger.functions.numbers import nan_to_null, parse_number, round_half_even
from skyledger.functions.rules import RULES, Rules, temperature_swing
from skyledger.operators.groups import GroupSkew, Transform
from skyledger.operators.medians import group_medians, with_group_medians
from skyledger.schema import (
    BATCH_KEYS,
    CATEGORY,
    PRECIP_PROBABILITY,
    DATE,
    DAY_COLUMNS,
    FEED_COLUMN_MAP,
    FEED_TIME,
    TEMP_MAX,
    TEMP_MIN,
    PRECIP_TOTAL,
    RAW_COLUMNS,
    TEMP_RANGE,
    select_required,
)

# Maps each temperature column to the column holding its batch median.
MEDIAN_COLUMNS = {TEMP_MAX: "median_max", TEMP_MIN: "median_min"}

_BATCH_ROWS = "batch_rows"


def on_all_cores(feed: DataFrame) -> DataFrame:
    """Repartition a feed just read from files by batch if it has few input splits.

    A few megabytes of compressed text form a single split but contain a million values to parse.
    A large feed is returned unchanged, so it can be reduced before any shuffle.
    """
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    return feed.repartition(parallelism, *BATCH_KEYS) if has_few_splits(feed) else feed


def has_few_splits(feed: DataFrame) -> bool:
    """Return whether reading the feed would leave most cores idle."""
    return (
        2 * feed.rdd.getNumPartitions()
        < feed.sparkSession.sparkContext.defaultParallelism
    )


def parse_raw(raw: DataFrame) -> DataFrame:
    """Parse and rename the raw date and measurement columns. Unparseable values become null.

    Nothing is imputed or rounded. `bad_date` distinguishes a malformed date from a missing one.
    """
    raw_time = col(FEED_TIME)
    with_date = select_required(raw, RAW_COLUMNS).withColumn(DATE, parse_date(raw_time))
    return with_date.select(
        *BATCH_KEYS,
        DATE,
        is_bad_date(raw_time, col(DATE)).alias("bad_date"),
        *(
            parse_number(col(source)).alias(name)
            for name, source in FEED_COLUMN_MAP.items()
        ),
    )


def impute_and_classify(
    parsed: DataFrame, passthrough_cols: Sequence[str], rules: Rules = RULES
) -> DataFrame:
    """Impute, round and classify parsed rows that include their batch's `MEDIAN_COLUMNS`.

    Missing temperatures are filled with the median and missing precipitation with zero. The
    temperature range and category are derived from the rounded values, so a high of 79.996 is Hot.
    """
    fill_values = {
        name: nan_to_null(col(median_col))
        for name, median_col in MEDIAN_COLUMNS.items()
    }
    fill_values |= dict.fromkeys((PRECIP_PROBABILITY, PRECIP_TOTAL), lit(0.0))
    rounded = {
        name: round_half_even(coalesce(name, value), 2)
        for name, value in fill_values.items()
    }
    return (
        parsed.withColumns(rounded)
        .withColumns({TEMP_RANGE: temperature_swing(), CATEGORY: rules.category()})
        .select(*passthrough_cols, *DAY_COLUMNS)
    )


def clean_batches(
    raw: DataFrame,
    rules: Rules = RULES,
    sizes: DataFrame | None = None,
    arrange: Transform | None = None,
) -> DataFrame:
    """Return one cleaned record per raw row, dropping batches that contain a malformed date.

    Pass the output of `batch_sizes` as `sizes` to avoid an extra scan. Callers that group the
    result can pass `arrange` to partition the raw rows for that grouping too, as long as each
    batch stays within one partition.
    """
    raw = select_required(raw, RAW_COLUMNS)
    skew = (
        GroupSkew.of(raw, BATCH_KEYS)
        if sizes is None
        else GroupSkew.of(sizes, BATCH_KEYS, size=_BATCH_ROWS)
    )
    if arrange or has_few_splits(raw):
        # Omit the row counts from GroupSkew so that it preserves the partitioning set here.
        raw = (arrange or on_all_cores)(raw)
        skew = GroupSkew(skew.condition)
    parsed = parse_raw(raw)
    aggregates = {"accepted": _is_batch_accepted()}
    with_medians = with_group_medians(
        parsed, BATCH_KEYS, MEDIAN_COLUMNS, aggregates, skew
    )
    return impute_and_classify(with_medians.filter("accepted"), BATCH_KEYS, rules)


def batch_sizes(raw: DataFrame) -> DataFrame:
    """Return one row per batch with its row count and whether cleaning accepts it."""
    return (
        parse_raw(raw)
        .groupBy(*BATCH_KEYS)
        .agg(_is_batch_accepted().alias("accepted"), count("*").alias(_BATCH_ROWS))
    )


def rejected_batches(sizes: DataFrame) -> DataFrame:
    """Return each rejected batch and its rejection reason from the output of `batch_sizes`."""
    return sizes.filter("NOT accepted").select(
        *BATCH_KEYS, lit("bad_date").alias("reason")
    )


def imputation_audit(raw: DataFrame) -> DataFrame:
    """Report the missing value counts, medians used and remaining nulls for each accepted batch."""
    null_count_columns = {
        "missing_max": TEMP_MAX,
        "missing_min": TEMP_MIN,
        "missing_total": PRECIP_TOTAL,
        "missing_probability": PRECIP_PROBABILITY,
    }
    unimputed_counts = [
        when(count(name) == 0, count("*")).otherwise(0) for name in MEDIAN_COLUMNS
    ]
    aggregates = {
        "accepted": _is_batch_accepted(),
        "row_count": count("*"),
        **{alias: count_if(isnull(name)) for alias, name in null_count_columns.items()},
        "remaining_nulls": sum(unimputed_counts, count_if(isnull(DATE))),
    }
    return (
        group_medians(parse_raw(raw), BATCH_KEYS, MEDIAN_COLUMNS, aggregates)
        .filter("accepted")
        .select(
            *BATCH_KEYS,
            "row_count",
            *null_count_columns,
            *MEDIAN_COLUMNS.values(),
            "remaining_nulls",
        )
    )


def _is_batch_accepted() -> Column:
    return bool_and(~col("bad_date"))

"""Summarize each area's weather with quantiles and a sample small enough to plot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    log,
    month,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.operators.days import filter_days, shuffled_once, with_area
from skyledger.operators.groups import top_n_per_group
from skyledger.schema import (
    CATEGORIES,
    CATEGORY,
    PRECIP_PROBABILITY,
    DATE,
    TEMP_MAX,
    LOCATION_ID,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_POINT_COLUMNS = (CATEGORY, LOCATION_ID, DATE, TEMP_MAX, PRECIP_PROBABILITY)


def temperature_quantiles(
    weather: DataFrame, locations: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate `QUANTILES` of the daily high per area and month of the year.

    Each is a stored value whose rank is off by at most `relative_error` times the group's size.
    """
    highs = filter_days(weather, isnotnull(DATE) & isnotnull(TEMP_MAX))
    quantiles = percentile_approx(
        TEMP_MAX, list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        with_area(highs, locations)
        .groupBy("area", month(DATE).alias("month_of_year"))
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def scatter_sample(
    weather: DataFrame, locations: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `size` scatter points per area and category, uniformly without replacement.

    `sample_weight` is the number of rows each point represents. Every row gets a pseudo-random
    sampling key, and the rows with the smallest keys are selected. Keys depend only on the row
    values and seed, so row order and partitioning do not change the sample.
    """
    is_eligible = (
        isnotnull(TEMP_MAX)
        & isnotnull(PRECIP_PROBABILITY)
        & col(CATEGORY).isin(*CATEGORIES)
    )
    days = filter_days(weather, is_eligible)
    points = with_area(_count_point_duplicates(days), locations)
    group_keys = ["area", CATEGORY]
    location_counts = with_area(days.groupBy(LOCATION_ID, CATEGORY).count(), locations)
    group_counts = location_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("group_rows")
    )
    candidates = points.withColumn(
        "ticket", explode(_smallest_sampling_keys(size, seed))
    )
    weight = col("group_rows") / least("group_rows", lit(size))
    return (
        top_n_per_group(
            candidates, group_keys, ["ticket", *_POINT_COLUMNS], size, "draw"
        )
        .join(group_counts, group_keys)
        .select("area", *_POINT_COLUMNS, "group_rows", weight.alias("sample_weight"))
    )


@shuffled_once
def _count_point_duplicates(days: DataFrame) -> DataFrame:
    return days.groupBy(*_POINT_COLUMNS).agg(count("*").alias("copies"))


def _smallest_sampling_keys(size: int, seed: int) -> Column:
    """Generate up to `size` of a point's smallest sampling keys, rather than one per duplicate.

    Keys are exponentially distributed. Among n of them, the spacing between the k-th smallest and
    the next is also exponential, divided by n - k (Renyi's representation of order statistics).
    """
    num_copies = col("copies")

    def sample_spacing(rank: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(*_POINT_COLUMNS, rank.cast("long"), lit(seed)), 11
        )
        return -log((hash_bits + 1) / 2.0**53) / (num_copies - rank)

    def append_next_key(keys: Column, rank: Column) -> Column:
        return array_append(keys, zeroifnull(array_max(keys)) + sample_spacing(rank))

    ranks = sequence(lit(0), least(num_copies, lit(size)) - 1)
    sampling_keys = aggregate(ranks, array().cast("array<double>"), append_next_key)
    return when(num_copies == 1, array(sample_spacing(lit(0)))).otherwise(sampling_keys)

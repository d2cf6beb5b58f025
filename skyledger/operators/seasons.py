"""Date range analysis: calendar gaps, backfill plans, weather spells and frost-free seasons.

Each operator first reduces the table to one row per location and date, so every window partition
and collected list is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.logic import holds
from skyledger.functions.numbers import from_hundredths, to_hundredths
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.days import drop_null_dates, shuffled_once
from skyledger.operators.groups import first_row_per_group
from skyledger.operators.matches import RULE_NAME, match_rules
from skyledger.schema import DATE, LOCATION_ID, PRECIP_TOTAL

SPELL_RULES = ("heat", "frost", "wet_road", "planting")


@shuffled_once
def calendar_gaps(weather: DataFrame, through: date | None = None) -> DataFrame:
    """Find the ranges of missing days between each location's stored dates.

    If `through` is set, later dates are ignored and a series that ends earlier gets a trailing gap
    up to and including that date.
    """
    date_filter = col(DATE) <= through if through else isnotnull(DATE)
    dates = weather.filter(date_filter).select(LOCATION_ID, DATE).distinct()
    next_date = lead(DATE).over(Window.partitionBy(LOCATION_ID).orderBy(DATE))
    if through:
        next_date = coalesce(next_date, lit(through + timedelta(days=1)))
    return (
        dates.withColumn("following", next_date)
        .select(
            LOCATION_ID,
            date_add(DATE, 1).alias("gap_start"),
            date_sub("following", 1).alias("gap_end"),
            (datediff("following", DATE) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def backfill_plan(
    weather: DataFrame, through: date, request_days: int = 28
) -> DataFrame:
    """Plan the fewest requests of `request_days` days to backfill each location up to `through`.

    Greedily starting each request on the earliest uncovered missing day is optimal. Each start
    depends on the previous one, so the plan is computed as a fold over the location's sorted gaps.
    """

    def append_request_starts(acc: Column, gap: Column) -> Column:
        next_uncovered_day = try_element_at(acc, lit(-1)) + request_days
        first_start = greatest(gap["first"], next_uncovered_day)
        new_starts = sequence(first_start, gap["last"], lit(request_days))
        return when(first_start <= gap["last"], concat(acc, new_starts)).otherwise(acc)

    start = col("start")
    end = start + (request_days - 1)

    def add_overlap(acc: Column, gap: Column) -> Column:
        overlap = least(gap["last"], end) - greatest(gap["first"], start) + 1
        return acc + greatest(overlap, lit(0))

    gap = struct(
        unix_date("gap_start").alias("first"), unix_date("gap_end").alias("last")
    )
    request_starts = aggregate(
        "gaps", array().cast("array<int>"), append_request_starts
    )
    return (
        calendar_gaps(weather, through)
        .groupBy(LOCATION_ID)
        .agg(sort_array(collect_list(gap)).alias("gaps"))
        .select(
            LOCATION_ID, "gaps", posexplode(request_starts).alias("earlier", "start")
        )
        .select(
            LOCATION_ID,
            (col("earlier") + 1).alias("request_no"),
            date_from_unix_date(start).alias("start_date"),
            date_from_unix_date(end).alias("end_date"),
            aggregate("gaps", lit(0), add_overlap).alias("missing_days"),
        )
    )


@shuffled_once
def weather_spells(
    weather: DataFrame, names: Sequence[str] = SPELL_RULES, rules: Rules = RULES
) -> DataFrame:
    """Find each maximal run of consecutive days on which a location matches a rule."""
    dates = (
        match_rules(weather, names, rules)
        .select(LOCATION_ID, RULE_NAME, DATE)
        .distinct()
    )
    date_window = Window.partitionBy(LOCATION_ID, RULE_NAME).orderBy(DATE)
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    spell_id = unix_date(DATE) - row_number().over(date_window)
    return (
        dates.withColumn("spell", spell_id)
        .groupBy(LOCATION_ID, RULE_NAME, "spell")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            count("*").cast("int").alias("spell_days"),
        )
        .drop("spell")
    )


@shuffled_once
def frost_free_seasons(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each location's longest period between two frosts, with its planting days and rainfall."""
    daily = (
        drop_null_dates(weather)
        .groupBy(LOCATION_ID, DATE)
        .agg(
            bool_or(holds(rules.frost())).alias("frost"),
            bool_or(holds(rules.planting())).alias("planting"),
            F.sum(to_hundredths(col(PRECIP_TOTAL))).alias("rain"),
        )
    )
    frost_date = when(col("frost"), col(DATE))
    frost_free = ~col("frost")
    preceding_window = (
        Window.partitionBy(LOCATION_ID)
        .orderBy(DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seasons = (
        daily.withColumn("last_frost", F.max(frost_date).over(preceding_window))
        .groupBy(LOCATION_ID, "last_frost")
        .agg(
            F.max(frost_date).alias("next_frost"),
            (datediff(F.max(frost_date), "last_frost") - 1).alias("season_days"),
            count_if(frost_free).alias("stored_days"),
            count_if(frost_free & col("planting")).alias("planting_days"),
            from_hundredths(zeroifnull(F.sum(when(frost_free, col("rain"))))).alias(
                "total_rainfall"
            ),
        )
        .filter(isnotnull("season_days"))
    )
    return first_row_per_group(
        seasons, [LOCATION_ID], [desc("season_days"), "last_frost"]
    )

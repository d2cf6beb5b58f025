"""Outdoor scores, and the top days, streaks and destinations derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.logic import holds
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.days import drop_null_dates, with_area, replace_nan_with_null
from skyledger.operators.groups import GroupSkew, first_row_per_group, top_n_per_group
from skyledger.operators.ordering import OrderedWindow, transform_ordered_groups
from skyledger.schema import PRECIP_PROBABILITY, DATE, TEMP_MAX, LOCATION_ID, TEMP_MIN

OUTDOOR_SCORE = "outdoor_score"


def outdoor_scores(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each row's outdoor score with `is_ideal` and `is_avoid` flags."""
    return replace_nan_with_null(weather).select(
        LOCATION_ID,
        DATE,
        rules.outdoor_score().alias(OUTDOOR_SCORE),
        holds(rules.ideal()).alias("is_ideal"),
        holds(rules.avoid()).alias("is_avoid"),
    )


def top_outdoor_days(weather: DataFrame, n: int = 3, rules: Rules = RULES) -> DataFrame:
    """Return each location's top `n` ideal days by score, breaking ties by earliest date."""
    ideal_days = _ideal_days(weather, rules)
    top_days = top_n_per_group(
        ideal_days, [LOCATION_ID], [desc(OUTDOOR_SCORE), DATE], n, "day_rank"
    )
    return top_days.select(LOCATION_ID, "day_rank", DATE, OUTDOOR_SCORE)


def longest_good_streaks(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each location's longest streak of consecutive good rows by date, earliest on a tie.

    A row that is not good or has no score ends a streak; a gap in dates does not. Locations without
    a streak get a length of 0.
    """
    good_date = when(col("good"), col(DATE))
    streaks = (
        _with_streak_ids(weather, rules, GroupSkew.of(weather, [LOCATION_ID]))
        .groupBy(LOCATION_ID, "run")
        .agg(
            F.count(good_date).alias("streak_days"),
            F.min(good_date).alias("start_date"),
            F.max(good_date).alias("end_date"),
        )
    )
    return first_row_per_group(
        streaks, [LOCATION_ID], [desc("streak_days"), "run"]
    ).drop("run")


def outdoor_highlights(
    weather: DataFrame, best_limit: int, avoid_limit: int, rules: Rules, skew: GroupSkew
) -> DataFrame:
    """Compute `best_dates`, `avoid_dates` and `streak_days` per location in one ordered pass.

    These are the dates of the `top_outdoor_days`, the earliest days to avoid, and the length of the
    longest good streak (null if there is none). Locations with none of the three are omitted.
    """
    topic, count = col("topic"), col("count")

    def build_entry(
        topic_name: str, condition: Column, rank: Column, day: Column
    ) -> Column:
        fields = (
            lit(topic_name).alias("topic"),
            rank.cast("long").alias("rank"),
            day.alias(DATE),
        )
        return when(condition & isnotnull(DATE), struct(*fields))

    def collect_dates(topic_name: str, limit: int) -> Column:
        repeat_count = least(count, lit(limit)).cast("int").alias("shown")
        ranked = sort_array(
            collect_list(when(topic == topic_name, struct("nth", DATE, repeat_count)))
        )
        repeated_dates = transform(
            ranked, lambda day: array_repeat(day[DATE], day["shown"])
        )
        return F.slice(flatten(repeated_dates), 1, limit).alias(f"{topic_name}_dates")

    entries = array(
        build_entry("best", rules.ideal(), -rules.outdoor_score(), col(DATE)),
        build_entry("avoid", rules.avoid(), lit(0), col(DATE)),
        build_entry("streak", col("good"), col("run"), lit(None).cast("date")),
    )
    entry_counts = (
        _with_streak_ids(weather, rules, skew)
        .select(LOCATION_ID, inline(entries))
        .filter(topic.isNotNull())
        .groupBy(LOCATION_ID, topic, "rank", DATE)
        .count()
    )
    streak_length = when(topic == "streak", count)
    return (
        top_n_per_group(
            entry_counts,
            [LOCATION_ID, "topic"],
            [-streak_length, "rank", DATE],
            max(best_limit, avoid_limit),
            "nth",
        )
        .groupBy(LOCATION_ID)
        .agg(
            collect_dates("best", best_limit),
            collect_dates("avoid", avoid_limit),
            F.max(streak_length).alias("streak_days"),
        )
    )


def best_destinations(
    weather: DataFrame, locations: DataFrame, n: int = 3, rules: Rules = RULES
) -> DataFrame:
    """Return the top `n` ideal locations by score per area and date, with the ideal location count."""
    daily_scores = (
        _ideal_days(weather, rules)
        .groupBy(LOCATION_ID, DATE)
        .agg(F.max(OUTDOOR_SCORE).alias(OUTDOOR_SCORE))
    )
    candidates = with_area(daily_scores, locations)
    group_keys = ["area", DATE]
    ideal_counts = candidates.groupBy(*group_keys).agg(
        F.count(OUTDOOR_SCORE).alias("ideal_locations")
    )
    return (
        top_n_per_group(
            candidates, group_keys, [desc(OUTDOOR_SCORE), LOCATION_ID], n, "place_rank"
        )
        .join(ideal_counts, group_keys)
        .join(locations.select(LOCATION_ID, "location_name"), LOCATION_ID, "left")
        .select(
            *group_keys,
            "place_rank",
            LOCATION_ID,
            "location_name",
            OUTDOOR_SCORE,
            "ideal_locations",
        )
    )


def _with_streak_ids(weather: DataFrame, rules: Rules, skew: GroupSkew) -> DataFrame:
    """Add a `good` flag and a streak ID, `run`, that is shared by consecutive good rows."""
    # Additional sort columns cannot change the relative order of good and other rows.
    order_by = [DATE, TEMP_MAX, TEMP_MIN, PRECIP_PROBABILITY]
    # Null dates sort last, so marking them as not good breaks no streak and retains their location.
    is_good = holds(rules.good()) & isnotnull(DATE)
    rows = replace_nan_with_null(weather).select(
        LOCATION_ID, *order_by, is_good.alias("good")
    )

    def add_streak_id(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.sum_before(df, "run", (~col("good")).cast("int"))

    return transform_ordered_groups(rows, [LOCATION_ID], order_by, add_streak_id, skew)


def _ideal_days(weather: DataFrame, rules: Rules) -> DataFrame:
    ideal_days = drop_null_dates(weather).filter(rules.ideal())
    return ideal_days.select(
        LOCATION_ID, DATE, rules.outdoor_score().alias(OUTDOOR_SCORE)
    )

"""Build traffic, agriculture and tourism advisories as rows of (audience, seq, label, detail).

`seq` is fixed per line, so it has gaps where a line does not apply.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from skyledger.functions.dates import day_label, format_date_list
from skyledger.functions.numbers import amount_text, from_hundredths, to_hundredths
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.days import filter_days, replace_nan_with_null
from skyledger.operators.groups import GroupSkew, top_n_per_group
from skyledger.operators.matches import MAX_DATES_SHOWN, RULE_NAME, match_rules
from skyledger.operators.outdoors import outdoor_highlights
from skyledger.schema import DATE, LOCATION_ID, PRECIP_TOTAL

AUDIENCES = TRAFFIC, AGRICULTURE, TOURISM = ("traffic", "agriculture", "tourism")

_BEST_DAYS_SHOWN = 3


@dataclass(frozen=True)
class AdvisoryMessages:
    """Advisory message templates. Override fields to mention local landmarks, for example."""

    # Traffic labels
    traffic_risk: str = "High traffic risk days"
    best_commute: str = "Best commute days"
    wet_road: str = "Wet roads : allow extra time"
    heat: str = "Heat advisory"

    # Agriculture labels
    frost: str = "Frost risk : protect crops"
    no_frost: str = "No frost risk detected"
    good_rainfall: str = "Good rainfall this period"
    low_rainfall: str = "Low rainfall : irrigation recommended"
    planting: str = "Optimal planting window"

    # Tourism labels
    sights: str = "Best days for sightseeing"
    parks: str = "Parks and gardens"
    airports: str = "Airports"
    indoors: str = "Days to stay indoors"
    streak: str = "Longest good weather streak"

    # Detail text, appended after any dates or number. {} is a placeholder for the rule's threshold.
    heat_detail: str = " days : check tire pressure"
    no_frost_detail: str = "All temps above {:g}F this period"
    rainfall_detail: str = " inches total"
    sights_detail: str = " (score {}+)"
    parks_detail: str = " : ideal outdoor conditions"
    airports_detail: str = "Low weather delays on best days"
    indoors_detail: str = " : indoor activities recommended"
    streak_detail: str = " consecutive days with score {}+"


DEFAULT_MESSAGES = AdvisoryMessages()


def traffic_advisories(
    weather: DataFrame,
    rules: Rules = RULES,
    messages: AdvisoryMessages = DEFAULT_MESSAGES,
) -> DataFrame:
    """Return up to four lines per location: high-risk days, best days, wet roads and heat."""
    heat_counts = (
        filter_days(weather, rules.heat())
        .groupBy(LOCATION_ID)
        .agg(count("*").alias("heat_days"))
    )
    skew = GroupSkew.of(weather, [LOCATION_ID])
    date_lines = _earliest_date_lines(
        weather, _commuting_headings(messages), rules, skew
    )
    return date_lines.unionByName(_explode_lines(heat_counts, _heat_line(messages)))


def agriculture_advisories(
    weather: DataFrame,
    rules: Rules = RULES,
    messages: AdvisoryMessages = DEFAULT_MESSAGES,
) -> DataFrame:
    """Return two or three lines per location: frost, rainfall and any planting days."""
    skew = GroupSkew.of(weather, [LOCATION_ID])
    season_stats = skew.summarize(
        weather, partial(_aggregate_season_stats, rules=rules)
    )
    planting_lines = _earliest_date_lines(
        weather, _planting_heading(messages), rules, skew
    )
    return _explode_lines(season_stats, *_farming_lines(rules, messages)).unionByName(
        planting_lines
    )


def tourism_advisories(
    weather: DataFrame,
    rules: Rules = RULES,
    messages: AdvisoryMessages = DEFAULT_MESSAGES,
    skew: GroupSkew | None = None,
) -> DataFrame:
    """Return up to five lines per location: best days (three lines), days to avoid and longest streak."""
    skew = skew or GroupSkew.of(weather, [LOCATION_ID])
    best_dates = col("best_dates")
    avoid_dates = col("avoid_dates")
    streak_days = col("streak_days")
    sights_detail = messages.sights_detail.format(rules.ideal_from_score)
    streak_detail = messages.streak_detail.format(rules.good_from_score)

    def build_line(
        day_count: Column, seq: int, label: str, *detail: Column | str
    ) -> Column:
        return when(day_count > 0, _advisory_line(TOURISM, seq, label, *detail))

    return _explode_lines(
        outdoor_highlights(
            weather, _BEST_DAYS_SHOWN, MAX_DATES_SHOWN["avoid"], rules, skew
        ),
        build_line(
            size(best_dates),
            1,
            messages.sights,
            format_date_list(best_dates),
            sights_detail,
        ),
        build_line(
            size(best_dates),
            2,
            messages.parks,
            format_date_list(best_dates),
            messages.parks_detail,
        ),
        build_line(size(best_dates), 3, messages.airports, messages.airports_detail),
        build_line(
            size(avoid_dates),
            4,
            messages.indoors,
            format_date_list(avoid_dates),
            messages.indoors_detail,
        ),
        build_line(streak_days, 5, messages.streak, streak_days, streak_detail),
    )


def build_all_advisories(
    weather: DataFrame,
    rules: Rules = RULES,
    messages: AdvisoryMessages = DEFAULT_MESSAGES,
    skew: GroupSkew | None = None,
) -> DataFrame:
    """Build the advisories for all three audiences as one DataFrame, using three shared passes."""
    skew = skew or GroupSkew.of(weather, [LOCATION_ID])
    headings = _commuting_headings(messages) | _planting_heading(messages)
    season_stats = skew.summarize(
        weather, partial(_aggregate_season_stats, rules=rules)
    )
    return (
        _explode_lines(
            season_stats, _heat_line(messages), *_farming_lines(rules, messages)
        )
        .unionByName(_earliest_date_lines(weather, headings, rules, skew))
        .unionByName(tourism_advisories(weather, rules, messages, skew))
    )


def _commuting_headings(messages: AdvisoryMessages) -> dict[str, tuple[str, int, str]]:
    return {
        "traffic_risk": (TRAFFIC, 1, messages.traffic_risk),
        "best_commute": (TRAFFIC, 2, messages.best_commute),
        "wet_road": (TRAFFIC, 3, messages.wet_road),
    }


def _planting_heading(messages: AdvisoryMessages) -> dict[str, tuple[str, int, str]]:
    return {"planting": (AGRICULTURE, 3, messages.planting)}


def _heat_line(messages: AdvisoryMessages) -> Column:
    heat_days = col("heat_days")
    return when(
        heat_days > 0,
        _advisory_line(TRAFFIC, 4, messages.heat, heat_days, messages.heat_detail),
    )


def _farming_lines(rules: Rules, messages: AdvisoryMessages) -> list[Column]:
    frost_dates = col("frosts")
    rainfall = col("rainfall")
    no_frost_detail = messages.no_frost_detail.format(rules.frost_below)
    no_frost_line = _advisory_line(AGRICULTURE, 1, messages.no_frost, no_frost_detail)
    has_enough_rain = rules.good_rainfall(rainfall)
    rain_label = when(has_enough_rain, messages.good_rainfall).otherwise(
        messages.low_rainfall
    )
    return [
        when(frost_dates == "", no_frost_line).otherwise(
            _advisory_line(AGRICULTURE, 1, messages.frost, frost_dates)
        ),
        _advisory_line(
            AGRICULTURE, 2, rain_label, amount_text(rainfall), messages.rainfall_detail
        ),
    ]


def _advisory_line(
    audience: str, seq: int, label: Column | str, *detail: Column | str
) -> Column:
    return struct(
        lit(audience).alias("audience"),
        lit(seq).alias("seq"),
        lit(label).alias("label"),
        concat(*(lit(part).cast("string") for part in detail)).alias("detail"),
    )


def _explode_lines(df: DataFrame, *lines: Column) -> DataFrame:
    """Explode the advisory structs into one row per non-null line."""
    return df.select(LOCATION_ID, inline(array(*lines))).filter(isnotnull("seq"))


def _earliest_date_lines(
    weather: DataFrame,
    headings: Mapping[str, tuple[str, int, str]],
    rules: Rules,
    skew: GroupSkew,
) -> DataFrame:
    """Return one line per location and matched rule, listing the earliest matching dates.

    `headings` maps each rule name to its (audience, seq, label).
    """

    def lookup_by_rule(values: Mapping[str, Column | int]) -> Column:
        return coalesce(
            *(when(col(RULE_NAME) == name, values[name]) for name in headings)
        )

    def aggregate_dates(df: DataFrame) -> DataFrame:
        max_dates = max(MAX_DATES_SHOWN[name] for name in headings)
        return (
            top_n_per_group(df, [LOCATION_ID, RULE_NAME], [DATE], max_dates, "match_no")
            .filter(col("match_no") <= lookup_by_rule(MAX_DATES_SHOWN))
            .groupBy(LOCATION_ID, RULE_NAME)
            .agg(format_date_list(sort_array(collect_list(DATE))).alias("dates"))
        )

    matches = match_rules(weather, list(headings), rules).select(
        LOCATION_ID, RULE_NAME, DATE
    )
    date_lists = skew.split_by(RULE_NAME).summarize(matches, aggregate_dates)
    lines_by_rule = {
        name: _advisory_line(*heading, col("dates"))
        for name, heading in headings.items()
    }
    return _explode_lines(date_lists, lookup_by_rule(lines_by_rule))


def _aggregate_season_stats(weather: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate `rainfall`, `heat_days` and `frosts` (all frost dates as a string) per location.

    Duplicates are counted first, so the collected list has at most one entry per calendar day.
    """
    frost_entry = when(
        isnotnull(DATE), struct(DATE, col("copies").cast("int").alias("copies"))
    )
    frost_labels = transform(
        sort_array(collect_list(frost_entry)),
        lambda entry: repeat(
            concat(lit(", "), day_label(entry[DATE])), entry["copies"]
        ),
    )
    return (
        replace_nan_with_null(weather)
        .groupBy(LOCATION_ID, when(rules.frost(), col(DATE)).alias(DATE))
        .agg(
            count("*").alias("copies"),
            F.sum(to_hundredths(col(PRECIP_TOTAL))).alias("rain"),
            count_if(rules.heat()).alias("heat_days"),
        )
        .groupBy(LOCATION_ID)
        .agg(
            substr(array_join(frost_labels, ""), lit(len(", ") + 1)).alias("frosts"),
            from_hundredths(coalesce(F.sum("rain"), lit(0.0))).alias("rainfall"),
            F.sum("heat_days").alias("heat_days"),
        )
    )

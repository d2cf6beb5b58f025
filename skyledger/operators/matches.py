"""Match daily weather against the commuting and farming rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, isnotnull

from skyledger.functions.logic import any_of, names_if_true
from skyledger.functions.numbers import exact_sum
from skyledger.functions.rules import DAY_RULES, RULES, Rules
from skyledger.operators.days import filter_days, replace_nan_with_null
from skyledger.operators.groups import GroupSkew
from skyledger.operators.ordering import number_rows
from skyledger.schema import DATE, LOCATION_ID, PRECIP_TOTAL

RULE_NAME = "rule_name"

# Maximum dates listed in each rule's advisory, earliest first. The frost advisory has no limit.
MAX_DATES_SHOWN = {
    "traffic_risk": 3,
    "best_commute": 3,
    "wet_road": 3,
    "planting": 4,
    "avoid": 2,
}


def match_rules(
    weather: DataFrame, rule_names: Sequence[str], rules: Rules = RULES
) -> DataFrame:
    """Explode each row with a non-null date into one row per matching rule, with its `rule_name`."""
    conditions = rules.conditions(*rule_names)
    return (
        filter_days(weather, isnotnull(DATE) & any_of(conditions.values()))
        .withColumn(RULE_NAME, explode(array(*names_if_true(conditions))))
        .filter(isnotnull(RULE_NAME))
    )


def rule_days(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Number matches by date per location and rule. `shown` flags those listed in an advisory."""
    matches = match_rules(weather, DAY_RULES, rules).select(
        LOCATION_ID, RULE_NAME, DATE
    )
    skew = GroupSkew.of(weather, [LOCATION_ID])
    match_no = col("earlier") + 1
    is_shown = (col(RULE_NAME) == "frost") | any_of(
        (col(RULE_NAME) == name) & (match_no <= limit)
        for name, limit in MAX_DATES_SHOWN.items()
    )
    return number_rows(
        matches, [LOCATION_ID, RULE_NAME], [DATE], "earlier", skew
    ).select(
        LOCATION_ID,
        RULE_NAME,
        match_no.alias("match_no"),
        DATE,
        is_shown.alias("shown"),
    )


def rule_match_counts(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count matches for each rule and sum rainfall per location, including rows with null dates."""
    conditions = rules.conditions(*DAY_RULES, "ideal", "avoid")
    return (
        replace_nan_with_null(weather)
        .groupBy(LOCATION_ID)
        .agg(
            *(
                count_if(condition).alias(f"{name}_days")
                for name, condition in conditions.items()
            ),
            exact_sum(col(PRECIP_TOTAL)).alias("total_rainfall"),
        )
        .withColumn("good_rainfall", rules.good_rainfall(col("total_rainfall")))
    )

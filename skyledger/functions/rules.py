"""Business rules for weather categories, outdoor scores, advisories and valid ranges.

Each rule is defined once here and shared by the filters, counts, advisories, alerts and backtests
that use it. Temperatures are in Fahrenheit, precipitation in inches and probabilities in percent.
A null value never satisfies a condition.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from skyledger.functions.logic import holds
from skyledger.functions.numbers import clamp, nan_to_null, round_half_even
from skyledger.schema import PRECIP_PROBABILITY, TEMP_MAX, TEMP_MIN, PRECIP_TOTAL

DAY_RULES = (
    "traffic_risk",
    "best_commute",
    "wet_road",
    "heat",
    "frost",
    "planting",
    "no_irrigation",
)


def temperature_swing() -> Column:
    """Return the daily high minus the daily low, rounded to two decimals."""
    return nan_to_null(round_half_even(col(TEMP_MAX) - col(TEMP_MIN), 2))


def is_wet(precip_col: str = PRECIP_TOTAL) -> Column:
    """Flag days with any precipitation."""
    return col(precip_col) > 0


def has_valid_coordinates() -> Column:
    """Return whether latitude and longitude are both non-null and in range."""
    return holds(col("latitude").between(-90, 90) & col("longitude").between(-180, 180))


@dataclass(frozen=True)
class Rules:
    """Thresholds and the column expressions that apply them to daily weather rows."""

    # Categories
    rainy_from_chance: float = 60
    hot_from: float = 80
    freezing_up_to: float = 32

    # Commuting
    traffic_risk_from_chance: float = 50
    commute_below_chance: float = 20
    commute_below_high: float = 90
    wet_road_above_rain: float = 0.1
    heat_above: float = 88

    # Farming
    frost_below: float = 32
    planting_highs: tuple[float, float] = (50, 85)
    planting_below_chance: float = 40
    no_irrigation_above_rain: float = 0.5
    good_rainfall_above: float = 1.0

    # Outdoor score
    points_per_chance: float = 0.6
    cold_below: float = 45
    cold_penalty: float = 30
    scorching_above: float = 92
    scorching_penalty: float = 20
    pleasant_highs: tuple[float, float] = (65, 85)
    pleasant_bonus: float = 10
    ideal_from_score: int = 80
    good_from_score: int = 70
    avoid_below_score: int = 40

    def category(self) -> Column:
        """Classify each day as Rainy, Hot, Freezing or Mild, in that order of precedence."""
        return (
            when(col(PRECIP_PROBABILITY) >= self.rainy_from_chance, "Rainy")
            .when(col(TEMP_MAX) >= self.hot_from, "Hot")
            .when(col(TEMP_MAX) <= self.freezing_up_to, "Freezing")
            .otherwise("Mild")
        )

    def outdoor_score(self) -> Column:
        """Score outdoor suitability from 0 to 100, or null if precipitation probability is null."""
        temp_max = col(TEMP_MAX)
        temp_adjustment = (
            when(temp_max < self.cold_below, -self.cold_penalty)
            .when(temp_max > self.scorching_above, -self.scorching_penalty)
            .when(temp_max.between(*self.pleasant_highs), self.pleasant_bonus)
            .otherwise(0)
        )
        raw_score = (
            100 - col(PRECIP_PROBABILITY) * self.points_per_chance + temp_adjustment
        )
        return clamp(rint(raw_score), 0, 100).cast("int")

    def traffic_risk(self) -> Column:
        """Flag days when rain is likely enough to slow traffic."""
        return col(PRECIP_PROBABILITY) >= self.traffic_risk_from_chance

    def best_commute(self) -> Column:
        """Flag days whose precipitation probability and high are below the commute thresholds."""
        return (col(PRECIP_PROBABILITY) < self.commute_below_chance) & (
            col(TEMP_MAX) < self.commute_below_high
        )

    def wet_road(self, precip_col: str = PRECIP_TOTAL) -> Column:
        """Flag days whose precipitation exceeds the wet-road threshold."""
        return col(precip_col) > self.wet_road_above_rain

    def heat(self, temp_max_col: str = TEMP_MAX) -> Column:
        """Flag days whose high exceeds the heat advisory threshold."""
        return col(temp_max_col) > self.heat_above

    def frost(self, temp_min_col: str = TEMP_MIN) -> Column:
        """Flag days whose low is below the frost threshold for crops."""
        return col(temp_min_col) < self.frost_below

    def planting(self) -> Column:
        """Flag days with a high in the planting range and a low precipitation probability."""
        is_temperate = col(TEMP_MAX).between(*self.planting_highs)
        return is_temperate & (col(PRECIP_PROBABILITY) < self.planting_below_chance)

    def no_irrigation(self) -> Column:
        """Flag days with enough precipitation to skip irrigation."""
        return col(PRECIP_TOTAL) > self.no_irrigation_above_rain

    def ideal(self) -> Column:
        """Flag days whose outdoor score is high enough to recommend them."""
        return self.outdoor_score() >= self.ideal_from_score

    def good(self) -> Column:
        """Flag days whose outdoor score counts toward a good-weather streak."""
        return self.outdoor_score() >= self.good_from_score

    def avoid(self) -> Column:
        """Flag days that score too low for outdoor activities."""
        return self.outdoor_score() < self.avoid_below_score

    def good_rainfall(self, total_precip: Column) -> Column:
        """Flag periods with enough total precipitation to skip irrigation."""
        return total_precip > self.good_rainfall_above

    def conditions(self, *names: str) -> dict[str, Column]:
        """Map each given rule name to its column expression."""
        return {name: getattr(self, name)() for name in names}


@dataclass(frozen=True)
class Limits:
    """Data quality thresholds for a weather series.

    A series needs at least `expected_rows` rows. With `exact_rows` it needs exactly that many,
    which suits a table loaded from a single fetch per location.
    """

    expected_rows: int = 28
    exact_rows: bool = False
    coldest: float = -30
    hottest: float = 120

    def enough_rows(self, row_count: Column) -> Column:
        """Check the row count against `expected_rows`."""
        return (
            row_count == self.expected_rows
            if self.exact_rows
            else row_count >= self.expected_rows
        )

    def bad_temperature(self, temp_col: str) -> Column:
        """Flag physically implausible values in the given temperature column."""
        return (col(temp_col) < self.coldest) | (col(temp_col) > self.hottest)

    def bad_chance(self) -> Column:
        """Flag precipitation probabilities outside the range 0 to 100."""
        return (col(PRECIP_PROBABILITY) < 0) | (col(PRECIP_PROBABILITY) > 100)

    def bad_rain(self) -> Column:
        """Flag negative precipitation amounts."""
        return col(PRECIP_TOTAL) < 0

    def temperature_fault(self) -> Column:
        """Flag rows whose high or low temperature is out of range."""
        return self.bad_temperature(TEMP_MAX) | self.bad_temperature(TEMP_MIN)

    def precipitation_fault(self) -> Column:
        """Flag rows whose precipitation probability or amount is out of range."""
        return self.bad_chance() | self.bad_rain()


RULES = Rules()
LIMITS = Limits()

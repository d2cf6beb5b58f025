"""Impute a missing daily high from the day's other values and its batch statistics."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions.rules import LIMITS, Limits
from skyledger.models.least_squares import fit_two_slopes
from skyledger.models.saving import ModelParameters
from skyledger.operators.cleaning import parse_raw
from skyledger.operators.groups import join_aggregate
from skyledger.operators.medians import group_medians
from skyledger.schema import BATCH_KEYS, PRECIP_PROBABILITY, DATE, TEMP_MAX, TEMP_MIN

# Keeps the slopes finite when a feature is constant. Real variances are a thousand times larger.
_RIDGE_PENALTY = 0.01


def compute_batch_statistics(raw: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Compute each batch's median high, and the means and covariances of its complete, plausible days."""
    is_complete = ~limits.temperature_fault() & isnotnull(DATE)
    variables = {
        "low": col(TEMP_MIN),
        "chance": zeroifnull(_plausible_chance(limits)),
        "swing": col(TEMP_MAX) - col(TEMP_MIN),
    }
    days = (
        parse_raw(raw)
        .withColumn("complete", is_complete)
        .withColumns(
            {name: when(col("complete"), value) for name, value in variables.items()}
        )
    )
    pairs = combinations_with_replacement(variables, 2)
    aggregates = {
        "complete_days": count("swing"),
        **{f"mean_{name}": avg(name) for name in variables},
        **{
            f"{first}_with_{second}": covar_pop(first, second)
            for first, second in pairs
        },
    }
    return group_medians(days, BATCH_KEYS, {TEMP_MAX: "batch_median"}, aggregates)


@dataclass(frozen=True)
class HighFillModel(ModelParameters):
    """Linear model that estimates the high as the low plus a predicted temperature range.

    The range is the batch mean, adjusted for how the day's low and precipitation probability differ
    from their batch means: mild nights and rainy days have smaller ranges. The two slopes are shared
    by all batches, and `usual_swing` acts as a prior for batches with few complete days.
    """

    usual_swing: float
    low_slope: float
    chance_slope: float

    @classmethod
    def fit(cls, batch_stats: DataFrame) -> Self:
        """Fit a pooled within-batch regression from the output of `compute_batch_statistics`."""

        def weighted_mean(name: str) -> Column:
            return try_divide(
                F.sum(col(name) * col("complete_days")), F.sum("complete_days")
            )

        slopes = fit_two_slopes(
            lambda first, second: weighted_mean(f"{first}_with_{second}"),
            "low",
            "chance",
            "swing",
            _RIDGE_PENALTY,
        )
        return cls(
            *batch_stats.agg(
                *map(zeroifnull, (weighted_mean("mean_swing"), *slopes))
            ).first()
        )

    def estimate(
        self, raw: DataFrame, batch_stats: DataFrame, limits: Limits = LIMITS
    ) -> DataFrame:
        """Return `estimated_max` for each dated row with a plausible low and no parseable high."""
        is_imputable = (
            isnull(TEMP_MAX) & isnotnull(DATE) & ~limits.bad_temperature(TEMP_MIN)
        )
        complete_days = col("complete_days")
        temp_range = (
            (zeroifnull("mean_swing") * complete_days + self.usual_swing)
            / (complete_days + 1)
            + self.low_slope * zeroifnull(col(TEMP_MIN) - col("mean_low"))
            + self.chance_slope
            * zeroifnull(_plausible_chance(limits) - col("mean_chance"))
        )
        return join_aggregate(
            parse_raw(raw).filter(is_imputable), batch_stats, BATCH_KEYS
        ).select(
            *BATCH_KEYS,
            DATE,
            "batch_median",
            (col(TEMP_MIN) + temp_range).alias("estimated_max"),
        )


def _plausible_chance(limits: Limits) -> Column:
    return when(~limits.bad_chance(), col(PRECIP_PROBABILITY))

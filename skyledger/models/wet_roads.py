"""Estimate the probability of wet roads from forecast precipitation probability and lead time."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    least,
    lit,
    when,
)

from skyledger.models.saving import ModelParameters
from skyledger.operators.verification import LEAD_DAYS
from skyledger.schema import PRECIP_PROBABILITY

_NUM_BANDS = 20
_NUM_LEADS = 15

# Number of pairs at which a band, or a (band, lead time) cell, has the same weight as its prior.
_BAND_PRIOR_PAIRS = 10
_CELL_PRIOR_PAIRS = 200


@dataclass(frozen=True)
class WetRoadModel(ModelParameters):
    """Observed wet-road rates by forecast probability band (five points wide) and lead time.

    Sparse cells are smoothed towards their band's rate, and sparse bands towards the base rate. The
    relationship flattens with lead time and is not logistic, so empirical rates outperform a
    regression here and need only a single pass.
    """

    base_rate: float
    chances: list[float]

    @classmethod
    def fit(cls, pairs: DataFrame) -> Self:
        """Fit the model on `rain_forecast_pairs` rows with a boolean `wet_road` column."""
        wet_counts, total_counts = np.zeros((2, _NUM_BANDS, _NUM_LEADS))
        cell_counts = pairs.groupBy(_cell_index()).agg(count_if("wet_road"), count("*"))
        for cell, wet_count, total_count in cell_counts.collect():
            wet_counts.flat[cell], total_counts.flat[cell] = wet_count, total_count
        base_rate = wet_counts.sum() / total_counts.sum() if total_counts.any() else 0.5
        band_rates = _smooth_rate(
            wet_counts.sum(axis=1),
            total_counts.sum(axis=1),
            base_rate,
            _BAND_PRIOR_PAIRS,
        )
        cell_rates = _smooth_rate(
            wet_counts, total_counts, band_rates[:, None], _CELL_PRIOR_PAIRS
        )
        return cls(float(base_rate), cell_rates.ravel().tolist())

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add `wet_road_chance` (0 to 1), which is null where precipitation probability is null."""
        probability = get(lit(np.array(self.chances)), _cell_index())
        return forecasts.withColumn(
            "wet_road_chance", when(isnotnull(PRECIP_PROBABILITY), probability)
        )


def _cell_index() -> Column:
    band = least(floor(col(PRECIP_PROBABILITY) * _NUM_BANDS / 100), lit(_NUM_BANDS - 1))
    return (band * _NUM_LEADS + least(LEAD_DAYS, lit(_NUM_LEADS - 1))).cast("int")


def _smooth_rate(
    wet_counts: np.ndarray,
    total_counts: np.ndarray,
    prior: np.ndarray,
    prior_weight: int,
) -> np.ndarray:
    return (wet_counts + prior * prior_weight) / (total_counts + prior_weight)

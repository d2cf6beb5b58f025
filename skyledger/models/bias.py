"""Bias correction for maximum temperature forecasts: a lead-time trend plus location offsets."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, regr_slope, zeroifnull

from skyledger.files import SharedPath
from skyledger.models.saving import ModelParameters
from skyledger.operators.groups import join_aggregate
from skyledger.operators.verification import LEAD_DAYS, OBSERVED_COLUMNS
from skyledger.schema import TEMP_MAX, LOCATION_ID

# A location's offset is shrunk by half at this many pairs. Errors are correlated across adjacent
# days and fetches, so many pairs are needed to distinguish an offset from noise.
_SHRINKAGE_PRIOR_PAIRS = 20


@dataclass(frozen=True)
class LeadTrend(ModelParameters):
    """Linear trend of mean error by lead time, held constant beyond the longest training lead."""

    intercept: float
    slope: float
    longest_lead: int

    def error(self) -> Column:
        """Return the expected forecast error for each row."""
        return self.intercept + self.slope * least(LEAD_DAYS, lit(self.longest_lead))


@dataclass(frozen=True)
class BiasModel:
    """Forecast bias model. `offsets` stays a DataFrame because it grows with the location count."""

    trend: LeadTrend
    offsets: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> Self:
        """Fit on the output of `temp_max_forecast_pairs`. Empty input gives a zero correction."""
        error = col(TEMP_MAX) - col(OBSERVED_COLUMNS[TEMP_MAX])
        slope = zeroifnull(regr_slope(error, LEAD_DAYS))
        trend_params = [avg(error) - slope * avg(LEAD_DAYS), slope, F.max(LEAD_DAYS)]
        trend = LeadTrend(*pairs.agg(*map(zeroifnull, trend_params)).first())
        offset = F.sum(error - trend.error()) / (count("*") + _SHRINKAGE_PRIOR_PAIRS)
        return cls(trend, pairs.groupBy(LOCATION_ID).agg(offset.alias("offset")))

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add `corrected_max` to forecast rows. Unseen locations get only the trend correction."""
        corrected = col(TEMP_MAX) - self.trend.error() - zeroifnull("offset")
        with_offsets = join_aggregate(forecasts, self.offsets, [LOCATION_ID], "left")
        return with_offsets.withColumn("corrected_max", corrected).drop("offset")

    def save(self, folder: SharedPath) -> None:
        """Save the model to `folder`, which must not already contain one."""
        self.trend.save(folder)
        self.offsets.write.parquet((folder / "offsets").uri)

    @classmethod
    def load(cls, folder: SharedPath) -> Self:
        """Load a model written by `save`."""
        return cls(
            LeadTrend.load(folder), folder.spark.read.parquet((folder / "offsets").uri)
        )

"""Fit a seasonal curve to each location's daily highs and detect anomalies against it."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    sin,
    sqrt,
    unix_date,
    var_pop,
)

from skyledger.functions.rules import LIMITS, Limits
from skyledger.models.least_squares import fit_two_slopes
from skyledger.operators.days import filter_days
from skyledger.operators.groups import join_aggregate
from skyledger.schema import DATE, TEMP_MAX, LOCATION_ID
from skyledger.scratch import materialize

YEAR_DAYS = 365.25

# Highs are stored at this precision, so smaller residuals are noise even for a perfect fit.
_RESOLUTION = 0.01


def fit_seasonal_curves(
    weather: DataFrame, today: date, min_dates: int = 365, limits: Limits = LIMITS
) -> DataFrame:
    """Fit an annual sinusoid to each location's plausible highs by least squares.

    Only locations with at least `min_dates` distinct dates are fitted. `rmse` is the fit's error
    and `normal_today` is the curve's value on `today`.
    """
    highs = _filter_plausible_highs(weather, limits)
    date_counts = highs.groupBy(LOCATION_ID).agg(count_distinct(DATE).alias("dates"))
    cos_coef, sin_coef = fit_two_slopes(covar_pop, "cos", "sin", TEMP_MAX)
    explained_variance = cos_coef * covar_pop("cos", TEMP_MAX) + sin_coef * covar_pop(
        "sin", TEMP_MAX
    )
    angle = _seasonal_angle(col(DATE))
    return (
        highs.withColumns({"cos": cos(angle), "sin": sin(angle)})
        .groupBy(LOCATION_ID)
        .agg(
            count("*").alias("row_count"),
            (avg(TEMP_MAX) - cos_coef * avg("cos") - sin_coef * avg("sin")).alias(
                "intercept"
            ),
            cos_coef.alias("cos_coef"),
            sin_coef.alias("sin_coef"),
            sqrt(greatest(var_pop(TEMP_MAX) - explained_variance, lit(0.0))).alias(
                "rmse"
            ),
        )
        .join(date_counts.filter(col("dates") >= min_dates), LOCATION_ID, "left_semi")
        .withColumn("normal_today", normal_high(lit(today)))
    )


def unusual_days(
    weather: DataFrame,
    curves: DataFrame,
    z_threshold: float = 2.5,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Return plausible highs more than `z_threshold` times `rmse` from their location's curve.

    Unlike the fixed heat threshold, this flags a mild day in a cold winter.
    """
    curve_params = curves.select(
        LOCATION_ID, "intercept", "cos_coef", "sin_coef", "rmse"
    )
    return (
        join_aggregate(
            _filter_plausible_highs(weather, limits),
            materialize(curve_params),
            [LOCATION_ID],
        )
        .withColumn("normal_max", normal_high(col(DATE)))
        .withColumn("anomaly", col(TEMP_MAX) - col("normal_max"))
        .filter(
            F.abs("anomaly") > greatest(z_threshold * col("rmse"), lit(_RESOLUTION))
        )
        .select(LOCATION_ID, DATE, TEMP_MAX, "normal_max", "anomaly")
    )


def normal_high(date_col: Column) -> Column:
    """Evaluate a curve from `fit_seasonal_curves` on the given date."""
    angle = _seasonal_angle(date_col)
    return (
        col("intercept") + col("cos_coef") * cos(angle) + col("sin_coef") * sin(angle)
    )


def _filter_plausible_highs(weather: DataFrame, limits: Limits) -> DataFrame:
    is_plausible = col(TEMP_MAX).between(limits.coldest, limits.hottest)
    return filter_days(weather, isnotnull(DATE) & is_plausible)


def _seasonal_angle(date_col: Column) -> Column:
    return 2 * math.pi * unix_date(date_col) / YEAR_DAYS

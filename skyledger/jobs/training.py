"""Train, save and evaluate the forecast models.

Each job publishes its model as a new version of `models`. To read it back, call the model's `load`
on `models.current()`. Holdout dates come after all training dates, as they would in production.
"""

import json
import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from skyledger.files import SharedPath
from skyledger.functions.rules import RULES, Rules
from skyledger.models.bias import BiasModel
from skyledger.models.climate import assign_climate_clusters, summarize_clusters
from skyledger.models.high_fill import HighFillModel, compute_batch_statistics
from skyledger.models.wet_roads import WetRoadModel
from skyledger.operators.groups import join_aggregate
from skyledger.operators.verification import (
    LEAD_DAYS,
    OBSERVED_COLUMNS,
    temp_max_forecast_pairs,
    get_observations,
    rain_forecast_pairs,
)
from skyledger.schema import (
    BATCH_KEYS,
    PRECIP_PROBABILITY,
    DATE,
    TEMP_MAX,
    LOCATION_ID,
    PRECIP_TOTAL,
)
from skyledger.scratch import materialize
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """A model's predictions and evaluation metrics on the holdout set."""

    predictions: DataFrame
    scores: dict[str, float | None]


def train_bias_correction(
    raw: DataFrame, held_out_from: date, models: VersionedFolder
) -> Backtest:
    """Train the max temperature bias model and report holdout RMSE before and after correction."""
    pairs_df = materialize(
        temp_max_forecast_pairs(raw).select(
            *BATCH_KEYS, DATE, LEAD_DAYS, TEMP_MAX, OBSERVED_COLUMNS[TEMP_MAX]
        )
    )
    model = BiasModel.fit(pairs_df.filter(col(DATE) < held_out_from))
    predictions_df = model.correct(pairs_df.filter(col(DATE) >= held_out_from))
    observed = col(OBSERVED_COLUMNS[TEMP_MAX])
    with models.new_version() as model_dir:
        model.save(model_dir)
        metrics = _report_metrics(
            predictions_df,
            model_dir,
            rmse_before=sqrt(_mean_squared_error(col(TEMP_MAX) - observed)),
            rmse_after=sqrt(_mean_squared_error(col("corrected_max") - observed)),
        )
    return Backtest(predictions_df.withColumnRenamed(TEMP_MAX, "forecast_max"), metrics)


def train_wet_road_chance(
    raw: DataFrame, held_out_from: date, models: VersionedFolder, rules: Rules = RULES
) -> Backtest:
    """Train the wet-road probability model and report Brier scores for it and the base rate."""
    wet_road = rules.wet_road(OBSERVED_COLUMNS[PRECIP_TOTAL]).alias("wet_road")
    pairs_df = materialize(
        rain_forecast_pairs(raw).select(
            *BATCH_KEYS, DATE, LEAD_DAYS, PRECIP_PROBABILITY, wet_road
        )
    )
    model = WetRoadModel.fit(pairs_df.filter(col(DATE) < held_out_from))
    predictions_df = model.predict(pairs_df.filter(col(DATE) >= held_out_from))
    label = col("wet_road").cast("double")
    with models.new_version() as model_dir:
        model.save(model_dir)
        metrics = _report_metrics(
            predictions_df,
            model_dir,
            brier_score=_mean_squared_error(label - col("wet_road_chance")),
            baseline_score=_mean_squared_error(label - model.base_rate),
        )
    return Backtest(
        predictions_df.withColumnRenamed(PRECIP_PROBABILITY, "forecast_probability"),
        metrics,
    )


def train_high_fill(raw: DataFrame, models: VersionedFolder) -> Backtest:
    """Train the max temperature imputation model and report MAE for it and the batch median."""
    batch_stats_df = materialize(compute_batch_statistics(raw))
    model = HighFillModel.fit(batch_stats_df)
    estimates_df = model.estimate(raw, batch_stats_df)
    predictions_df = materialize(
        join_aggregate(
            estimates_df, get_observations(raw, [TEMP_MAX]), [LOCATION_ID, DATE], "left"
        ).select(
            *BATCH_KEYS,
            DATE,
            "batch_median",
            OBSERVED_COLUMNS[TEMP_MAX],
            "estimated_max"
        )
    )
    observed = col(OBSERVED_COLUMNS[TEMP_MAX])
    with models.new_version() as model_dir:
        model.save(model_dir)
        metrics = _report_metrics(
            predictions_df.dropna(),
            model_dir,
            median_mae=avg(F.abs(col("batch_median") - observed)),
            estimate_mae=avg(F.abs(col("estimated_max") - observed)),
        )
    return Backtest(predictions_df, metrics)


def train_climate_clusters(
    weather_df: DataFrame, summary_table: ParquetTable, num_clusters: int = 5
) -> DataFrame:
    """Return each location's cluster, and publish each cluster's size and mean profile."""
    assignments_df = assign_climate_clusters(weather_df, num_clusters)
    summary_table.replace(summarize_clusters(assignments_df))
    return assignments_df


def _mean_squared_error(error: Column) -> Column:
    return avg(error * error)


def _report_metrics(
    predictions_df: DataFrame, model_dir: SharedPath, **metric_exprs: Column
) -> dict:
    agg_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    metrics = predictions_df.agg(count("*").alias("rows"), *agg_exprs).first().asDict()
    (model_dir / "scores.json").write_text(json.dumps(metrics))
    log.info("held-out scores: %s", metrics)
    return metrics

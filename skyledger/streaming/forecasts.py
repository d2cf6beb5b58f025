"""Maintain latest-forecast and weather alert tables from a stream of payloads.

Each micro-batch is compared with the stored rows for its keys, and only changes are upserted.
Results are therefore unaffected by arrival order, duplicate deliveries and replayed batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnotnull, least, struct

from skyledger.files import SharedPath
from skyledger.functions.logic import holds
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.cleaning import on_all_cores
from skyledger.operators.feeds import filter_forecast_days
from skyledger.operators.groups import first_row_per_group
from skyledger.operators.matches import RULE_NAME, match_rules
from skyledger.operators.payloads import (
    PAYLOAD_ORDER,
    accepted_payloads,
    clean_payloads,
    validate_payloads,
)
from skyledger.schema import DATE, FETCHED_AT, LOCATION_ID, PAYLOAD_ID, STORED_COLUMNS
from skyledger.scratch import cached
from skyledger.sources.keyed import KeyedTable
from skyledger.streaming.progress import Progress

ALERT_RULES = ("frost", "heat", "traffic_risk", "wet_road")


def track_latest_forecasts(
    payloads: DataFrame,
    path: str | SharedPath,
    progress: Progress,
    rules: Rules = RULES,
) -> KeyedTable:
    """Upsert the cleaned row from the latest payload for each location and date."""
    keys = [DATE, LOCATION_ID]
    table = KeyedTable(payloads.sparkSession, path, keys)

    def upsert_latest(batch: DataFrame, label: str) -> None:
        version = struct(*PAYLOAD_ORDER)
        sort_order = [desc(name) for name in (*PAYLOAD_ORDER, "day_index")]
        cleaned = _validate_and_clean(batch, rules).filter(isnotnull(DATE))
        with cached(first_row_per_group(cleaned, keys, sort_order)) as latest:
            stored = table.read_near(latest).select(*keys, version.alias("stored"))
            updates = latest.join(stored, keys, "left").filter(
                ~holds(version <= col("stored"))
            )
            table.upsert(updates.select(*STORED_COLUMNS, PAYLOAD_ID, FETCHED_AT), label)

    progress.run(payloads, upsert_latest)
    return table


def raise_alerts(
    payloads: DataFrame,
    path: str | SharedPath,
    progress: Progress,
    rules: Rules = RULES,
) -> KeyedTable:
    """Maintain one alert per location, forecast date and rule matched by any forecast.

    Each alert records when it was first and last raised, and is retained even if later forecasts no
    longer match its rule.
    """
    keys = [DATE, LOCATION_ID, RULE_NAME]
    table = KeyedTable(payloads.sparkSession, path, keys)

    def upsert_alerts(batch: DataFrame, label: str) -> None:
        matches = match_rules(
            filter_forecast_days(_validate_and_clean(batch, rules)), ALERT_RULES, rules
        )
        first_raised = F.min(FETCHED_AT).alias("first_raised_at")
        last_raised = F.max(FETCHED_AT).alias("last_raised_at")
        time_range = struct("first_raised_at", "last_raised_at")
        merged_bounds = {
            "first_raised_at": least("first_raised_at", "stored.first_raised_at"),
            "last_raised_at": greatest("last_raised_at", "stored.last_raised_at"),
        }
        with cached(matches.groupBy(*keys).agg(first_raised, last_raised)) as alerts:
            stored = table.read_near(alerts).select(*keys, time_range.alias("stored"))
            merged = alerts.join(stored, keys, "left").withColumns(merged_bounds)
            updates = merged.filter(~time_range.eqNullSafe(col("stored")))
            table.upsert(
                updates.select(LOCATION_ID, DATE, RULE_NAME, *merged_bounds), label
            )

    progress.run(payloads, upsert_alerts)
    return table


def _validate_and_clean(payloads: DataFrame, rules: Rules) -> DataFrame:
    return clean_payloads(
        accepted_payloads(validate_payloads(on_all_cores(payloads))), rules
    )

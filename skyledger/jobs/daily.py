"""Publish the results of a daily ETL run to the dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct

from skyledger.functions.logic import names_if_true
from skyledger.functions.rules import RULES, Rules
from skyledger.jobs.dashboard import Dashboard
from skyledger.jobs.etl import EtlRun
from skyledger.operators.advisories import AUDIENCES
from skyledger.schema import LOCATION_ID
from skyledger.sources.table import Readable


def publish_run(
    etl_run: EtlRun,
    table: Readable,
    dashboard: Dashboard,
    today: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Refresh the dashboard after a completed ETL run, whether or not its checks passed.

    Returns the new overview with each location's inserted row count, validation result and
    `changed_advice`: the audiences whose advisory text differs from the previous version, if any.
    """
    previous_df = dashboard.overview() if dashboard.versions() else None
    dashboard.refresh({"primary": table}, today, rules)
    current_df = dashboard.overview()
    previous_df = current_df.limit(0) if previous_df is None else previous_df
    previous_advice_df = previous_df.select(
        LOCATION_ID, struct(*AUDIENCES).alias("earlier")
    )
    change_flags = {
        name: col(name) != coalesce(f"earlier.{name}", lit("")) for name in AUDIENCES
    }
    return (
        etl_run.summary.select(LOCATION_ID, "rows_inserted", "all_passed")
        .join(current_df, LOCATION_ID)
        .join(previous_advice_df, LOCATION_ID, "left")
        .withColumn("changed_advice", concat_ws(", ", *names_if_true(change_flags)))
        .drop("earlier")
    )

"""End-to-end daily ETL job: extract, clean, load and validate."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, size, when

from skyledger.files import SharedPath
from skyledger.functions.rules import LIMITS, RULES, Limits, Rules
from skyledger.jobs.load import LoadCounts, load_screened, screen_unloaded
from skyledger.jobs.quarantine import Quarantine, quarantine_payloads
from skyledger.jobs.run_log import logged_run
from skyledger.jobs.validate import ValidationResult, validate
from skyledger.operators.groups import sum_counts_by_key
from skyledger.schema import LOCATION_ID
from skyledger.scratch import cached, materialize
from skyledger.sources.table import Table

log = logging.getLogger(__name__)


class InvalidPayloadsError(RuntimeError):
    """Raised when a run in strict mode receives invalid payloads."""


@dataclass(frozen=True)
class EtlRun:
    """Result of an ETL run: total row counts, validation results and a per-location summary."""

    counts: LoadCounts
    validation: ValidationResult
    summary: DataFrame


def run_etl(
    extract: Callable[[], DataFrame],
    table: Table,
    quarantine: Quarantine,
    run_log: SharedPath,
    rules: Rules = RULES,
    limits: Limits = LIMITS,
    strict: bool = False,
) -> EtlRun:
    """Load the payloads returned by `extract`, then read back and validate the whole table.

    `extract` reads a landing directory or fetches from the service. Payloads loaded by an earlier
    run are neither decoded nor counted. Invalid payloads are quarantined; with `strict` they also
    fail the run before anything is loaded. Failed data quality checks only log a warning. Any
    exception is recorded in the run log and re-raised.
    """
    with logged_run(run_log, "etl") as entry:
        with cached(screen_unloaded(extract(), table)) as screened_df:
            payload_counts_df = materialize(
                _summarize_payloads_by_location(screened_df)
            )
            entry["payloads"] = (
                sum_counts_by_key([], payload_counts_df.select("accepted", "rejected"))
                .first()
                .asDict()
            )
            if rejected_count := entry["payloads"]["rejected"]:
                log.warning(
                    "%d payloads are unusable; see %s", rejected_count, quarantine
                )
            if rejected_count and strict:
                quarantine_payloads(screened_df, quarantine)
                raise InvalidPayloadsError(f"{rejected_count} payloads are unusable")
            load_result = load_screened(screened_df, table, quarantine, rules)
        entry["rows"] = asdict(load_result.counts)
        validation = validate(table, limits)
        entry["checks"] = {"passed": validation.passed, "failed": validation.failed}
        entry["failing_locations"] = validation.failures
    return EtlRun(
        load_result.counts,
        validation,
        _summary(payload_counts_df, load_result.inserted, validation, limits),
    )


def _summarize_payloads_by_location(screened_df: DataFrame) -> DataFrame:
    is_accepted = isnull("reason")
    return screened_df.groupBy(LOCATION_ID).agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        F.sum(when(is_accepted, size("daily.time"))).alias("offered"),
    )


def _summary(
    payload_counts_df: DataFrame,
    inserted_df: DataFrame,
    validation: ValidationResult,
    limits: Limits,
) -> DataFrame:
    is_row_count = col("check_name") == "row_count"
    checks_df = validation.report.select(
        LOCATION_ID,
        when(is_row_count, col("observed")).alias("stored"),
        (~is_row_count & ~col("passed")).cast("int").alias("other_failures"),
    )
    totals_df = sum_counts_by_key(
        [LOCATION_ID],
        payload_counts_df,
        inserted_df.select(LOCATION_ID, lit(1).alias("inserted")),
        checks_df,
    )
    # Check the row count here, since locations with no stored rows are missing from the report.
    failed_count = col("other_failures") + (~limits.enough_rows(col("stored"))).cast(
        "int"
    )
    return totals_df.select(
        LOCATION_ID,
        col("accepted").alias("payloads_accepted"),
        col("rejected").alias("payloads_rejected"),
        (col("stored") - col("inserted")).alias("rows_before"),
        col("inserted").alias("rows_inserted"),
        (col("offered") - col("inserted")).alias("rows_skipped"),
        col("stored").alias("rows_stored"),
        failed_count.cast("int").alias("checks_failed"),
        (failed_count == 0).alias("all_passed"),
    )

"""Tests for the load jobs and the daily ETL job."""

import json
from dataclasses import astuple

import pytest
from pyspark.errors import AnalysisException, PySparkException

from skyledger.files import SharedPath
from skyledger.functions.rules import Limits
from skyledger.jobs.etl import InvalidPayloadsError, run_etl
from skyledger.operators.groups import MAX_GROUP_ROWS_SETTING
from skyledger.schema import DATE, TEMP_MAX, LOCATION_ID, PAYLOAD_SCHEMA
from skyledger.sources.landing import land_payloads, read_payloads
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    utc_timestamp,
    payload,
    make_raw_batch,
    collect_sorted_rows,
    settings,
    make_stored_row,
)


def read_high_temperatures(table):
    return collect_sorted_rows(table.read().select(DATE, TEMP_MAX))


def read_run_log_entries(log_dir):
    entries = [json.loads(path.read_text()) for path in log_dir.glob("[!.]*.json")]
    return sorted(entries, key=lambda entry: entry["started_at"])


def test_etl_loads_quarantines_validates_and_logs(spark, tmp_path, table, quarantine):
    rows = [payload(1, range(1, 29)), payload(2, range(2, 30))] * 2
    payloads_df = make_df(
        spark, [*rows, (3, 2, utc_timestamp(1), 500, "down")], PAYLOAD_SCHEMA
    )
    run_log = SharedPath(spark, str(tmp_path / "runs"))
    limits = Limits(exact_rows=True)
    first_run, second_run = (
        run_etl(lambda: payloads_df, table, quarantine, run_log, limits=limits)
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run.summary) == [
        (1, 2, 0, 0, 29, 27, 29, 1, False),
        (2, 0, 1, 0, 0, 0, 0, 1, False),
    ]
    assert astuple(second_run.counts) == (29, 0, 0, 29)
    assert collect_sorted_rows(quarantine.payloads.read()) == [
        (3, 2, utc_timestamp(1), 500, "down", "http_error")
    ]
    entry, _ = read_run_log_entries(tmp_path / "runs")
    assert entry["status"] == "succeeded" and entry["duration_seconds"] > 0
    assert entry["payloads"] == {"accepted": 2, "rejected": 1}
    assert (entry["rows"]["inserted"], entry["checks"]) == (
        29,
        {"passed": 5, "failed": 1},
    )


def test_rerun_loads_only_new_payloads(spark, tmp_path, table, quarantine):
    initial_payload = payload(5, [1, None], high=5)
    late_payload = payload(2, [1, 2, None], high=2, location=2)
    run_log = SharedPath(spark, str(tmp_path / "runs"))
    for rows in ([initial_payload], [initial_payload, late_payload]):
        run = run_etl(
            lambda: make_df(spark, rows, PAYLOAD_SCHEMA), table, quarantine, run_log
        )
    assert astuple(run.counts) == (2, 3, 0, 5)
    assert read_high_temperatures(table) == [
        (None, 2),
        (None, 5),
        (day(1), 2),
        (day(1), 5),
        (day(2), 2),
    ]


def test_read_payloads_preserves_partition_columns(spark, tmp_path):
    rows = [payload(1, [1]), payload(2, [1], location=7)]
    make_df(spark, rows, PAYLOAD_SCHEMA).write.partitionBy(LOCATION_ID).parquet(
        f"{tmp_path}/landing"
    )
    assert collect_sorted_rows(read_payloads(spark, f"{tmp_path}/landing")) == rows
    with pytest.raises(PySparkException, match="lacks its id, location"):
        read_payloads(spark, f"{tmp_path}/landing/location_id=7").collect()


def test_read_error_fails_etl_and_is_logged(spark, tmp_path, table, quarantine):
    run_log = SharedPath(spark, str(tmp_path / "runs"))
    with pytest.raises(AnalysisException):
        run_etl(
            lambda: read_payloads(spark, str(tmp_path / "absent")),
            table,
            quarantine,
            run_log,
        )
    [entry] = read_run_log_entries(tmp_path / "runs")
    assert entry["status"] == "failed" and "absent" in entry["error"]
    assert not table.exists()


def test_strict_mode_loads_nothing_if_any_payload_is_invalid(
    spark, tmp_path, table, quarantine
):
    payloads_df = make_df(
        spark, [payload(1, [1]), (2, 1, utc_timestamp(2), None, None)], PAYLOAD_SCHEMA
    )
    run_log = SharedPath(spark, str(tmp_path / "runs"))
    with pytest.raises(InvalidPayloadsError):
        run_etl(lambda: payloads_df, table, quarantine, run_log, strict=True)
    assert not table.exists() and quarantine.payloads.count() == 1


def test_payloads_round_trip_through_json_lines(spark, tmp_path, odd_data):
    original_df = read_payloads(spark, f"{odd_data}/payloads.parquet")
    land_payloads(original_df, str(tmp_path), "json")
    assert collect_sorted_rows(
        read_payloads(spark, str(tmp_path), "json")
    ) == collect_sorted_rows(original_df)

"""Streaming must match batch results regardless of micro-batch boundaries, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from skyledger.schema import STORED_SCHEMA
from skyledger.streaming import monitors
from tests.support import (
    assert_matches_sql,
    day,
    make_df,
    make_raw_batch,
    collect_sorted_rows,
    make_stored_row,
    write_dataset,
)


def test_monitor_does_not_double_count_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def failing_append(df, label):
        raise OSError("stopped")

    monitor = monitors.QualityMonitor(spark, str(tmp_path))
    batch_df = make_df(spark, [make_stored_row(day(1))], STORED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(monitor.seen, "append", failing_append)
        monitor.update(batch_df, "a")
    for label in ("a", "b"):
        monitor.update(batch_df, label)
    assert collect_sorted_rows(monitor.read()) == [(1, 2, 0, 2, 0, 0, False)]

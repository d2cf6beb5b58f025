"""Tests for Parquet and database tables, failover and scratch space."""

import math
import shutil
import subprocess
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from skyledger import scratch
from skyledger.files import SharedPath
from skyledger.schema import (
    DATE,
    TEMP_MAX,
    LOCATION_ID,
    MONTH,
    STORED_COLUMNS,
    STORED_SCHEMA,
)
from skyledger.sources.failover import NoReadableStoreError, read_first_available
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.table import ConcurrentWriteError
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    make_stored_row,
)

ROWS = [
    make_stored_row(day(1)),
    make_stored_row(day(1)),
    make_stored_row(None, high=None, rain=math.inf, category="Mïld ", location=-7),
    make_stored_row(
        day(2), high=0.1 + 0.2, low=-math.inf, category=None, location=2**40
    ),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, STORED_SCHEMA)


def inject_task_failure(df):
    """Add an assertion that fails any task processing a non-positive location ID."""
    return scratch.materialize(df).filter(assert_true(col(LOCATION_ID) > 0).isNull())


# Stub JDBC driver that accepts a custom URL scheme and delegates to Derby.
STUB_DRIVER = """
import java.sql.*;
import java.util.Properties;

public class StubDriver implements Driver {
    public Connection connect(String url, Properties info) throws SQLException {
        return acceptsURL(url) ? DriverManager.getConnection(url.replace("stub:", "")) : null;
    }
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""


@pytest.mark.parametrize("layout", [None, [], [DATE]], ids=["new", "plain", "by date"])
def test_direct_parquet_read_matches_current_table_rows(spark, table, rows, layout):
    def assert_table_rows(expected):
        assert_same_rows(table.read().select(*STORED_COLUMNS), expected)
        assert_same_rows(
            spark.read.parquet(str(table)).select(*STORED_COLUMNS), expected
        )

    if layout is None:
        table.append(rows)
    else:
        rows.write.partitionBy(*layout).parquet(str(table))
    table.append(rows)
    assert table.root.partition_columns() == ([MONTH] if layout is None else layout)
    assert_table_rows(ROWS * 2)
    table.replace(table.read().filter(col(LOCATION_ID) == 1))
    table.append(rows)
    assert_table_rows(ROWS[:2] * 2 + ROWS)
    table.replace(rows.limit(0))
    assert_table_rows([])


def test_append_preserves_table_schema(table, rows):
    table.append(rows.select(LOCATION_ID, DATE, lit(70).alias(TEMP_MAX)))
    table.append(rows.filter(col(TEMP_MAX) == 70).select(LOCATION_ID, DATE, TEMP_MAX))
    table.append(rows.select(DATE, LOCATION_ID))
    assert collect_sorted_rows(table.read().groupBy(TEMP_MAX).count()) == [
        (None, 4),
        (70, 6),
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        table.append(rows.select(LOCATION_ID, DATE, TEMP_MAX))
    with pytest.raises(ValueError, match="has no columns"):
        table.append(rows)


def test_failed_write_preserves_existing_rows_and_removes_staging_dir(table, rows):
    table.append(rows)
    mtimes_before = get_file_mtimes(table)
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(inject_task_failure(rows))
    assert get_file_mtimes(table) == mtimes_before


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_rewrite_recovers_from_failure_after_commit(table, rows, monkeypatch, renames):
    table.append(rows)
    original_rename = SharedPath.rename
    remaining_renames = iter(range(renames))

    def failing_rename(source, target):
        if next(remaining_renames, None) is None:
            raise OSError("stopped")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "rename", failing_rename)
        table.replace(table.read().distinct())
    assert_same_rows(table.read(), ROWS[1:])


def test_new_month_partition_is_published_with_single_rename(spark, table, monkeypatch):
    stored_rows = [make_stored_row(day(day_number)) for day_number in range(1, 11)]
    original_rename, targets = SharedPath.rename, []

    def recording_rename(source, target):
        targets.append(target.uri.removeprefix(f"{table}/"))
        original_rename(source, target)

    monkeypatch.setattr(SharedPath, "rename", recording_rename)
    with table.rewrite() as rewrite:
        rewrite.write(make_df(spark, stored_rows, STORED_SCHEMA), rows_per_file=1)
    assert targets == ["_pending", "month_start=2025-04-01", "_rewrites/000001"]
    assert len(table.root.data_files()) == 10
    assert_same_rows(table.read(), stored_rows)


def test_rewrite_does_not_overwrite_concurrent_append(table, rows):
    table.append(rows)
    with pytest.raises(ConcurrentWriteError), table.rewrite() as rewrite:
        rewrite.write(table.read())
        table.append(rows)
    assert table.count() == 2 * len(ROWS)


def test_read_snapshot_is_unaffected_by_later_appends(table, rows):
    table.append(rows)
    snapshot_df = table.read()
    table.append(rows)
    assert snapshot_df.count() == len(ROWS)
    assert table.read().exceptAll(snapshot_df).count() == len(ROWS)


def test_cached_read_does_not_hide_later_appends(table, rows):
    table.append(rows)
    with scratch.cached(table.read()) as cached_df:
        cached_df.count()
        table.append(rows)
        assert table.read().count() == 2 * len(ROWS)


def test_append_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows, "../elsewhere")


def test_keyed_counts_are_correct_after_compaction_and_replay(spark, tmp_path):
    counts = KeyedTable(spark, str(tmp_path), ["key"], compact_every=1)
    for label, keys in [("a", [1, 2]), ("b", [2]), ("c", [2, 3]), ("a", [1, 2])]:
        counts.add(
            make_df(spark, [(key, 1) for key in keys], "key INT, n BIGINT"), label
        )
    assert collect_sorted_rows(counts.read()) == [(1, 1), (2, 3), (3, 1)]


def test_single_corrupt_file_triggers_failover(spark, tmp_path, table, rows):
    fallback = ParquetTable(spark, str(tmp_path / "fallback"))
    fallback.append(rows.limit(1))
    stores = {"primary": table, "fallback": fallback}
    assert read_first_available(stores).store_name == "fallback"
    table.append(rows.limit(0), "a")
    assert read_first_available(stores).store_name == "primary"
    table.append(rows, "b")
    # Simulate a corrupt data file.
    max(Path(str(table)).rglob("*.parquet")).write_bytes(b"not a parquet file")
    result = read_first_available(stores)
    assert (result.store_name, result.days.count()) == ("fallback", 1)
    with pytest.raises(NoReadableStoreError):
        read_first_available({"primary": table})


def test_intermediate_results_are_written_to_shared_dir(spark, rows):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).uri.removeprefix("file:")
    assert all(checkpoint_dir in uri for uri in scratch.materialize(rows).inputFiles())


def test_cleanup_removes_only_short_lived_results(rows):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    with scratch.short_lived_results():
        temporary_paths = get_input_paths(scratch.materialize(rows))
    retained_paths = get_input_paths(scratch.materialize(rows))
    assert {path.exists() for path in temporary_paths} == {False}
    assert {path.exists() for path in retained_paths} == {True}


def test_local_mode_does_not_require_shared_dir(spark, rows, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.skyledger.unset")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert_same_rows(scratch.materialize(scratch.materialize(rows)), ROWS)
    assert len(checkpoint_dirs) == 2


def test_cluster_does_not_fall_back_to_local_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.skyledger.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)

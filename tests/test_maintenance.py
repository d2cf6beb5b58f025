"""Tests for table repair, compaction, export and dashboard publishing."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, raise_error

from skyledger.jobs import maintenance
from skyledger.jobs.dashboard import Dashboard
from skyledger.operators.groups import MAX_GROUP_ROWS_SETTING
from skyledger.operators.stores import fingerprint
from skyledger.plans.sql import load_statement
from skyledger.schema import LOCATION_ID, STORED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.failover import NoReadableStoreError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    settings,
    make_stored_row,
)


@pytest.fixture
def weather(spark, odd_data):
    return Dataset(spark, odd_data).weather()


def test_repair_keeps_valid_rows_and_quarantines_invalid_rows(
    weather, table, quarantine
):
    table.append(weather)
    validation = maintenance.repair_table(table, quarantine)
    assert {check for check, count in validation.failures.items() if count} == {
        "row_count"
    }
    repaired_rows = collect_sorted_rows(table.read())
    maintenance.repair_table(table, quarantine)
    assert collect_sorted_rows(table.read()) == repaired_rows
    assert_same_rows(
        weather,
        repaired_rows
        + collect_sorted_rows(quarantine.stored_days.read().drop("reason")),
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            quarantine.stored_days.read().select("reason")
        )
    }
    assert reasons == {"nulls", "duplicates", "temperature", "precipitation"}


def test_monthly_compaction_preserves_rows_and_limits_file_size(
    odd_data, weather, table
):
    table.append(weather.repartition(20))
    report_df = maintenance.compact_by_month(table, table, rows_per_file=100)
    assert_matches_sql(
        report_df.drop("file_count"), odd_data, load_statement("month_totals")
    )
    assert_same_rows(table.read(), collect_sorted_rows(weather))
    files = list(Path(str(table)).glob("month_start=*/*.parquet"))
    assert report_df.agg(F.sum("file_count")).first()[0] == len(files)
    assert max(pq.read_metadata(path).num_rows for path in files) <= 100


def test_mismatched_rewrite_is_not_published(weather, table):
    nondeterministic_source = SimpleNamespace(
        read=lambda: weather.withColumn("noise", current_timestamp())
    )
    with pytest.raises(maintenance.RewriteMismatchError):
        maintenance.compact_by_month(nondeterministic_source, table)
    assert not table.exists()


def test_fingerprint_distinguishes_null_positions_and_duplicate_counts(spark):
    def hash_rows(*rows):
        return fingerprint(make_df(spark, rows, "a INT, b INT")).first()

    assert (
        hash_rows((1, 2), (3, None))
        == hash_rows((3, None), (1, 2))
        != hash_rows((1, 2), (None, 3))
    )
    assert hash_rows((1, 1), (1, 1), (2, 2)) != hash_rows((1, 1), (2, 2), (2, 2))


@pytest.mark.parametrize("max_group_rows", ["100", "100000"])
def test_export_is_sorted_within_and_across_files(
    spark, weather, tmp_path, max_group_rows
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows, **no_coalesce_conf}):
        maintenance.write_ordered_series(weather, str(tmp_path / "series"))
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("series/*.parquet"))]
    sort_keys = [
        (row[LOCATION_ID], row["pos"]) for file in files for row in file.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys) and len(set(sort_keys)) == weather.count()


def test_dashboard_refresh_replaces_tables_atomically(spark, tmp_path, odd_data, table):
    dashboard = Dashboard(spark, str(tmp_path / "dashboard"))
    stores = {**Dataset(spark, odd_data).stores(), "primary": table}
    assert dashboard.refresh(stores, day(1)) == "fallback"
    with pytest.raises(NoReadableStoreError):
        dashboard.refresh({"primary": table}, day(1))
    assert dashboard.overview().count() > 1

    table.append(
        make_df(
            spark, [make_stored_row(day(2), category="Hot", location=77)], STORED_SCHEMA
        )
    )
    assert dashboard.refresh(stores, day(2)) == "primary"
    dashboard_dfs = dashboard.read("kpis", "series", "advisories", "category_mix")
    assert all(
        collect_sorted_rows(df.select(LOCATION_ID).distinct()) == [(77,)]
        for df in dashboard_dfs
    )
    assert collect_sorted_rows(
        dashboard_dfs[0].select("period_label", "today_label", "updated_label")
    ) == [("Apr 02 : Apr 02, 2025", "Today: Hot", "Updated: April 02, 2025")]


def test_dashboard_refresh_fails_over_on_error_during_full_read(
    spark, tmp_path, odd_data, weather
):
    # The count reads only the location column, so the error is raised when the series is written.
    failing_df = weather.withColumn("temp_range", raise_error("lost").cast("double"))
    stores = {
        **Dataset(spark, odd_data).stores(),
        "primary": SimpleNamespace(read=lambda: failing_df),
    }
    dashboard = Dashboard(spark, str(tmp_path))
    assert dashboard.refresh(stores, day(1)) == "fallback"
    assert [path.name for path in tmp_path.iterdir()] == ["v000001"]

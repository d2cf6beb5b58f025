"""Large-table query plans, tested on small inputs: they must scale without changing results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from skyledger.operators import groups
from skyledger.operators.days import shuffled_once
from skyledger.plans.catalog import all_queries
from skyledger.plans.sql import load_statement
from tests import support

LOCATION_REPARTITION_PATTERN = (
    r"hashpartitioning\(location_id#\d+L, \d+\), REPARTITION_BY_NUM"
)


@pytest.fixture
def small_tasks(spark, small_groups):
    """Lower the rows-per-task target so that small inputs get the large-table plans."""
    with support.settings(spark, {groups.ROWS_PER_TASK_SETTING: "50"}):
        yield


@pytest.fixture
def checked_plans(spark, odd_data, small_tasks):
    """Provide a function that checks a query against its SQL and returns write and result plans."""

    def run_query(name: str) -> list[str]:
        with support.plans_of_writes() as write_plans:
            result_df = all_queries()[name](spark, odd_data)
        plans = [*write_plans, support.executed_plan(result_df)]
        support.assert_matches_sql(result_df, odd_data, load_statement(name))
        return plans

    return run_query


def has_explicit_partition_count(plans: list[str], column: str) -> bool:
    """Return whether any plan using the column repartitions by location with an explicit count."""
    return any(
        re.search(LOCATION_REPARTITION_PATTERN, plan)
        for plan in plans
        if f"{column}#" in plan
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("waves", [1, 8])
def test_more_locations_increase_partition_count_not_size(spark, waves):
    num_partitions = waves * spark.sparkContext.defaultParallelism
    days_df = spark.range(50 * num_partitions).toDF("location_id")
    sizes_df = shuffled_once(lambda df: df.groupBy(spark_partition_id()).count())(
        days_df
    )
    partition_sizes = [row["count"] for row in sizes_df.collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        num_partitions,
        50 * num_partitions,
    )
    assert max(partition_sizes) < 100


def test_rolling_kpis_use_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(
        checked_plans("rolling_28_day_kpis"), "period_rows"
    )


def test_version_history_shuffles_non_skewed_locations_once(
    spark, tmp_path, small_tasks
):
    batches = [
        (fetch_day, location)
        for location in range(9)
        for fetch_day in range(30 if location == 0 else 4)
    ]
    raw_rows = [
        row
        for fetch_day, location in batches
        for row in support.make_raw_batch(
            fetch_day, [1, 2, 2, 3, None], str(70 + fetch_day // 2 % 2), location
        )
    ]
    data_dir = support.write_dataset(tmp_path, raw_weather=raw_rows)
    history_df = all_queries()["forecast_version_history"](spark, data_dir)
    non_skewed_plan = support.executed_plan(history_df).partition("FileScan")[0]
    assert non_skewed_plan.count("Exchange") == 1 and re.search(
        LOCATION_REPARTITION_PATTERN, non_skewed_plan
    )
    support.assert_matches_sql(
        history_df, data_dir, load_statement("forecast_version_history")
    )


def test_store_reconcile_uses_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(checked_plans("store_reconcile"), "in_fallback")


@pytest.mark.usefixtures("small_tasks")
def test_store_reconcile_repartitions_skewed_location_by_date(spark, tmp_path):
    def make_versions(forecast_date, count, location=1):
        return [
            support.make_stored_row(forecast_date, float(high), location=location)
            for high in range(count)
        ]

    primary_counts = {**dict.fromkeys(range(1, 9), 20), 9: 120, 10: 120}
    fallback_counts = {**dict.fromkeys(range(3, 8), 20), 8: 19, 9: 120, 10: 121, 11: 1}
    primary_rows = [
        row
        for n, count in primary_counts.items()
        for row in make_versions(support.day(n), count)
    ]
    fallback_rows = [
        row
        for n, count in fallback_counts.items()
        for row in make_versions(str(support.day(n)), count)
    ]
    data_dir = support.write_dataset(
        tmp_path,
        weather_data=primary_rows
        + make_versions(None, 3)
        + make_versions(support.day(1), 2, location=2),
        weather_fallback=2 * fallback_rows + make_versions(None, 4),
    )
    result_df = all_queries()["store_reconcile"](spark, data_dir)
    repartition_pattern = r"hashpartitioning\(location_id#\d+L, forecast_date#\d+, \d+\), REPARTITION_BY_NUM"
    assert re.search(repartition_pattern, support.executed_plan(result_df))
    support.assert_same_rows(result_df, [(1, 2, 1, 6, 2, 3, 4), (2, 1, 0, 0, 0, 0, 0)])
    support.assert_matches_sql(result_df, data_dir, load_statement("store_reconcile"))


def test_dashboard_series_uses_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(
        checked_plans("dashboard_refresh"), "today_millis"
    )


def test_filtered_chart_series_uses_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(
        checked_plans("published_dashboard_filter"), "today_millis"
    )


@pytest.mark.parametrize("column", ["detail", "trace_name"])
def test_non_skewed_advisory_and_chart_shuffles_all_use_explicit_partition_count(
    spark, checked_plans, column
):
    with support.settings(spark, {groups.MAX_GROUP_ROWS_SETTING: "100000"}):
        plans = checked_plans("published_dashboard_filter")
    (plan,) = [plan for plan in plans if f"{column}#" in plan]
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") > 0


@pytest.mark.parametrize("name", ["traffic_advisories", "agriculture_advisories"])
def test_earliest_advisory_dates_use_explicit_partition_count(checked_plans, name):
    repartition_pattern = (
        r"hashpartitioning\(location_id#\d+L, rule_name#\d+, \d+\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, "".join(checked_plans(name)))


def test_frost_free_season_uses_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(
        checked_plans("frost_free_season"), "last_frost"
    )


def test_weather_spells_use_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(checked_plans("weather_spells"), "spell")


def test_scatter_sample_uses_explicit_partition_count_without_changing_result(
    spark, odd_data
):
    scatter_sample = all_queries()["scatter_sample"]
    expected = support.collect_sorted_rows(scatter_sample(spark, odd_data, 5))
    limits = {groups.ROWS_PER_TASK_SETTING: "20", groups.MAX_GROUP_ROWS_SETTING: "100"}
    with support.settings(spark, limits):
        sample_df = scatter_sample(spark, odd_data, 5)
    assert has_explicit_partition_count([support.executed_plan(sample_df)], "ticket")
    support.assert_same_rows(sample_df, expected)


def test_tourism_advisories_use_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(checked_plans("tourism_advisories"), "run")


def test_position_marks_use_explicit_partition_count(checked_plans):
    assert has_explicit_partition_count(checked_plans("position_marks"), "following")

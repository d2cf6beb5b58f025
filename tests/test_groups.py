"""Tests that skewed groups are actually split and produce the same results as non-skewed groups."""

import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sha1, when

from skyledger.operators import groups, kpis, quality, views
from skyledger.operators.groups import GroupSkew, deduplicate_wide_rows
from skyledger.operators.medians import group_medians
from skyledger.operators.ordering import transform_ordered_groups
from skyledger.schema import REQUEST_SCHEMA
from skyledger.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    day,
    executed_plan,
    make_df,
    utc_timestamp,
    collect_sorted_rows,
    settings,
    make_stored_row,
)


def make_skewed_df(spark, num_rows=3_000):
    """Build a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(num_rows).withColumn("key", when(col("id") >= 0, key))


@pytest.mark.parametrize("limit", [1, 100, 10_000])
def test_window_operations_match_python_reference(spark, limit):
    rng = Random(1)
    rows = [
        (rng.choice((1, 1, 1, 1, 2, 3)), position, rng.randint(0, 9))
        for position in range(400)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        for index, row in enumerate(group_rows):
            preceding_values = [value for _, _, value in group_rows[:index]]
            next_position = (
                group_rows[index + 1][1] if group_rows[index + 1 :] else None
            )
            expected.append(
                (
                    *row,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    next_position,
                )
            )

    def add_window_columns(df, window_ops):
        df = window_ops.sum_before(df, "total", col("value"))
        df = window_ops.max_before(df, "most", col("value"))
        return window_ops.next_value(df, "following", col("at"))

    input_df = make_df(spark, rows, "key INT, at INT, value INT")
    result_df = transform_ordered_groups(
        input_df,
        ["key"],
        ["at"],
        add_window_columns,
        GroupSkew.of(input_df, ["key"], limit),
    )
    assert_same_rows(result_df, expected)


def test_duplicate_rows_are_numbered_across_multiple_slices(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        lit(1).alias("key"), lit(2).alias("at")
    )

    def add_row_number_and_slice(df, window_ops):
        numbered_df = window_ops.sum_before(df, "number", lit(1))
        return numbered_df.withColumn("slice", F.hash(*df.columns))

    skew = GroupSkew.of(duplicates_df, ["key"], 100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = transform_ordered_groups(
            duplicates_df, ["key"], ["at"], add_row_number_and_slice, skew
        )
    assert sorted(row.number for row in result_df.collect()) == list(range(4_000))
    assert result_df.groupBy("slice").count().agg(F.max("count")).first()[0] <= 1_000


@pytest.mark.parametrize("limit", ["1", "50", "10000"])
def test_medians_are_exact_for_any_skew_threshold(spark, limit):
    rng = Random(2)
    samples = {
        1: [rng.random() for _ in range(400)],
        2: [float(rng.randint(0, 3)) for _ in range(301)],
        3: [1.0] * 60 + [2.0] * 60,
        4: [5.0],
        5: [],
    }
    rows = [
        (key, value)
        for key, values in samples.items()
        for value in (*values, None, None)
    ]
    df = make_df(spark, rows, "key INT, reading DOUBLE")
    with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: limit}):
        result_df = group_medians(
            df, ["key"], {"reading": "median"}, {"rows": count("*")}
        )
    assert collect_sorted_rows(result_df) == [
        (key, len(values) + 2, statistics.median(values) if values else None)
        for key, values in samples.items()
    ]


def test_only_groups_above_threshold_are_skewed(spark):
    df = make_skewed_df(spark)
    assert GroupSkew.of(df, ["key"], 1_000).condition is None
    assert df.filter(GroupSkew.of(df, ["key"], 999).condition).count() == 1_000


@pytest.mark.parametrize("crowded_key", [None, 1])
def test_skew_routing_preserves_rows_with_null_keys(spark, crowded_key):
    keys = [(crowded_key,)] * 3 + [(None,), (2,)]
    df = make_df(spark, keys, "key INT")
    routed_df = GroupSkew.of(df, ["key"], 2).route(
        df, lambda subset_df: subset_df, lambda subset_df: subset_df
    )
    assert_same_rows(routed_df, keys)


def test_all_groups_are_treated_as_skewed_when_skewed_keys_exceed_limit(spark):
    pairs_df = spark.range(2 * groups.MAX_LISTED_GROUPS + 3).select(
        expr("id div 2").alias("key")
    )
    assert (
        pairs_df.filter(GroupSkew.of(pairs_df, ["key"], 1).condition).count()
        == pairs_df.count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_aggregate_supports_aqe_skew_join(spark, how):
    df = make_skewed_df(spark, 60_000).withColumn(
        "ballast", sha1(col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = groups.join_aggregate(df, df.groupBy("key").count(), ["key"], how)
        joined_df.toArrow()
    assert "skew=true" in executed_plan(joined_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = executed_plan(
        groups.top_n_per_group(make_skewed_df(spark), ["key"], ["id"], 200, "rank")
    )
    assert "200, Partial" in plan.partition("Exchange")[2]


def test_kpis_use_partial_hash_aggregation_and_single_shuffle(spark, sample_data):
    plan = executed_plan(kpis.history_kpis(Dataset(spark, sample_data).weather()))
    assert (
        plan.count("Exchange"),
        plan.count("HashAggregate"),
        plan.count("Sort"),
    ) == (1, 2, 0)


def test_small_request_set_pushes_down_location_filter(spark, sample_data):
    requests_df = make_df(
        spark, [(1, 3, utc_timestamp(1), "All", None, None)], REQUEST_SCHEMA
    )
    plan = executed_plan(
        views.filtered_views(requests_df, Dataset(spark, sample_data).weather())
    )
    assert plan.count("EqualTo(location_id,3)") == plan.count("FileScan")


def test_key_prefilter_keeps_all_rows_when_keys_exceed_limit(spark):
    keys_df = spark.range(groups.MAX_LISTED_GROUPS + 5)
    assert (
        keys_df.filter(groups.build_key_prefilter(keys_df, "id")).count()
        == keys_df.count()
    )


def test_range_checks_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = executed_plan(
        quality.find_invalid_temperatures(Dataset(spark, sample_data).weather())
    )
    assert "GreaterThan(temperature_max,120.0)" in plan
    assert "precipitation" not in plan.partition("ReadSchema")[2]


@pytest.mark.parametrize("limit", ["1", "100000"])
def test_median_of_extreme_values_does_not_overflow_for_any_skew_threshold(
    spark, limit
):
    df = make_df(spark, [(1, 1e308), (1, 1.5e308)], "key INT, reading DOUBLE")
    with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: limit}):
        result_df = group_medians(
            df, ["key"], {"reading": "median"}, {"rows": count("*")}
        )
    assert collect_sorted_rows(result_df) == [(1, 2, 1.25e308)]


@pytest.mark.parametrize("most_keys", [1, 1_000])
def test_removes_only_exact_duplicates_with_or_without_broadcast(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", most_keys)
    distinct_rows = [(None, "a"), (1, "a"), (1, "b"), (2, None), (3, "c")]
    df = make_df(
        spark,
        distinct_rows + distinct_rows[:2] * 50 + [(2, None)],
        "id BIGINT, body STRING",
    )
    deduplicated_df = deduplicate_wide_rows(df, ["id"])
    assert ("BroadcastHashJoin" in executed_plan(deduplicated_df)) == (most_keys > 1)
    assert collect_sorted_rows(deduplicated_df) == distinct_rows

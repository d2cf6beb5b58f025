"""Each defect injected into a valid series must fail only the corresponding data quality check."""

import math

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions.rules import Limits
from skyledger.jobs.validate import validate
from skyledger.operators.quality import quality_report, schema_report
from skyledger.schema import (
    DATE,
    TEMP_MAX,
    TEMP_MIN,
    PRECIP_TOTAL,
    STORED_SCHEMA,
    TEMP_RANGE,
)
from tests.support import (
    day,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    make_stored_row,
)

VALID_ROWS = [make_stored_row(day(day_number)) for day_number in range(1, 29)]


def failures(report_df):
    return dict(
        collect_sorted_rows(
            report_df.filter("NOT passed").select("check_name", "observed")
        )
    )


@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ([], {}),
        (
            [make_stored_row(day(0), high=120.0, low=-30.0, chance=100.0, category="")],
            {},
        ),
        ([make_stored_row(day(0), high=None, low=math.nan)], {"nulls": 2}),
        ([make_stored_row(day(1), high=71.0)], {"duplicates": 2}),
        ([make_stored_row(None)] * 2, {"nulls": 2, "duplicates": 2}),
        ([make_stored_row(day(0), high=120.01, low=-30.01)], {"temperature": 1}),
        (
            [
                make_stored_row(day(0), chance=101.0),
                make_stored_row(day(-1), rain=-0.01),
            ],
            {"precipitation": 2},
        ),
    ],
)
def test_invalid_rows_fail_corresponding_check(spark, extra, expected):
    assert (
        failures(quality_report(make_df(spark, VALID_ROWS + extra, STORED_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "exact", "passes"),
    [
        (27, False, False),
        (29, False, True),
        (27, True, False),
        (28, True, True),
        (29, True, False),
    ],
)
def test_minimum_and_exact_row_count_checks(spark, rows, exact, passes):
    weather_df = make_df(
        spark,
        [make_stored_row(day(day_number)) for day_number in range(rows)],
        STORED_SCHEMA,
    )
    failed_checks = failures(quality_report(weather_df, Limits(exact_rows=exact)))
    assert failed_checks == ({} if passes else {"row_count": rows})


@pytest.mark.parametrize(
    ("dropped", "blocked"),
    [
        (TEMP_RANGE, []),
        (DATE, ["duplicates"]),
        (TEMP_MIN, ["temperature"]),
        (PRECIP_TOTAL, ["precipitation"]),
    ],
)
def test_missing_column_is_reported_and_other_checks_still_run(spark, dropped, blocked):
    report_df = schema_report(make_df(spark, VALID_ROWS, STORED_SCHEMA).drop(dropped))
    expected = [(1, check, False, None, dropped) for check in blocked]
    expected.append((1, "schema", False, 1, dropped))
    assert collect_sorted_rows(report_df.filter("NOT passed")) == sorted(expected)


def test_schema_report_ignores_types_column_order_and_extra_columns(spark):
    weather_df = make_df(spark, VALID_ROWS, STORED_SCHEMA)
    drifted_df = weather_df.withColumns(
        {name: col(name).cast("string") for name in (DATE, TEMP_MAX)}
    )
    assert (
        failures(
            schema_report(drifted_df.select(lit(0), *reversed(drifted_df.columns)))
        )
        == {}
    )


def test_validation_counts_check_results_without_modifying_table(spark, table):
    table.append(
        make_df(spark, [*VALID_ROWS, make_stored_row(None, location=2)], STORED_SCHEMA)
    )
    mtimes_before = get_file_mtimes(table)
    result = validate(table)
    assert (result.passed, result.failed) == (10, 2)
    assert {check for check, count in result.failures.items() if count} == {
        "row_count",
        "nulls",
    }
    assert get_file_mtimes(table) == mtimes_before

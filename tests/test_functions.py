"""Tests comparing column expressions with plain Python reference results."""

import math
import statistics
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import dates, numbers
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type):
    """Apply a column function to the values and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), f"id INT, value {data_type}")
    return (
        df.orderBy("id").select(column_fn(col("value"))).toArrow().column(0).to_pylist()
    )


def test_parse_number_accepts_only_ascii_numbers_and_infinity(spark):
    # Synthetic malformed readings.
    invalid_inputs = [
        "",
        " ",
        "n/a",
        "NaN",
        "72F",
        "1d",
        "1_0",
        "12,5",
        "７２",
        "0x1p3",
        "9%",
        "1 2",
        None,
    ]
    valid_cases = {
        " 5\n": 5,
        "+.5": 0.5,
        "-1E2": -100,
        "Inf": math.inf,
        " -infinity ": -math.inf,
    }
    actual = evaluate(
        spark, numbers.parse_number, [*invalid_inputs, *valid_cases], "STRING"
    )
    assert actual == [None] * len(invalid_inputs) + list(valid_cases.values())


def test_parse_number_matches_python_float_grammar(spark):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    inputs = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("1.e+- ", repeat=length)
    ]
    assert evaluate(spark, numbers.parse_number, inputs, "STRING") == list(
        map(try_parse_float, inputs)
    )


@pytest.mark.parametrize("places", [0, 1, 2])
def test_round_half_even_matches_numpy(spark, places):
    rounded_col = numbers.round_half_even(col("id") / 1000, places)
    result_df = spark.range(-30_000, 120_001).select(rounded_col)
    expected = np.round(np.arange(-30_000, 120_001) / 1000, places)
    assert np.array_equal(result_df.toArrow().column(0).to_numpy(), expected)


def test_mean_from_hundredths_rounds_ties_to_even(spark):
    cases = list(product(range(-60, 61), (1, 2, 3, 4, 6)))
    result_df = make_df(spark, cases, "total INT, n INT").select(
        "total", "n", numbers.from_hundredths(col("total"), 1, col("n"))
    )
    for total, count, mean in result_df.collect():
        exact_mean = Decimal(total) / (100 * count)
        assert mean == float(exact_mean.quantize(Decimal("0.1"), ROUND_HALF_EVEN))


def test_amounts_are_formatted_without_padding_or_exponent(spark):
    actual = evaluate(
        spark, numbers.amount_text, [0.0, 1.5, 12.25, -0.01, 2e7], "DOUBLE"
    )
    assert actual == ["0.0", "1.5", "12.25", "-0.01", "20000000.0"]


def test_median_of_sorted_values(spark):
    samples = [[1.5], [1.0, 2.5], [1.0, 2.0, 9.0], [0.1, 0.2, 0.7, 5.0]]
    arrays = [lit(sample).cast("array<double>") for sample in ([], *samples)]
    actual = spark.range(1).select(*map(numbers.sorted_median, arrays)).first()
    assert list(actual) == [None, *map(statistics.median, samples)]


def test_parse_date_requires_valid_iso_date_prefix(spark):
    valid_inputs = [
        "2024-02-29",
        "2024-02-29T00:00",
        "2024-02-29 00:00:00",
        "2024-02-291",
    ]
    invalid_inputs = [
        "2025-02-29",
        "2024-2-29 ",
        " 2024-02-29",
        "0000-01-01",
        "20240229",
        "2024-02",
        "",
        None,
    ]
    actual = evaluate(spark, dates.parse_date, valid_inputs + invalid_inputs, "STRING")
    assert actual == [date(2024, 2, 29)] * len(valid_inputs) + [None] * len(
        invalid_inputs
    )


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 4, 1, tzinfo=UTC),
        datetime(2025, 4, 1, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate(spark, dates.utc_hour, timestamps, "TIMESTAMP") == expected_hours
    assert evaluate(spark, dates.utc_date, timestamps, "TIMESTAMP") == [
        ts.date() for ts in timestamps
    ]

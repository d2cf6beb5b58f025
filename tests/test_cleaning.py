"""Tests for payload validation and raw row cleaning, using synthetic malformed response bodies."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from skyledger.operators import payloads
from skyledger.operators.cleaning import clean_batches
from skyledger.schema import (
    CATEGORY,
    TEMP_MAX,
    PAYLOAD_ID,
    PAYLOAD_SCHEMA,
    RAW_SCHEMA,
    TEMP_RANGE,
    MissingColumnsError,
)
from tests.support import (
    assert_same_rows,
    body,
    make_df,
    utc_timestamp,
    make_raw_batch,
    collect_sorted_rows,
)

VALID_BODY = body([1, 2])

RESPONSE_CASES = [
    (200, VALID_BODY, None),
    (399, f"\n {VALID_BODY}\t\n", None),
    (200, body([]), None),
    (200, body([None, "", "2025-04-01T00:00", 1]), None),
    (200, body([1], high={"value": 70}, wind="calm"), None),
    (200, '{"note": 1, "note": 2, ' + VALID_BODY[1:], None),
    (None, VALID_BODY, "no_response"),
    (400, VALID_BODY, "http_error"),
    (503, "<html>", "http_error"),
    *(
        (200, text, "bad_json")
        for text in (None, "", " ", "null", "7", '"text"', '""', "[]")
    ),
    *(
        (200, VALID_BODY + suffix, "bad_json")
        for suffix in ("x", "}", "]", ",", VALID_BODY, "," + VALID_BODY, ',"a":1')
    ),
    *(
        (200, VALID_BODY + suffix, "bad_json")
        for suffix in ('],"x":[1', '],"complete":true} junk', ",{}]}")
    ),
    (200, VALID_BODY + '],"answers":[{"seal":"1"},' + VALID_BODY, "bad_json"),
    (200, '{"seal": [1], ' + VALID_BODY[1:], None),
    (200, f"[{VALID_BODY}]", "bad_json"),
    (200, VALID_BODY.replace('"', "'"), "bad_json"),
    (200, VALID_BODY.replace("70,", "NaN,"), "bad_json"),
    (200, VALID_BODY.replace("70]", "70,]"), "bad_json"),
    (200, '{"daily": 5, "other": tru}', "bad_json"),
    (200, "{}", "no_daily"),
    (200, VALID_BODY.replace("daily", "Daily"), "no_daily"),
    (200, f'{{"nested": {VALID_BODY}}}', "no_daily"),
    *(
        (200, f'{{"daily": {value}}}', "no_daily")
        for value in ("null", "[{}]", '""', '"x"', "1")
    ),
    (200, '{"daily": {}}', "missing_array"),
    (200, VALID_BODY.replace("time", "Time"), "missing_array"),
    *(
        (200, body([1], precipitation_sum=v), "missing_array")
        for v in (None, 0, "", "[0]", {})
    ),
    (200, body(["soon"], precipitation_sum=[]), "unequal_lengths"),
    *(
        (200, body([1], time=[time]), "bad_date")
        for time in ("2025-02-30", " ", 20250401)
    ),
    (200, body([["2025-04-01"]]), "bad_date"),
]


def screen_responses(spark, responses):
    rows = [
        (payload_id, 1, utc_timestamp(1), status, text)
        for payload_id, (status, text) in enumerate(responses)
    ]
    return payloads.validate_payloads(make_df(spark, rows, PAYLOAD_SCHEMA))


def test_validation_reports_first_matching_rejection_reason(spark):
    validated_df = screen_responses(spark, [case[:2] for case in RESPONSE_CASES])
    actual = collect_sorted_rows(
        validated_df.select(PAYLOAD_ID, "http_status", "body", "reason")
    )
    assert [row[1:] for row in actual] == RESPONSE_CASES


def test_truncated_body_is_rejected_as_bad_json(spark):
    validated_df = screen_responses(
        spark, [(200, VALID_BODY[:length]) for length in range(len(VALID_BODY))]
    )
    assert collect_sorted_rows(validated_df.select("reason").distinct()) == [
        ("bad_json",)
    ]


def test_unparseable_array_element_does_not_affect_other_elements(spark):
    elements = [61.5, " 62 ", "n/a", None, True, [63], "72F", "-inf", "HUGE"]
    text = body(range(len(elements)), temperature_2m_max=elements).replace(
        '"HUGE"', "1e999"
    )
    exploded_df = payloads.explode_payloads(
        payloads.accepted_payloads(screen_responses(spark, [(200, text)]))
    )
    highs = [
        high
        for _, high in collect_sorted_rows(
            exploded_df.select("day_index", "temperature_2m_max")
        )
    ]
    assert highs == [61.5, 62, None, None, None, None, None, -math.inf, math.inf]


def test_strict_mode_raises_on_invalid_payload(spark):
    def count_exploded_rows(*responses):
        accepted_df = payloads.accepted_payloads(
            screen_responses(spark, responses), strict=True
        )
        return payloads.explode_payloads(accepted_df).count()

    assert count_exploded_rows((200, VALID_BODY)) == 2
    with pytest.raises(SparkRuntimeException, match="payload 1 is unusable: no_daily"):
        count_exploded_rows((200, VALID_BODY), (200, "{}"))


def test_imputes_batch_median_before_rounding(spark):
    highs = [(1, "79.992"), (1, "80"), (1, None), (2, "n/a"), (2, "10"), (3, None)]
    rows = [
        row for fetch_day, high in highs for row in make_raw_batch(fetch_day, [1], high)
    ]
    cleaned_df = clean_batches(make_df(spark, rows, RAW_SCHEMA)).select(
        TEMP_MAX, TEMP_RANGE, CATEGORY
    )
    expected = [(79.99, 29.99, "Mild"), (None, None, "Mild")]
    assert_same_rows(
        cleaned_df, expected + [(80.0, 30.0, "Hot"), (10.0, -40.0, "Freezing")] * 2
    )


def test_missing_column_raises_and_extra_column_is_dropped(spark):
    raw_df = make_df(spark, make_raw_batch(1, [1]), RAW_SCHEMA)
    assert "wind" not in clean_batches(raw_df.withColumn("wind", lit(3))).columns
    with pytest.raises(MissingColumnsError, match="precipitation_sum"):
        clean_batches(raw_df.drop("precipitation_sum"))

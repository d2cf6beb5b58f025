"""Tests for fetching forecasts. The endpoint and responses are stubbed, so no network calls are made."""

import io
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

from skyledger.jobs.extract import fetch_forecasts, build_fetch_report
from skyledger.schema import FETCHED_AT, LOCATION_ID, LOCATION_SCHEMA, PAYLOAD_ID
from skyledger.sources import service
from skyledger.sources.landing import read_payloads
from tests.support import make_df, utc_timestamp, collect_sorted_rows

ENDPOINT = "https://forecast.invalid/v1/forecast"


def test_url_requests_four_measures_over_four_weeks():
    url = service.HttpService(f"{ENDPOINT}?plan=basic").url(-33.5, 151.25)
    assert {key: value for key, [value] in parse_qs(urlsplit(url).query).items()} == {
        "plan": "basic",
        "latitude": "-33.5",
        "longitude": "151.25",
        "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum,"
        "precipitation_probability_max",
        "timezone": "auto",
        "past_days": "14",
        "forecast_days": "14",
        "temperature_unit": "fahrenheit",
        "precipitation_unit": "inch",
    }


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get(ENDPOINT, 30) == (429, "slow down")


def test_fetches_each_location_once_and_isolates_failures(spark, tmp_path, table):
    call_log_path = tmp_path / "calls"

    def fake_get(url, timeout):
        latitude = float(parse_qs(urlsplit(url).query)["latitude"][0])
        with call_log_path.open("a") as call_log:
            call_log.write(f"{latitude} {timeout}\n")
        if latitude == 2:
            raise TimeoutError
        return (503, "busy") if latitude == 3 else (200, "sunny")

    latitudes = {1: 90.0, 2: 2.0, 3: 3.0, 4: 90.0, 5: 90.5, 6: None}
    rows = [
        (location_id, latitude, 180.0, None, None)
        for location_id, latitude in latitudes.items()
    ]
    locations_df = make_df(spark, rows, LOCATION_SCHEMA)
    stub_service = service.HttpService(ENDPOINT, get=fake_get)
    for _ in range(2):
        fetched_df = fetch_forecasts(
            locations_df, stub_service, table, utc_timestamp(1), label="april-1"
        )
        assert collect_sorted_rows(build_fetch_report(locations_df, fetched_df)) == [
            (1, "ok", 200, "sunny"),
            (2, "no_response", None, None),
            (3, "http_error", 503, "busy"),
            (4, "ok", 200, "sunny"),
            (5, "bad_location", None, None),
            (6, "bad_location", None, None),
        ]
    assert sorted(call_log_path.read_text().splitlines()) == [
        "2.0 30",
        "3.0 30",
        "90.0 30",
        "90.0 30",
    ]
    payloads_df = read_payloads(spark, str(table))
    assert collect_sorted_rows(payloads_df.select(LOCATION_ID, FETCHED_AT)) == [
        (n, utc_timestamp(1)) for n in (1, 2, 3, 4)
    ]
    assert payloads_df.select(PAYLOAD_ID).distinct().count() == 4


def test_reused_label_fetches_only_missing_locations(spark, table):
    def fetch(location_ids, response_body):
        locations_df = make_df(
            spark, [(n, 0.0, 0.0, None, None) for n in location_ids], LOCATION_SCHEMA
        )
        stub_service = service.HttpService(
            ENDPOINT, get=lambda url, timeout: (200, response_body)
        )
        fetched_df = fetch_forecasts(locations_df, stub_service, table, label="day")
        return collect_sorted_rows(fetched_df.select(LOCATION_ID, "body"))

    assert fetch([1], "first") == [(1, "first")]
    assert (
        fetch([1, 2], "second")
        == fetch([1, 2], "third")
        == [(1, "first"), (2, "second")]
    )

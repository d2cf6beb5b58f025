"""Forecast service clients that call a live HTTP endpoint or replay recorded responses.

A service is any callable that maps requests (location_id, latitude, longitude) to responses
(location_id, http_status, body), one row per request. The status is null if no response arrived.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from skyledger.operators.payloads import get_latest_payloads
from skyledger.schema import FEED_COLUMN_MAP, LOCATION_ID
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

Service = Callable[[DataFrame], DataFrame]

# Query parameters sent with every request, in addition to the coordinates.
FORECAST_PARAMETERS = {
    "daily": ",".join(FEED_COLUMN_MAP.values()),
    "timezone": "auto",
    "past_days": 14,
    "forecast_days": 14,
    "temperature_unit": "fahrenheit",
    "precipitation_unit": "inch",
}


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. HTTP error statuses do not raise."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Calls a live endpoint from the executors, once per location and without retries.

    At most `tasks * threads` requests run concurrently; size that to the service's rate limit.
    `tasks` defaults to the cluster's core count. Override `get` to add authentication or a proxy.
    """

    endpoint: str
    timeout_seconds: float = 30
    tasks: int | None = None
    threads: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        return (
            requests.select(LOCATION_ID, "latitude", "longitude")
            .repartition(num_partitions, LOCATION_ID)
            .mapInArrow(
                self._answer_all, "location_id BIGINT, http_status INT, body STRING"
            )
        )

    def url(self, latitude: float, longitude: float) -> str:
        """Build the request URL for the given coordinates."""
        query = urlencode(
            {"latitude": latitude, "longitude": longitude, **FORECAST_PARAMETERS}
        )
        return f"{self.endpoint}{'&' if '?' in self.endpoint else '?'}{query}"

    def _answer(self, request: dict) -> tuple[int | None, str | None]:
        url = self.url(request["latitude"], request["longitude"])
        try:
            return self.get(url, self.timeout_seconds)
        except (OSError, HTTPException):
            return None, None

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for requests in batches:
                responses = list(pool.map(self._answer, requests.to_pylist()))
                yield pa.record_batch(
                    {
                        LOCATION_ID: requests[LOCATION_ID],
                        "http_status": pa.array(
                            [status for status, _ in responses], pa.int32()
                        ),
                        "body": pa.array([body for _, body in responses], pa.string()),
                    }
                )


@dataclass(frozen=True)
class RecordedService:
    """Replays each location's latest recorded payload for offline runs.

    A location without a recorded payload is treated as a timeout.
    """

    payloads: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        latest = get_latest_payloads(self.payloads)
        responses = latest.filter(isnotnull("http_status")).select(
            LOCATION_ID, "http_status", "body"
        )
        # Force a sort-merge join: compressed bodies look small enough to broadcast, which would
        # collect them all on the driver.
        return requests.select(LOCATION_ID).join(
            responses.hint("merge"), LOCATION_ID, "left"
        )

"""Column names and table schemas shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LOCATION_ID = "location_id"
FETCHED_AT = "fetched_at"
PAYLOAD_ID = "payload_id"

DATE = "forecast_date"
TEMP_MAX = "temperature_max"
TEMP_MIN = "temperature_min"
PRECIP_PROBABILITY = "precipitation_probability"
PRECIP_TOTAL = "precipitation_total"
TEMP_RANGE = "temp_range"
CATEGORY = "weather_category"

# Partition column for tables partitioned by month.
MONTH = "month_start"

MEASURES = (TEMP_MAX, TEMP_MIN, PRECIP_PROBABILITY, PRECIP_TOTAL)
NUMERIC_COLUMNS = (*MEASURES, TEMP_RANGE)
VALUE_COLUMNS = (*NUMERIC_COLUMNS, CATEGORY)
DAY_COLUMNS = (DATE, *VALUE_COLUMNS)
STORED_COLUMNS = (LOCATION_ID, *DAY_COLUMNS)

# Rows with the same location and fetch time form a batch.
BATCH_KEYS = (LOCATION_ID, FETCHED_AT)

CATEGORIES = ("Hot", "Mild", "Rainy", "Freezing")

# The forecast service's field names for the date and each measure.
FEED_TIME = "time"
FEED_COLUMN_MAP = {
    TEMP_MAX: "temperature_2m_max",
    TEMP_MIN: "temperature_2m_min",
    PRECIP_TOTAL: "precipitation_sum",
    PRECIP_PROBABILITY: "precipitation_probability_max",
}
FEED_COLUMNS = (FEED_TIME, *FEED_COLUMN_MAP.values())
RAW_COLUMNS = (*BATCH_KEYS, *FEED_COLUMNS)
PAYLOAD_COLUMNS = (PAYLOAD_ID, LOCATION_ID, FETCHED_AT, "http_status", "body")

LOCATION_SCHEMA = "location_id BIGINT, latitude DOUBLE, longitude DOUBLE, location_name STRING, area STRING"
PAYLOAD_SCHEMA = "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING"
RAW_SCHEMA = "location_id BIGINT, fetched_at TIMESTAMP, " + ", ".join(
    f"`{name}` STRING" for name in FEED_COLUMNS
)
STORED_SCHEMA = (
    "location_id BIGINT, forecast_date DATE, temperature_max DOUBLE, temperature_min DOUBLE, "
    "precipitation_probability DOUBLE, precipitation_total DOUBLE, temp_range DOUBLE, "
    "weather_category STRING"
)
REQUEST_SCHEMA = (
    "request_id BIGINT, location_id BIGINT, requested_at TIMESTAMP, category STRING, "
    "start_pos INT, end_pos INT"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the columns missing from `df`, in the order given."""
    present = set(df.columns)
    return [name for name in columns if name not in present]


def select_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select only the given columns, in order. Raise `MissingColumnsError` if any are missing."""
    columns = list(columns)
    if missing := missing_columns(df, columns):
        raise MissingColumnsError(f"input lacks the columns: {', '.join(missing)}")
    return df.select(*columns)

"""Helpers for building small synthetic inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from skyledger.plans.sql import load_statement
from skyledger.schema import (
    FEED_COLUMNS,
    LOCATION_SCHEMA,
    PAYLOAD_SCHEMA,
    RAW_SCHEMA,
    REQUEST_SCHEMA,
    STORED_SCHEMA,
)

SCHEMAS = {
    "locations": LOCATION_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "raw_weather": RAW_SCHEMA,
    "weather_data": STORED_SCHEMA,
    "weather_fallback": STORED_SCHEMA.replace("DATE", "STRING"),
    "view_requests": REQUEST_SCHEMA,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(day_offset: int) -> date:
    """Return the given day of April 2025. Out-of-range offsets roll over into other months."""
    return date(2025, 3, 31) + timedelta(days=day_offset)


def utc_timestamp(day_offset: int, hour: float = 6) -> datetime:
    """Return a UTC timestamp on `day(day_offset)`."""
    return datetime(2025, 3, 31, tzinfo=UTC) + timedelta(days=day_offset, hours=hour)


def make_stored_row(
    forecast_date,
    high=70.0,
    low=50.0,
    chance=10.0,
    rain=0.0,
    category="Mild",
    location=1,
):
    """Build a row matching `STORED_SCHEMA`."""
    return (location, forecast_date, high, low, chance, rain, 20.0, category)


def make_raw_batch(
    fetch_day: int, days: Iterable, high: str = "70", location: int = 1
) -> list[tuple]:
    """Build the raw rows of one fetch. Each day is an offset for `day` or a string used as is."""
    return [
        (
            location,
            utc_timestamp(fetch_day),
            _normalize_time(forecast_day),
            high,
            "50",
            "0",
            "10",
        )
        for forecast_day in days
    ]


def body(days: Sequence, high: object = 70, **overrides: object) -> str:
    """Build a JSON API response body for the given days, with optional array overrides."""
    arrays = [
        [_normalize_time(forecast_day) for forecast_day in days],
        *([value] * len(days) for value in (high, 50, 0, 10)),
    ]
    return json.dumps({"daily": {**dict(zip(FEED_COLUMNS, arrays)), **overrides}})


def payload(
    payload_id: int, days: Sequence, high: object = 70, location: int = 1
) -> tuple:
    """Build a valid payload row fetched on `day(payload_id)`."""
    return (payload_id, location, utc_timestamp(payload_id), 200, body(days, high))


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string of primitive types."""
    fields = [field.replace("`", "").split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, without: str = "", **tables: Sequence[tuple]) -> str:
    """Write every table except `without` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS.keys() - {without}:
        pq.write_table(
            make_arrow_table(tables.get(name, []), SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run a SQL query against a dataset in DuckDB and return the result."""
    return pa.table(_connect_duckdb(folder).sql(query))


def collect_sql_rows(folder: str, name: str) -> list[tuple]:
    """Run the library's named SQL statement in DuckDB and return its sorted rows."""
    return collect_sorted_rows(run_duckdb_query(folder, load_statement(name)))


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(folder, query)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_file_mtimes(folder: object) -> dict[str, int]:
    """Return the modification time of every path under a local directory."""
    return {str(path): path.stat().st_mtime_ns for path in Path(str(folder)).rglob("*")}


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans, original_write = [], ClassicDataFrame.write

    def capture_write_plan(df: DataFrame) -> object:
        plans.append(executed_plan(df))
        return original_write.fget(df)

    with patch.object(ClassicDataFrame, "write", property(capture_write_plan)):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create(name)
    return connection


def _normalize_time(value: object) -> object:
    return day(value).isoformat() if isinstance(value, int) else value


def _sort_key(row: tuple) -> list:
    def key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right

"""In-process tests of every CLI command against the edge-case dataset."""

import json
import shlex

import pytest

from skyledger.cli.commands import COMMANDS
from skyledger.cli.main import main
from skyledger.cli.options import Invocation
from skyledger.sources.service import HttpService
from tests.support import body, collect_sorted_rows

RAW_ARGS = "--raw {data}/raw_weather.parquet"
PAYLOAD_ARGS = "--payloads {data}/payloads.parquet"
SOURCE_TABLE_ARGS = "--table {data}/weather_data.parquet"
FALLBACK_ARGS = "--fallback {data}/weather_fallback.parquet"
TARGET_ARGS = "--table {work}/result --quarantine {work}/quarantine"
OUTPUT_ARGS = "--output {work}/result"
CHECKPOINT_ARGS = "--checkpoint {work}/progress"
API_ARGS = "--endpoint https://forecast.invalid --locations {data}/locations.parquet"

EXAMPLE_ARGS_BY_COMMAND = {
    "extract": f"{API_ARGS} --payloads {{work}}/result",
    "etl": f"{PAYLOAD_ARGS} {TARGET_ARGS} --run-log {{work}}/runs",
    "daily": f"{PAYLOAD_ARGS} {TARGET_ARGS} --run-log {{work}}/runs --dashboard {{work}}/dashboard",
    "filter": f"--dashboard {{work}}/published --category Hot --end-pos 20 {OUTPUT_ARGS}",
    "load": f"{RAW_ARGS} {TARGET_ARGS}",
    "gated-load": f"{RAW_ARGS} {TARGET_ARGS}",
    "upsert": f"{RAW_ARGS} {TARGET_ARGS}",
    "validate": f"{SOURCE_TABLE_ARGS} {OUTPUT_ARGS}",
    "dashboard": f"--table {{work}}/absent {FALLBACK_ARGS} {OUTPUT_ARGS} --today 2025-04-01",
    "merge": f"{FALLBACK_ARGS} {TARGET_ARGS}",
    "repair": "--table {work}/copy --quarantine {work}/result",
    "compact": f"{SOURCE_TABLE_ARGS} {OUTPUT_ARGS} --rows-per-file 500",
    "export": f"{SOURCE_TABLE_ARGS} {OUTPUT_ARGS}",
    "train-bias": f"{RAW_ARGS} {OUTPUT_ARGS} --held-out-from 2025-04-14",
    "train-wet-roads": f"{RAW_ARGS} {OUTPUT_ARGS} --held-out-from 2025-04-14",
    "train-high-fill": f"{RAW_ARGS} {OUTPUT_ARGS}",
    "stream-poll": f"{API_ARGS} --payloads {{work}}/landing {TARGET_ARGS} {CHECKPOINT_ARGS}",
    "stream-ingest": f"{PAYLOAD_ARGS} {TARGET_ARGS} {CHECKPOINT_ARGS}",
    "stream-latest": f"{PAYLOAD_ARGS} {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "stream-alerts": f"{PAYLOAD_ARGS} {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "stream-health": f"{PAYLOAD_ARGS} {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "stream-quality": f"--table {{work}}/copy {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "stream-kpis": f"--table {{work}}/copy {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "stream-views": f"--requests {{data}}/view_requests.parquet {SOURCE_TABLE_ARGS} {OUTPUT_ARGS} {CHECKPOINT_ARGS}",
    "query": f"--data {{data}} --name check_nulls {OUTPUT_ARGS}",
}


@pytest.fixture
def run(spark, odd_data, tmp_path, monkeypatch):
    # Stub the service to return the same response for every location.
    response = (200, body(range(28)))
    stub_service = HttpService(
        "https://forecast.invalid", get=lambda url, timeout: response
    )
    monkeypatch.setattr(Invocation, "service", lambda self: stub_service)
    return lambda command_line: main(
        shlex.split(command_line.format(data=odd_data, work=tmp_path))
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_succeeds_and_writes_output(run, tmp_path, command):
    if "/copy" in EXAMPLE_ARGS_BY_COMMAND[command]:
        assert run(f"compact {SOURCE_TABLE_ARGS} --output {{work}}/copy") == 0
    if "/published" in EXAMPLE_ARGS_BY_COMMAND[command]:
        assert run(f"dashboard {SOURCE_TABLE_ARGS} --output {{work}}/published") == 0
    assert run(f"{command} {EXAMPLE_ARGS_BY_COMMAND[command]}") == 0
    assert {path.suffix for path in (tmp_path / "result").rglob("*")} & {
        ".parquet",
        ".json",
    }


def test_failures_return_nonzero_exit_code(run):
    assert (
        run(f"etl --payloads {{work}}/absent {TARGET_ARGS} --run-log {{work}}/runs")
        == 1
    )
    assert run(f"validate {SOURCE_TABLE_ARGS} --strict") == 1


def test_query_accepts_typed_parameters(spark, run, tmp_path):
    query = "query --data {data} --name dashboard_header"
    assert run(f"{query} --set today=2024-12-31 {OUTPUT_ARGS}") == 0
    labels_df = (
        spark.read.parquet(str(tmp_path / "result")).select("updated_label").distinct()
    )
    assert collect_sorted_rows(labels_df) == [("Updated: December 31, 2024",)]
    assert run(f"{query} --set tomorrow=2025-01-01") == 1

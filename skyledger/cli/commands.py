"""CLI commands. Each command declares its options and passes them to a job."""

import inspect
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.cli.options import Invocation
from skyledger.files import SharedPath
from skyledger.jobs import load, maintenance, training
from skyledger.jobs.daily import publish_run
from skyledger.jobs.dashboard import Dashboard
from skyledger.jobs.etl import EtlRun, run_etl
from skyledger.jobs.extract import fetch_forecasts, build_fetch_report
from skyledger.jobs.validate import validate
from skyledger.operators.days import cast_to_stored_types
from skyledger.plans.catalog import all_queries
from skyledger.schema import REQUEST_SCHEMA
from skyledger.sources.landing import read_payloads
from skyledger.sources.versions import VersionedFolder
from skyledger.streaming import forecasts, monitors
from skyledger.streaming.ingest import ingest_payloads
from skyledger.streaming.polling import poll_forecasts
from skyledger.streaming.serving import serve_views

_STORE_OPTIONS = "jdbc-table jdbc-properties single-site"
_LOCATION_OPTIONS = "locations at tasks"
_LIMIT_OPTIONS = "expected-rows exact-rows"
_STREAM_OPTIONS = "every files-per-batch"
_ETL_OPTIONS = f"format endpoint {_LOCATION_OPTIONS} label output strict rules {_LIMIT_OPTIONS} {_STORE_OPTIONS}"

# Parsers for --set values, keyed by query parameter type.
_OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: lambda text: text.lower() == "true",
}


class Command(NamedTuple):
    """A handler that takes an `Invocation`, with its required and optional option names."""

    run: Callable[[Invocation], None]
    required: list[str]
    optional: list[str]


class ChecksFailedError(RuntimeError):
    """Raised when quality checks fail in strict mode."""


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, required: str, optional: str = ""):
    def register(run: Callable[[Invocation], None]):
        COMMANDS[name] = Command(run, required.split(), optional.split())
        return run

    return register


@_register_command("extract", "endpoint payloads", f"{_LOCATION_OPTIONS} label")
def _extract(run: Invocation) -> None:
    """Fetch each location's forecast and write the responses to the landing directory."""
    build_fetch_report(run.locations(), _fetch_payloads(run)).groupBy(
        "outcome"
    ).count().show()


@_register_command("etl", "payloads table quarantine run-log", _ETL_OPTIONS)
def _etl(run: Invocation) -> None:
    """Clean and load newly landed payloads, or a fresh fetch from --endpoint, then validate."""
    _write_or_show(run, _run_etl(run).summary)


@_register_command(
    "daily", "payloads table quarantine run-log dashboard", f"today {_ETL_OPTIONS}"
)
def _daily(run: Invocation) -> None:
    """Run etl, refresh the dashboard and report which audiences' advisories changed."""
    options = run.options
    table = run.store(options.table)
    dashboard = Dashboard(run.spark, options.dashboard)
    today = options.today or date.today()
    _write_or_show(
        run, publish_run(_run_etl(run), table, dashboard, today, run.rules())
    )


@_register_command("load", "raw table quarantine", f"rules {_STORE_OPTIONS}")
def _load(run: Invocation) -> None:
    """Clean raw batches and append the dates missing from the table."""
    load.load_batches(
        _read_raw(run), run.store(run.options.table), run.quarantine(), run.rules()
    )


@_register_command(
    "gated-load",
    "raw table quarantine",
    f"output rules {_LIMIT_OPTIONS} {_STORE_OPTIONS}",
)
def _gated_load(run: Invocation) -> None:
    """Like load, but only for the batches that pass the quality checks."""
    table = run.store(run.options.table)
    quarantine = run.quarantine()
    outcomes_df = load.load_passing_batches(
        _read_raw(run), table, quarantine, run.rules(), run.limits()
    )
    _write_or_show(run, outcomes_df)


@_register_command("upsert", "raw table quarantine", "rules")
def _upsert(run: Invocation) -> None:
    """Upsert the latest fetched values into a Parquet table."""
    load.upsert_batches(
        _read_raw(run), run.parquet(run.options.table), run.quarantine(), run.rules()
    )


@_register_command(
    "validate", "table", f"output strict {_LIMIT_OPTIONS} {_STORE_OPTIONS}"
)
def _validate(run: Invocation) -> None:
    """Run the six quality checks for each location in a table."""
    validation = validate(run.store(run.options.table), run.limits())
    _write_or_show(run, validation.report)
    if run.options.strict and validation.failed:
        raise ChecksFailedError(f"{validation.failed} checks failed")


@_register_command(
    "dashboard", "table output", f"fallback today rules {_STORE_OPTIONS}"
)
def _dashboard(run: Invocation) -> None:
    """Publish the dashboard tables, using the fallback store if the primary cannot be read."""
    options = run.options
    store_uris = {"primary": options.table, "fallback": options.fallback}
    stores = {name: run.store(uri) for name, uri in store_uris.items() if uri}
    Dashboard(run.spark, options.output).refresh(
        stores, options.today or date.today(), run.rules()
    )


@_register_command("filter", "dashboard", "category start-pos end-pos output")
def _filter(run: Invocation) -> None:
    """Apply a filter to the published dashboard and output each location's charts."""
    options = run.options
    dashboard = Dashboard(run.spark, options.dashboard)
    _write_or_show(
        run,
        dashboard.filtered_charts(options.category, options.start_pos, options.end_pos),
    )


@_register_command("merge", "fallback table quarantine", _STORE_OPTIONS)
def _merge(run: Invocation) -> None:
    """Backfill the table with days that exist only in the fallback store."""
    fallback = run.store(run.options.fallback)
    primary = run.store(run.options.table)
    load.merge_fallback(fallback.read(), primary, run.quarantine())


@_register_command("repair", "table quarantine", _LIMIT_OPTIONS)
def _repair(run: Invocation) -> None:
    """Remove incomplete, out-of-range and duplicate rows from a Parquet table."""
    maintenance.repair_table(
        run.parquet(run.options.table), run.quarantine(), run.limits()
    )


@_register_command("compact", "table output", "rows-per-file")
def _compact(run: Invocation) -> None:
    """Compact a Parquet table into monthly partitions. The output may be the source table."""
    source = run.parquet(run.options.table)
    target = run.parquet(run.options.output)
    maintenance.compact_by_month(source, target, run.options.rows_per_file)


@_register_command("export", "table output", _STORE_OPTIONS)
def _export(run: Invocation) -> None:
    """Write the table as date-ordered series with row positions."""
    weather_df = cast_to_stored_types(run.store(run.options.table).read())
    maintenance.write_ordered_series(weather_df, run.options.output)


@_register_command("train-bias", "raw held-out-from output")
def _train_bias(run: Invocation) -> None:
    """Train and save a bias correction model for forecast highs."""
    training.train_bias_correction(
        _read_raw(run), run.options.held_out_from, _get_model_folder(run)
    )


@_register_command("train-wet-roads", "raw held-out-from output", "rules")
def _train_wet_roads(run: Invocation) -> None:
    """Train and save a model that predicts the probability of wet roads."""
    training.train_wet_road_chance(
        _read_raw(run), run.options.held_out_from, _get_model_folder(run), run.rules()
    )


@_register_command("train-high-fill", "raw output")
def _train_high_fill(run: Invocation) -> None:
    """Train and save a model that imputes missing high temperatures."""
    training.train_high_fill(_read_raw(run), _get_model_folder(run))


@_register_command(
    "stream-poll",
    "endpoint payloads table quarantine checkpoint",
    f"{_LOCATION_OPTIONS} every rules {_STORE_OPTIONS}",
)
def _stream_poll(run: Invocation) -> None:
    """Fetch and load all locations once per UTC day."""
    targets = (
        run.parquet(run.options.payloads),
        run.store(run.options.table),
        run.quarantine(),
    )
    service = run.service()
    poll_forecasts(
        run.locations, lambda _: service, *targets, run.progress(), rules=run.rules()
    )


@_register_command(
    "stream-ingest",
    "payloads table quarantine checkpoint",
    f"format {_STREAM_OPTIONS} rules {_STORE_OPTIONS}",
)
def _stream_ingest(run: Invocation) -> None:
    """Load payloads into the table as they arrive."""
    table = run.store(run.options.table)
    ingest_payloads(
        run.payload_stream(), table, run.quarantine(), run.progress(), run.rules()
    )


@_register_command(
    "stream-latest", "payloads output checkpoint", f"format {_STREAM_OPTIONS} rules"
)
def _stream_latest(run: Invocation) -> None:
    """Maintain a table of the latest values for each location and date."""
    payloads_df = run.payload_stream()
    forecasts.track_latest_forecasts(
        payloads_df, run.options.output, run.progress(), run.rules()
    )


@_register_command(
    "stream-alerts", "payloads output checkpoint", f"format {_STREAM_OPTIONS} rules"
)
def _stream_alerts(run: Invocation) -> None:
    """Emit frost, heat, traffic and wet-road alerts."""
    forecasts.raise_alerts(
        run.payload_stream(), run.options.output, run.progress(), run.rules()
    )


@_register_command(
    "stream-health", "payloads output checkpoint", f"format {_STREAM_OPTIONS}"
)
def _stream_health(run: Invocation) -> None:
    """Track hourly fetch and failure counts for the feed."""
    monitors.FeedMonitor(run.spark, run.options.output).follow(
        run.payload_stream(), run.progress()
    )


@_register_command(
    "stream-quality", "table output checkpoint", f"{_STREAM_OPTIONS} {_LIMIT_OPTIONS}"
)
def _stream_quality(run: Invocation) -> None:
    """Update data quality counters as rows are appended to a Parquet table."""
    monitor = monitors.QualityMonitor(run.spark, run.options.output, run.limits())
    monitor.follow(
        run.parquet(run.options.table), run.progress(), run.options.files_per_batch
    )


@_register_command("stream-kpis", "table output checkpoint", _STREAM_OPTIONS)
def _stream_kpis(run: Invocation) -> None:
    """Update KPI cards as rows are appended to a Parquet table."""
    store = run.parquet(run.options.table)
    options = run.options
    monitors.track_kpis(store, options.output, run.progress(), options.files_per_batch)


@_register_command(
    "stream-views",
    "requests table output checkpoint",
    f"refresh {_STREAM_OPTIONS} {_STORE_OPTIONS}",
)
def _stream_views(run: Invocation) -> None:
    """Serve dashboard filter requests as they arrive."""
    options = run.options
    requests_df = run.parquet(options.requests, REQUEST_SCHEMA).stream(
        options.files_per_batch
    )
    weather_df = cast_to_stored_types(run.store(options.table).read())
    serve_views(
        requests_df,
        weather_df,
        run.parquet(options.output),
        run.progress(),
        options.refresh,
    )


@_register_command("query", "data name", "set output")
def _query(run: Invocation) -> None:
    """Run a predefined query against a directory of tables."""
    query = all_queries()[run.options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for key, _, raw_value in (
        setting.partition("=") for setting in run.options.set or ()
    ):
        if key not in parameters:
            raise ValueError(f"{run.options.name} has no parameter {key}")
        param_type = parameters[key].annotation
        query_kwargs[key] = _OPTION_PARSERS.get(param_type, param_type)(raw_value)
    _write_or_show(run, query(run.spark, run.options.data, **query_kwargs))


def _fetch_payloads(run: Invocation) -> DataFrame:
    landing_table = run.parquet(run.options.payloads)
    return fetch_forecasts(
        run.locations(), run.service(), landing_table, label=run.options.label
    )


def _read_raw(run: Invocation) -> DataFrame:
    return run.parquet(run.options.raw).read()


def _run_etl(run: Invocation) -> EtlRun:
    options = run.options

    def extract() -> DataFrame:
        if options.endpoint:
            return _fetch_payloads(run)
        return read_payloads(run.spark, options.payloads, options.format)

    targets = (
        run.store(options.table),
        run.quarantine(),
        SharedPath(run.spark, options.run_log),
    )
    return run_etl(extract, *targets, run.rules(), run.limits(), options.strict)


def _get_model_folder(run: Invocation) -> VersionedFolder:
    return VersionedFolder(run.spark, run.options.output)


def _write_or_show(run: Invocation, df: DataFrame) -> None:
    """Write the DataFrame to a new --output directory if given, otherwise show its first rows."""
    if run.options.output:
        df.write.parquet(run.options.output)
    else:
        df.show(truncate=60)

"""A streaming job that polls the forecast service daily and loads the responses.

A live service is not replayable, so stream offsets track days and each day's responses are written
to the landing table before loading. A day retried after a restart reuses its landed responses. Days
missed during downtime need no backfill, because every fetch covers the past two weeks.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from skyledger.functions.dates import utc_date
from skyledger.functions.rules import RULES, Rules
from skyledger.jobs.extract import fetch_forecasts
from skyledger.jobs.load import load_payloads
from skyledger.jobs.quarantine import Quarantine
from skyledger.schema import FETCHED_AT
from skyledger.session import register_module_by_value
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.service import Service
from skyledger.sources.table import Table
from skyledger.streaming.progress import Progress

register_module_by_value(__name__)

_POLLS_PER_BATCH = 16


class PollingDaySource(DataSource):
    """A streaming source that emits one row per new UTC day, or per date in the `days` option."""

    @classmethod
    def name(cls) -> str:
        return "skyledger_polling_days"

    def schema(self) -> str:
        return "day DATE"

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        days_option = self.options.get("days")
        return _PollingDayReader(
            None if days_option is None else sorted(days_option.split())
        )


class _PollingDayReader(SimpleDataSourceStreamReader):
    """Stores each batch's days in its offset so that replays are deterministic."""

    def __init__(self, days: list[str] | None):
        self.days = days

    def initialOffset(self) -> dict:
        return {"days": [""]}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        available_days = (
            [datetime.now(UTC).date().isoformat()] if self.days is None else self.days
        )
        pending_days = [day for day in available_days if day > start["days"][-1]][
            :_POLLS_PER_BATCH
        ]
        end = {"days": pending_days} if pending_days else start
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(
            [] if start == end else [(date.fromisoformat(day),) for day in end["days"]]
        )


def poll_forecasts(
    read_locations: Callable[[], DataFrame],
    get_service: Callable[[date], Service],
    landing: ParquetTable,
    table: Table,
    quarantine: Quarantine,
    progress: Progress,
    days: Sequence[date] | None = None,
    rules: Rules = RULES,
) -> None:
    """Fetch and load forecasts for all locations once per UTC day, skipping days already polled.

    Locations are reloaded for each poll. If `days` is given, those dates are replayed in order
    instead of following the system clock. A table created by this stream has a `poll_date` column.
    """
    spark = landing.spark
    spark.dataSource.register(PollingDaySource)
    options = {} if days is None else {"days": " ".join(map(date.isoformat, days))}

    def fetch_day(day: date, label: str) -> DataFrame:
        now = None if days is None else datetime.combine(day, time.max, UTC)
        return fetch_forecasts(
            read_locations(), get_service(day), landing, now, f"{label}-{day}"
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        if responses := [fetch_day(day, label) for (day,) in sorted(batch.collect())]:
            lineage = {"poll_date": utc_date(col(FETCHED_AT))}
            load_payloads(
                reduce(DataFrame.unionByName, responses),
                table,
                quarantine,
                rules,
                lineage,
            )

    stream = spark.readStream.format(PollingDaySource.name()).load(**options)
    progress.run(stream, process_batch, until_idle=True)

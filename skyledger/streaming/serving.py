"""Serve a stream of dashboard filter requests."""

from pyspark.sql import DataFrame

from skyledger.files import SharedPath, write_and_read
from skyledger.operators.views import (
    series_sizes,
    preaggregate_view_metrics,
    view_summaries,
)
from skyledger.sources.table import Table
from skyledger.sources.versions import VersionedFolder
from skyledger.streaming.progress import Progress


def serve_views(
    requests: DataFrame,
    weather: DataFrame,
    sink: Table,
    progress: Progress,
    refresh: bool = False,
) -> None:
    """Append one row of summary metrics per request to `sink`, exactly once.

    The weather data is sorted and pre-aggregated on the first run. That snapshot is stored in the
    checkpoint directory and reused by later runs until one sets `refresh`.
    """
    spark = weather.sparkSession
    snapshot = VersionedFolder(
        spark, SharedPath(spark, str(progress.checkpoint)) / "snapshot"
    )
    if refresh or not snapshot.versions():
        with snapshot.new_version() as staging:
            written = write_and_read(
                preaggregate_view_metrics(weather), staging / "parts"
            )
            series_sizes(written.filter("NOT whole")).write.parquet(
                (staging / "sizes").uri
            )
    current = snapshot.current()
    aggregates, sizes = (
        spark.read.parquet((current / name).uri) for name in ("parts", "sizes")
    )
    progress.run(
        requests,
        lambda batch, label: sink.append(
            view_summaries(batch, aggregates, sizes), label
        ),
    )

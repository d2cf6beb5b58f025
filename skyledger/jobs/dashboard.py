"""Build and publish the dashboard tables for all locations."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from skyledger.files import write_and_read
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.advisories import (
    AUDIENCES,
    DEFAULT_MESSAGES,
    AdvisoryMessages,
    build_all_advisories,
)
from skyledger.operators.charts import chart_traces, with_chart_columns
from skyledger.operators.days import with_positions
from skyledger.operators.groups import GroupSkew
from skyledger.operators.kpis import (
    DAY_COUNT_CATEGORIES,
    category_mix,
    header_labels,
    location_kpis,
)
from skyledger.operators.views import ALL_CATEGORIES, filter_series
from skyledger.schema import CATEGORY, LOCATION_ID, STORED_COLUMNS
from skyledger.session import run_concurrently
from skyledger.sources.failover import run_with_failover
from skyledger.sources.table import Readable
from skyledger.sources.versions import VersionedFolder


class Dashboard(VersionedFolder):
    """A versioned directory of four Parquet tables that are always replaced together.

    series        daily rows in date order with row positions, for the charts and the slider
    kpis          header labels, KPI cards and the name of the source store
    advisories    advisory messages for all three audiences
    category_mix  day counts per category
    """

    def refresh(
        self,
        stores: Mapping[str, Readable],
        today: date,
        rules: Rules = RULES,
        messages: AdvisoryMessages = DEFAULT_MESSAGES,
    ) -> str:
        """Publish the tables from the first readable store and return that store's name.

        The series is written first and the other tables are derived from it, so all tables reflect
        the same snapshot of the store even during a concurrent load.
        """

        def publish(store_name: str, source_df: DataFrame) -> str:
            skew = GroupSkew.of(source_df, [LOCATION_ID])
            sorted_df = with_positions(source_df, skew).sortWithinPartitions(
                LOCATION_ID, "pos"
            )
            headers = {**header_labels(today), "store_name": lit(store_name)}
            with self.new_version() as version_dir:
                series_df = write_and_read(
                    with_chart_columns(sorted_df, today), version_dir / "series"
                )
                weather_df = series_df.select(*STORED_COLUMNS)
                tables = {
                    "kpis": location_kpis(weather_df, today).withColumns(headers),
                    "advisories": build_all_advisories(
                        weather_df, rules, messages, skew
                    ),
                    "category_mix": category_mix(weather_df),
                }
                write_tasks = [
                    partial(df.write.parquet, (version_dir / name).uri)
                    for name, df in tables.items()
                ]
                run_concurrently(self.spark, *write_tasks)
            return store_name

        return run_with_failover(stores, publish)

    def filtered_charts(
        self,
        category: str = ALL_CATEGORIES,
        start_pos: int | None = None,
        end_pos: int | None = None,
    ) -> DataFrame:
        """Return filtered `chart_traces` for each location. The category mix is not filtered.

        The filter is pushed down to the scan of the published series. The source store is not read.
        """
        series_df, category_mix_df = self.read("series", "category_mix")
        return chart_traces(
            filter_series(series_df, category, start_pos, end_pos), category_mix_df
        )

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables, all from the same published version."""
        version_dir = self.current()
        return [self.spark.read.parquet((version_dir / name).uri) for name in names]

    def overview(self) -> DataFrame:
        """Return one row per location with its main KPIs and concatenated advisories per audience."""
        kpis_df, advisories_df, category_mix_df = self.read(
            "kpis", "advisories", "category_mix"
        )
        main_category_df = category_mix_df.filter(col("category_rank") == 1).select(
            LOCATION_ID, col(CATEGORY).alias("main_category")
        )

        def concat_advisories(audience: str) -> Column:
            lines = collect_list(
                when(col("audience") == audience, struct("seq", "detail"))
            )
            return array_join(sort_array(lines)["detail"], " | ").alias(audience)

        advice_df = advisories_df.groupBy(LOCATION_ID).agg(
            *map(concat_advisories, AUDIENCES)
        )
        kpi_cols = [
            "total_days",
            "today_category",
            "peak_temp",
            "lowest_temp",
            "avg_precipitation",
        ]
        return (
            kpis_df.select(LOCATION_ID, *kpi_cols, *DAY_COUNT_CATEGORIES)
            .join(main_category_df, LOCATION_ID, "left")
            .join(advice_df, LOCATION_ID)
        )

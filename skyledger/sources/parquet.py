"""Tables stored as plain Parquet directories that any tool can read.

    weather/
        month_start=2025-04-01/part-*.parquet   data, partitioned by month if it has a date column
        _common_metadata                        schema, when data files do not all have every column
        _fetches/part-*.parquet                 ledger of loaded fetches
        _loads/<label>/, _rewrites/<number>/    each write's manifest and the files it replaced

Spark writes to a hidden staging directory. Renaming it to `_pending` commits the write, and its
files are then moved into place. A job that fails before the rename leaves the table unchanged. If
it fails afterwards, the next reader or writer completes the commit. Like Spark's streaming
checkpoints, this requires a file system with atomic directory renames. Replaced files are retained.
"""

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import NAMESPACE_URL, uuid4, uuid5

from py4j.protocol import Py4JJavaError
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, lit, raise_error, trunc, when
from pyspark.sql.types import DateType, StructField, StructType

from skyledger.files import OwnFolder, SharedPath
from skyledger.schema import DATE, LOCATION_ID, MONTH
from skyledger.sources.landing import stream_files
from skyledger.sources.table import (
    LEDGER_SCHEMA,
    ConcurrentWriteError,
    filter_to_month_range,
)

_SCHEMA_FILE = "_common_metadata"
_PENDING = "_pending"
_LOADS = "_loads"
_REWRITES = "_rewrites"
_FETCHES = "_fetches"
_MANIFEST_FILE = "_write.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A Parquet-backed `Table`. Also supports reading a single Parquet file.

    If `schema` is given, exactly those columns are read. A new table is partitioned by the month of
    the date column `month_of`, if present. An existing directory keeps its partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        schema: str | None = None,
        month_of: str | None = DATE,
    ):
        self.spark = spark
        self.root = SharedPath(spark, str(path))
        self.schema = schema
        self.month_of = month_of

    def __str__(self) -> str:
        return self.root.uri

    def exists(self) -> bool:
        """Return whether any data or schema has been committed at the path."""
        self._complete_pending()
        return self.root.is_file() or bool(self.root.names(rf"[^_.].*|{_SCHEMA_FILE}"))

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """See `Table.read`. The result is a snapshot, unaffected by later appends."""
        self._complete_pending()
        df = self._reader().parquet(self.root.uri)
        if months is not None and MONTH in df.columns:
            month_col = col(MONTH).cast("date")
            in_months = month_col.isin([month for month in months if month])
            df = df.filter(
                in_months | month_col.isNull() if None in months else in_months
            )
        elif months is not None:
            df = filter_to_month_range(df, months, self.month_of)
        return df.drop(MONTH)

    def count(self) -> int:
        """Return the row count. It comes from the Parquet footers, so any read schema works."""
        return ParquetTable(self.spark, self.root, "unread INT").read().count()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows. A rewrite would emit the rows again."""
        schema = StructType.fromDDL(self.schema) if self.schema else self.read().schema
        if is_monthly := MONTH in self._partition_columns(schema):
            schema = StructType(list(schema)).add(MONTH, "date")
        return stream_files(
            self.root, "parquet", schema, files_per_batch, is_monthly
        ).drop(MONTH)

    def loaded_fetches(self) -> DataFrame | None:
        """See `Table.loaded_fetches`."""
        self._complete_pending()
        ledger_dir = self.root / _FETCHES
        if not ledger_dir.exists():
            return None
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            (ledger_dir / "*.parquet").uri
        )

    def append(
        self, df: DataFrame, label: str | None = None, fetches: DataFrame | None = None
    ) -> DataFrame:
        """See `Table.append`."""
        commit_path = f"{_LOADS}/{_validate_label(label or uuid4().hex)}"
        table_exists = self.exists()
        if (self.root / commit_path).exists():
            return _empty_like(df)
        if table_exists:
            df = _conform_to_schema(df, self.read().schema)
        with OwnFolder(self.root, "_staging") as staging:
            partition_cols = self._partition_columns(df.schema)
            _partitioned_writer(df, partition_cols, self.month_of).parquet(staging.uri)
            if (
                table_exists
                and _read_written_files(staging, staging.data_files(), df).isEmpty()
            ):
                return _empty_like(df)
            if fetches is not None:
                fetches.write.parquet((staging / _FETCHES).uri)
            added = self._commit(staging, commit_path, df, replaced=[])
        return _read_written_files(self.root, added, df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        with self.rewrite() as rewrite:
            rewrite.write(df)

    @contextmanager
    def rewrite(
        self, months: Collection[date | None] | None = None
    ) -> Iterator["Rewrite"]:
        """Yield a `Rewrite` that overwrites all rows, or `months` of a month-partitioned table.

        Nothing is committed if the block raises or the table is modified concurrently.
        """
        if self.root.is_file() or (months is not None and not self.is_monthly()):
            raise ValueError(
                f"{self} is not laid out in monthly folders; compact it first"
            )
        initial_state = self.state_id()
        prefixes = (
            ""
            if months is None
            else tuple(f"{MONTH}={month or _NULL_PARTITION}/" for month in months)
        )
        with OwnFolder(self.root, "_staging") as staging:
            rewrite = Rewrite(staging, self.month_of)
            yield rewrite
            if self.state_id() != initial_state:
                raise ConcurrentWriteError(
                    f"{self} was changed while it was being rewritten"
                )
            replaced = [
                file for file in self.root.data_files() if file.startswith(prefixes)
            ]
            replaced += self.root.names(_SCHEMA_FILE)
            if months is not None:
                _write_schema_file(rewrite.written, staging)
            commit_path = f"{_REWRITES}/{self.rewrites() + 1:06d}"
            self._commit(staging, commit_path, rewrite.written, replaced)

    def is_monthly(self) -> bool:
        """Return whether the table is partitioned by month only."""
        return self.exists() and self.root.partition_columns() == [MONTH]

    def labelled_load(self, label: str) -> DataFrame | None:
        """Return the rows appended under `label`, if any. Valid until the table is rewritten."""
        manifest = self.root / _LOADS / _validate_label(label) / _MANIFEST_FILE
        if not self.exists() or not manifest.exists():
            return None
        return _read_written_files(
            self.root, json.loads(manifest.read_text())["added"], self.read()
        )

    def loads(self) -> int:
        """Return the number of committed appends."""
        self._complete_pending()
        return (self.root / _LOADS).entries()

    def rewrites(self) -> int:
        """Return the number of committed rewrites."""
        self._complete_pending()
        return max(map(int, (self.root / _REWRITES).names()), default=0)

    def state_id(self) -> str:
        """Return an ID for the current table state, which changes with every commit."""
        return uuid5(NAMESPACE_URL, f"{self.root} {self.loads()} {self.rewrites()}").hex

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema) if self.schema else self.spark.read

    def _partition_columns(self, schema: StructType) -> list[str]:
        if self.root.is_file() or self.root.names(r"[^_.=][^=]*"):
            return []
        return self.root.partition_columns() or _month_partition_columns(
            schema, self.month_of
        )

    def _commit(
        self,
        staging: SharedPath,
        commit_path: str,
        template_df: DataFrame,
        replaced: Sequence[str],
    ) -> list[str]:
        added = staging.data_files()
        if not added and not (staging / _SCHEMA_FILE).exists():
            _write_schema_file(template_df, staging)
        ledger = [f"{_FETCHES}/{name}" for name in (staging / _FETCHES).names()]
        moved = (
            _plan_moves(added, set(self.root.names()))
            + staging.names(_SCHEMA_FILE)
            + ledger
        )
        manifest = {
            "record": commit_path,
            "added": added,
            "moved": moved,
            "replaced": replaced,
        }
        (staging / _MANIFEST_FILE).write_text(json.dumps(manifest))
        staging.rename(self.root / _PENDING)
        self._complete_pending()
        return added

    def _complete_pending(self) -> None:
        """Complete the pending commit, if there is one.

        Each step is idempotent and safe for a reader and the writer to run concurrently.
        """
        pending = self.root / _PENDING
        if not pending.exists():
            return
        try:
            manifest = json.loads((pending / _MANIFEST_FILE).read_text())
        except Py4JJavaError:
            if pending.exists():
                raise
            return
        commit_path = self.root / manifest["record"]
        moves = [
            (self.root / file, pending / "_replaced" / file)
            for file in manifest["replaced"]
        ]
        moves += [(pending / file, self.root / file) for file in manifest["moved"]]
        for source, target in [*moves, (pending, commit_path)]:
            if not commit_path.exists():
                _move_idempotently(source, target)
        # Refresh cached reads of the table, which would otherwise miss the new rows.
        self.spark.catalog.refreshByPath(self.root.uri)


@dataclass
class Rewrite:
    """A staged overwrite. A `ParquetTable.rewrite` block must call `write` exactly once."""

    folder: SharedPath
    month_of: str | None
    written: DataFrame | None = None

    def write(
        self, df: DataFrame, arranged: bool = False, rows_per_file: int = 0
    ) -> DataFrame:
        """Write `df` with the partition layout of a new table and return the rows read back.

        Set `arranged` to skip the shuffle when `df` is already clustered by month.
        """
        partition_cols = _month_partition_columns(df.schema, self.month_of)
        writer = _partitioned_writer(df, partition_cols, self.month_of, arranged)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(self.folder.uri)
        self.written = _read_written_files(self.folder, self.folder.data_files(), df)
        return self.written


def _month_partition_columns(schema: StructType, month_of: str | None) -> list[str]:
    return (
        [MONTH]
        if month_of in schema.names and schema[month_of].dataType == DateType()
        else []
    )


def _partitioned_writer(
    df: DataFrame,
    partition_cols: Sequence[str],
    month_of: str | None,
    arranged: bool = False,
) -> DataFrameWriter:
    """Return a writer that clusters rows by partition, so file counts scale with partition size."""
    if MONTH in partition_cols:
        df = df.withColumn(MONTH, trunc(month_of, "month"))
    if partition_cols:
        clustered_df = df if arranged else df.hint("rebalance", *partition_cols)
        sort_cols = [name for name in (LOCATION_ID, month_of) if name in df.columns]
        df = clustered_df.sortWithinPartitions(*partition_cols, *sort_cols)
    return df.write.partitionBy(*partition_cols)


def _read_written_files(
    base: SharedPath, files: Sequence[str], template_df: DataFrame
) -> DataFrame:
    """Read the output of one write. Its file names share a UUID, so one glob matches them all."""
    if not files:
        return _empty_like(template_df)
    write_id = re.search(
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", files[0].rpartition("/")[2]
    )
    pattern = base / f"{'*=*/' * files[0].count('/')}part-*{write_id[0]}*"
    reader = base.spark.read.schema(template_df.schema).option("basePath", base.uri)
    return reader.parquet(pattern.uri).select(
        *(f"`{name}`" for name in template_df.columns)
    )


def _empty_like(df: DataFrame) -> DataFrame:
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return df.sparkSession.range(0).select(*null_cols)


def _write_schema_file(template_df: DataFrame, staging: SharedPath) -> None:
    with OwnFolder(staging, "_columns") as temp_dir:
        _empty_like(template_df).write.parquet(temp_dir.uri)
        (temp_dir / temp_dir.names()[0]).rename(staging / _SCHEMA_FILE)


def _plan_moves(files: Sequence[str], existing: Collection[str]) -> list[str]:
    """Return the paths to move. A partition not in `existing` is moved as a whole directory."""
    entries = ((file.partition("/")[0], file) for file in files)
    return list(
        dict.fromkeys(
            file if prefix in existing else prefix for prefix, file in entries
        )
    )


def _move_idempotently(source: SharedPath, target: SharedPath) -> None:
    try:
        source.rename(target)
    except (OSError, Py4JJavaError):
        if not target.exists():
            raise


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns with nulls. A lossy cast fails the write."""
    if unknown_cols := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"the table has no columns {', '.join(unknown_cols)}")

    def conform_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(field.dataType)
        source_col = df[f"`{field.name}`"]
        source_type = df.schema[field.name].dataType
        if source_type == field.dataType:
            return source_col
        is_lossless = (
            source_col.cast(field.dataType).cast(source_type).eqNullSafe(source_col)
        )
        cast_error = raise_error(
            f"a value does not fit the table's column {field.name}"
        )
        return when(is_lossless, source_col.cast(field.dataType)).otherwise(cast_error)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label

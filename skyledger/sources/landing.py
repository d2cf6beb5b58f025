"""Folders in which payloads and other input files land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, isnotnull
from pyspark.sql.types import StructType

from skyledger.files import OwnFolder, SharedPath
from skyledger.functions.logic import all_of
from skyledger.schema import (
    BATCH_KEYS,
    FETCHED_AT,
    PAYLOAD_ID,
    PAYLOAD_COLUMNS,
    PAYLOAD_SCHEMA,
    select_required,
)

FILE_FORMATS = ("parquet", "json")

# Spark's default format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def read_payloads(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all Parquet or JSON Lines payloads at or under `path` using the declared schema.

    The read fails if a payload is missing its ID, location or fetch time.
    """
    options = _read_options(SharedPath(spark, path))
    return _require_payload_keys(
        spark.read.load(path, file_format, PAYLOAD_SCHEMA, **options)
    )


def stream_payloads(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the payloads at or under `path`, oldest file first."""
    source = SharedPath(spark, path)
    return _require_payload_keys(
        stream_files(source, file_format, PAYLOAD_SCHEMA, files_per_batch)
    )


def replay_payloads(
    archive_path: str, staging: OwnFolder, files_per_batch: int
) -> DataFrame:
    """Replay archived payloads in fetch order as a stream of bounded micro-batches.

    Archive files are unordered, so an archive that spans several batches is first sorted into
    `staging`.
    """
    spark = staging.spark
    payloads = read_payloads(spark, archive_path)
    if (num_files := len(payloads.inputFiles())) > files_per_batch:
        payloads.repartitionByRange(num_files, FETCHED_AT, PAYLOAD_ID).write.parquet(
            staging.uri
        )
        staging.date_files_by_name()
        archive_path = staging.uri
    return stream_payloads(spark, archive_path, files_per_batch=files_per_batch)


def land_payloads(payloads: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Append payloads to a landing directory without modifying their values."""
    select_required(payloads, PAYLOAD_COLUMNS).write.save(
        path, file_format, "append", timestampFormat=_JSON_TIMESTAMP
    )


def stream_files(
    path: SharedPath,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None,
    partitioned: bool = False,
) -> DataFrame:
    """Stream rows from a single file or from files arriving under a directory.

    Set `partitioned` if the directory is still empty but will contain partition directories.
    """
    options = _read_options(path, partitioned)
    reader = path.spark.readStream.format(file_format).schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not path.is_file():
        return reader.load(path.uri)
    # The file source accepts only directories and globs, so match a single file with a glob.
    parent, separator, filename = path.uri.rpartition("/")
    return reader.load(f"{parent}{separator}{{{filename}}}")


def _read_options(path: SharedPath, partitioned: bool = False) -> dict[str, str | bool]:
    """Build reader options, using recursive lookup unless it would drop partition columns.

    A malformed JSON line fails the read. An invalid response inside a well-formed line does not.
    """
    recursive = not (partitioned or path.partition_columns())
    return {
        "recursiveFileLookup": recursive,
        "pathGlobFilter": "[^_]*",
        "mode": "FAILFAST",
    }


def _require_payload_keys(payloads: DataFrame) -> DataFrame:
    has_keys = all_of(map(isnotnull, (PAYLOAD_ID, *BATCH_KEYS)))
    check = assert_true(has_keys, "a payload lacks its id, location or fetch time")
    return payloads.filter(check.isNull()).select(*PAYLOAD_COLUMNS)

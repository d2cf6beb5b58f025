"""Table-level utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextvars import copy_context
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from skyledger.files import OwnFolder, SharedPath
from skyledger.scratch import materialize, short_lived_results

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_context = copy_context()
    with short_lived_results():
        return outer_context.run(materialize, compute())


def publish_table(
    compute: Callable[[], DataFrame], folder: SharedPath, name: str
) -> None:
    """Atomically write the result of `compute` as a new table in `folder`."""
    with short_lived_results(), OwnFolder(folder, "_staging") as staging:
        compute().write.parquet(staging.uri)
        staging.rename(folder / name)


def register_inputs(folder: SharedPath, inputs: Sequence[DataFrame]) -> None:
    """Record a fingerprint of the input files in `folder`; raise ValueError if it later differs.

    `inputs` must be plain file scans. Files are identified by path, size and modification time,
    without reading their contents.
    """
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hash = xxhash64(*(col("_metadata")[field] for field in metadata_fields))
    hash_dfs = (table.select(file_hash.alias("stamp")).distinct() for table in inputs)
    digest = " ".join(str(df.agg(bit_xor("stamp")).first()[0]) for df in hash_dfs)
    digest_path = folder / "_inputs"
    if not digest_path.exists():
        digest_path.write_text(digest)
    elif digest_path.read_text() != digest:
        raise ValueError(
            f"{folder} holds results for other input files; name a new folder"
        )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add global, zero-based row numbers without shuffling to a single partition.

    Rows are range-partitioned, sorted and written once. Only one count per partition is collected.
    """
    row_id = col(output_column)
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(row_id, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    prefix_sums = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(str(list(prefix_sums))), "array<long>")
    return sorted_df.withColumn(
        output_column, offsets[partition_id] + row_id % (1 << _ROW_BITS)
    )

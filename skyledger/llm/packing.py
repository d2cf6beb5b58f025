"""Pack document pieces into fixed-length training sequences with little padding.

A histogram of piece lengths determines which lengths are packed together, and a distributed sort
assigns each piece a slot in that plan. Packing is therefore global across the corpus, and only the
histogram, at most `capacity` rows, is collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from skyledger.llm.packing_plan import PackingPattern, plan_sequences
from skyledger.llm.tables import add_row_numbers
from skyledger.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_sequence",
    "first_offset",
    "copies",
    "first_rank",
    "end_rank",
)
_MAX_BROADCAST_SLOTS = 500_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing contiguously from offset 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; a null or out-of-range
    length raises ValueError. All columns pass through, but existing `sequence_id` and `offset`
    columns are overwritten. Pieces of equal length are placed in `doc_id` and `piece` order, null
    ids first, and duplicate rows each get their own slot. Empty input produces no sequences.
    """
    rows = materialize(
        pieces.select(
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("row"),
        )
    )
    plan = plan_sequences(dict(rows.groupBy("length").count().collect()), capacity)
    ranked = add_row_numbers(
        rows, ["length", "row.doc_id", "row.piece", "serial"], "rank"
    )
    relative_rank = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("copies")
    )
    offset = col("first_offset") + relative_rank % col("copies") * col("length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(_build_slot_table(pieces.sparkSession, plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces from `tokenize_into_pieces` into one row per training sequence.

    Returns `sequence_id`, its unpadded `token_ids`, and the `doc_ids` and `offsets` of its pieces,
    from which attention masks can be derived. Each group holds at most one sequence's tokens.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(spark: SparkSession, plan: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table of the piece rank range assigned to each length in each pattern."""
    allocations, first_sequence = [], 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            allocations.append(
                (length, first_sequence, offset, copies, copies * n_sequences)
            )
            offset += length * copies
        first_sequence += n_sequences
    slots, rank = [], 0
    for *placement, n_pieces in sorted(allocations):
        slots.append(dict(zip(_SLOT_COLUMNS, (*placement, rank, rank + n_pieces))))
        rank += n_pieces
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slot_table = spark.createDataFrame(pa.Table.from_pylist(slots, schema))
    return broadcast(slot_table) if len(slots) <= _MAX_BROADCAST_SLOTS else slot_table

"""Working on Arrow batches of texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.expressions import text_or_empty

WHITE_SPACE = b" \t\n\v\f\r"

_SLICE_BYTES = 1 << 21
_BYTES_PER_ROW = 1 << 10


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only `doc_id` and `text`, with null texts made empty."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def map_slices(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Replace each slice of about 2 MB of text by the columns that `compute` makes of it.

    No row is ever cut, so memory is bounded by the slice or by the longest row.
    """
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch):
                yield pa.record_batch(list(compute(part)), schema=layout)

    return rows.mapInArrow(run, schema)


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts with about equally much text."""
    sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the `bounds_of` the texts among them."""
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of groups of these sizes: its group, and its place in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(value, seed) for value in values)
    return np.fromiter(hashes, np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """The words of some texts as codes into their vocabulary, so that each is examined once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts at runs of the given ASCII characters."""
        data, text_bounds = utf8_bytes(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        inside = is_word_byte[data]
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[text_bounds] = False
        firsts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        words = pa.LargeStringArray.from_buffers(
            len(firsts),
            pa.py_buffer(sizes_to_offsets(ends - firsts)),
            pa.py_buffer(data[inside]),
        ).dictionary_encode()
        bounds = np.searchsorted(firsts, text_bounds)
        return cls(words.dictionary, words.indices.to_numpy(), bounds, firsts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

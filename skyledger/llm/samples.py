"""Bounded, deterministic samples of labelled rows for fitting the corpus models."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

MAX_LABELS = 500

_PASSAGE_CHARS = 200
# Each substring scans the text up to its offset, so past this count passages get longer instead.
_MAX_PASSAGES = 100


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id`, ignoring null and conflicting labels."""
    return (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes, independent of partitioning."""
    candidates = df.filter(
        _uniform_hash(*keys) <= _oversample_size(max_rows) / max(df.count(), 1)
    )
    return candidates.orderBy(_uniform_hash(*keys), *keys).limit(max_rows)


def sample_texts(df: DataFrame, max_texts: int, max_chars: int) -> pa.Table:
    """Sample distinct texts, up to `max_texts` texts and `max_chars` characters per label.

    `df` must have `doc_id`, `label` and `text`. Texts are never excluded by length. If a label's
    texts exceed `max_chars`, short texts are kept intact and the rest are reduced to equal shares
    of the remaining budget with `sample_passages`. Raises ValueError if there are more than
    `MAX_LABELS` labels.
    """
    counts = (
        df.groupBy("label").agg(approx_count_distinct("doc_id")).limit(MAX_LABELS + 1)
    )
    fractions = {
        label: _oversample_size(max_texts) / max(n, 1) for label, n in counts.collect()
    }
    if len(fractions) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    fraction_map = map_from_arrays(
        lit(list(fractions)).cast(
            f"array<{df.schema['label'].dataType.simpleString()}>"
        ),
        lit(list(fractions.values())).cast("array<double>"),
    )
    by_hash = Window.partitionBy("label").orderBy(_uniform_hash("text"), "text")
    return (
        df.filter(
            (_uniform_hash("doc_id") <= fraction_map[col("label")])
            & col("text").isNotNull()
        )
        .select("label", "text")
        .distinct()
        .withColumn("nth", row_number().over(by_hash))
        .filter(col("nth") <= max_texts)
        .withColumn("offer", _char_budget_per_text(max_chars))
        .withColumn("chars", F.max("offer").over(Window.partitionBy("label")))
        .withColumn("text", sample_passages(col("text"), col("chars")))
        .toArrow()
        .sort_by([("label", "ascending"), ("nth", "ascending")])
        .select(["label", "text"])
    )


def sample_passages(text: Column, max_chars: Column) -> Column:
    """Reduce a text longer than `max_chars` to evenly spaced passages joined by spaces.

    The passages span the text from start to end. If only one fits, it is taken from the middle.
    """
    target_count = ceil(max_chars / _PASSAGE_CHARS)
    count = greatest(least(target_count, lit(_MAX_PASSAGES)), lit(1))
    width = floor((max_chars + 1) / count) - 1

    def extract_passage(index: Column) -> Column:
        fraction = coalesce(try_divide(index, count - 1), lit(0.5))
        return text.substr(
            ((F.length(text) - width) * fraction).cast("int") + 1, width.cast("int")
        )

    passages = transform(sequence(lit(0), count - 1), extract_passage)
    return when(F.length(text) > max_chars, concat_ws(" ", passages)).otherwise(text)


def _char_budget_per_text(max_chars: int) -> Column:
    """Compute the budget for this text and each longer one in its label, with shorter ones intact.

    The maximum over a label is the largest per-text limit that keeps the total within `max_chars`.
    """
    length = F.length("text")
    by_length = Window.partitionBy("label").orderBy(length, "nth")
    used_chars = F.sum(length).over(by_length) - length
    texts_left = (
        F.count("*").over(Window.partitionBy("label"))
        - row_number().over(by_length)
        + 1
    )
    return floor((max_chars - used_chars) / texts_left)


def _uniform_hash(*keys: str) -> Column:
    return xxhash64(*keys) / 2.0**64 + 0.5


def _oversample_size(sample_size: int) -> float:
    """Return the target row count of the hash pre-filter, which bounds the size of the sort."""
    return 1.2 * sample_size + 100

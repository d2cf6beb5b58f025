"""Document keys and deduplication for corpora with null or duplicate ids.

Operators that compare documents treat rows with the same `doc_id` and `text` as one document.
Documents are ordered by id, with null ids last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    row_number,
    struct,
    to_json,
    unhex,
    xxhash64,
)

KEY = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return expressions for the two `KEY` columns, which are never null."""
    doc_id = col("doc_id").cast("long")
    text = col("text")
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc_key"),
        xxhash64(text, text.isNull(), doc_id.isNull()).alias("text_key"),
    ]


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of the text, wide enough to make accidental collisions negligible."""
    return unhex(md5(text))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its `KEY` and all input columns in a `row` struct.

    Duplicates are dropped before the shuffle, and a later join on `KEY` needs no extra shuffle.
    When duplicates differ in other columns, the row to keep is chosen deterministically.
    """
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    window = Window.partitionBy(*KEY).orderBy(to_json(col("row").dropFields("text")))
    return (
        keyed_docs.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .drop("nth")
    )

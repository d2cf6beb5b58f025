"""Column helpers for operators that process whole texts using only built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    translate,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`.

    Spark does not eliminate common subexpressions inside array lambdas, so an array referenced in
    one would otherwise be recomputed for each element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(n log n).

    `combine` must be associative with 0 as its identity. Appending running totals to an array one
    at a time would be quadratic.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            totals, lambda x, i: combine(x, coalesce(get(totals, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_level = ceil(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, scan)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))

"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def holds(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (holds(condition).cast("int") for condition in conditions), lit(0)
    )


def names_if_true(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, in order, holding its name if true and null otherwise."""
    return [when(condition, name) for name, condition in conditions.items()]

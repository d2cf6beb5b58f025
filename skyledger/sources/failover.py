"""Failover reads of daily weather from the first available store."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from skyledger.operators.days import stored_days, replace_nan_with_null
from skyledger.scratch import materialize
from skyledger.sources.table import Readable

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class NoReadableStoreError(OSError):
    """Raised when every store has failed."""


class StoreReadResult(NamedTuple):
    """A store's name and all of its rows."""

    store_name: str
    days: DataFrame


def run_with_failover(
    stores: Mapping[str, Readable], action: Callable[[str, DataFrame], Result]
) -> Result:
    """Try `action` on each store in order and return the first successful result, even if empty.

    `action` receives the store's name and DataFrame. Reads are lazy and any one file may be
    corrupt, so it must read all of the data and leave no partial output on failure.
    """
    last_error = None
    for name, store in stores.items():
        try:
            result = action(name, replace_nan_with_null(stored_days(store.read())))
        except Exception as error:
            log.warning(
                "store %s did not serve: %s", name, str(error).partition("\n")[0]
            )
            last_error = error
        else:
            log.info("served by store %s", name)
            return result
    raise NoReadableStoreError(
        f"no store can be read; tried {', '.join(stores)}"
    ) from last_error


def read_first_available(stores: Mapping[str, Readable]) -> StoreReadResult:
    """Materialize the first fully readable store, isolating the result from later failures."""
    return run_with_failover(
        stores, lambda name, df: StoreReadResult(name, materialize(df))
    )

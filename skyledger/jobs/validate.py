"""Run data quality checks on a table. Failures are reported without raising or modifying data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from skyledger.functions.rules import LIMITS, Limits
from skyledger.operators.days import shuffled_once, cast_to_stored_types
from skyledger.operators.quality import check_outcomes, quality_counters, verdicts
from skyledger.scratch import materialize
from skyledger.sources.table import Readable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Results of the six checks for each location, and the number of failing locations per check."""

    report: DataFrame
    locations: int
    failures: dict[str, int]

    @property
    def failed(self) -> int:
        """The number of failed checks across all locations."""
        return sum(self.failures.values())

    @property
    def passed(self) -> int:
        """The number of passed checks across all locations."""
        return self.locations * len(self.failures) - self.failed


def validate(table: Readable, limits: Limits = LIMITS) -> ValidationResult:
    """Run all six checks per location on one table snapshot and log the pass and fail counts."""
    weather_df = cast_to_stored_types(table.read())
    counters_df = materialize(
        shuffled_once(quality_counters)(weather_df, limits=limits)
    )
    pass_conditions = check_outcomes(limits)
    location_count, *failure_counts = counters_df.agg(
        count("*"), *(count_if(~passed) for passed in pass_conditions.values())
    ).first()
    result = ValidationResult(
        verdicts(counters_df, limits),
        location_count,
        dict(zip(pass_conditions, failure_counts)),
    )
    log.log(
        logging.WARNING if result.failed else logging.INFO,
        "validated %s: %d checks passed, %d failed; failing locations by check: %s",
        table,
        result.passed,
        result.failed,
        result.failures,
    )
    return result

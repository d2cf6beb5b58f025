"""Closed-form least squares with two features, so a single aggregation can fit all groups."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import try_divide


def fit_two_slopes(
    covariance: Callable[[str, str], Column],
    x1: str,
    x2: str,
    y: str,
    ridge_penalty: float = 0,
) -> tuple[Column, Column]:
    """Return the regression slopes of `y` on `x1` and `x2`.

    `covariance` returns the covariance of any two named columns. The slopes are null if the
    features are constant or collinear, which a positive `ridge_penalty` prevents.
    """
    var_x1 = covariance(x1, x1) + ridge_penalty
    var_x2 = covariance(x2, x2) + ridge_penalty
    cov_x1_x2 = covariance(x1, x2)
    cov_x1_y = covariance(x1, y)
    cov_x2_y = covariance(x2, y)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    return (
        try_divide(cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2, determinant),
        try_divide(cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2, determinant),
    )

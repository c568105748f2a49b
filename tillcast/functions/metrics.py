"""Aggregate forecast accuracy metrics that compare predictions ``yhat`` with actuals ``y``.

Rows where either value is null are ignored. Groups with no complete rows return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, sqrt, try_divide, when

from tillcast.functions.numeric import as_column

# Machine epsilon for doubles. Replaces zero actuals in the denominator of percentage errors.
EPSILON = 2.0**-52


def error(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the per-row error, which is positive for an under-forecast."""
    return as_column(y) - as_column(yhat)


def bias(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the mean error."""
    return avg(error(y, yhat)).alias("bias")


def mae(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error(y, yhat))).alias("mae")


def mse(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the mean squared error."""
    residual = error(y, yhat)
    return avg(residual * residual).alias("mse")


def rmse(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(y, yhat)).alias("rmse")


def mape(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the mean absolute percentage error as a fraction. Zero actuals can make it extremely large."""
    return avg(F.abs(error(y, yhat)) / greatest(F.abs(y), lit(EPSILON))).alias("mape")


def wape(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the weighted absolute percentage error as a fraction, or null if all actuals are 0."""
    abs_error = F.abs(error(y, yhat))
    return try_divide(
        F.sum(abs_error), F.sum(when(abs_error.isNotNull(), F.abs(y)))
    ).alias("wape")


def smape(y: Column | str = "y", yhat: Column | str = "yhat") -> Column:
    """Compute the symmetric MAPE, from 0 to 2. Rows where both values are 0 count as zero error."""
    denominator = F.abs(y) + F.abs(yhat)
    relative_error = when(denominator == 0, 0.0).otherwise(
        try_divide(2 * F.abs(error(y, yhat)), denominator)
    )
    return avg(relative_error).alias("smape")


def coverage(
    y: Column | str = "y",
    lower: Column | str = "yhat_lower",
    upper: Column | str = "yhat_upper",
) -> Column:
    """Compute the fraction of actuals within their prediction interval, bounds inclusive."""
    return avg(
        as_column(y).between(as_column(lower), as_column(upper)).cast("double")
    ).alias("coverage")

"""Statistical aggregate functions that handle constant input and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(measure: Column | str) -> Column:
    """Aggregate function: return whether a measure has more than one distinct value."""
    return F.min(measure) < F.max(measure)


def decimal_median(measure: Column | str) -> Column:
    """Aggregate function: return the median, rounding off floating-point error from averaging the middle values."""
    return F.round(F.median(measure), 12)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs.

    Return null instead of raising an error if either column is constant.
    """
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.regr_sxy(y, x), denominator),
    )


def regression_rmse(y: Column | str, x: Column | str) -> Column:
    """Aggregate function: return the root mean squared error of the least-squares regression of ``y`` on ``x``."""
    residual_sum_squares = F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x)
    return F.sqrt(
        F.try_divide(F.greatest(residual_sum_squares, F.lit(0.0)), F.regr_count(y, x))
    )

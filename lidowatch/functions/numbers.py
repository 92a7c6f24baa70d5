"""Numeric parsing and deterministic arithmetic that does not depend on row order."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Data loggers use large sentinels such as 9.9e37 for missing values. Real measurements are far below this limit.
MAGNITUDE_LIMIT = 1e12

DECIMAL_TYPE = "decimal(38,16)"
# Larger doubles have almost no fractional precision, and summing them could overflow the decimal type.
_DECIMAL_MAGNITUDE_LIMIT = 1e15

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double.

    Return null for invalid input such as ``--``, ``NaN``, ``1,25`` or ``2f``.
    """
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < MAGNITUDE_LIMIT), number
    )


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null. JSON numbers such as ``1e999`` are parsed as infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def decimal_places(text: Column) -> Column:
    """Count the decimal places needed to represent the number in ``text``: 1 for ``12.50``, 0 for ``1e3``.

    This works on the string because a double cannot distinguish 1 from 1.00000000000000000001.
    """
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    trimmed_length = F.length(F.rtrim(digits, F.lit("0")))
    fraction_length = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.zeroifnull(
        F.regexp_substr(text, F.lit(r"(?<=[eE])[+-]?[0-9]+")).try_cast("double")
    )
    places = fraction_length - (F.length(digits) - trimmed_length) - exponent
    return F.when((trimmed_length > 0) & (places > 0), places).otherwise(0)


def is_integral(text: Column) -> Column:
    """Return whether the number in ``text`` is an integer, regardless of notation (``140.0``, ``1e3``)."""
    return ~text.rlike("[.eE]") | (decimal_places(text) == 0)


def to_integer_or_null(number: Column, data_type: str) -> Column:
    """Cast a double to an integer type. Return null if it has a fractional part or overflows."""
    return F.when(F.rint(number) == number, number.try_cast(data_type))


def _to_column(measure: Column | str) -> Column:
    return F.col(measure) if isinstance(measure, str) else measure


def to_decimal(number: Column | str) -> Column:
    """Cast a double's printed value to a decimal with scale 16, so 0.1 + 0.2 is 0.3 under any partitioning.

    Only use this for values known to be small, such as ``parse_number`` output. The functions below accept any double.
    """
    return _to_column(number).cast(DECIMAL_TYPE)


def split_by_magnitude(measure: Column | str) -> tuple[Column, Column]:
    """Return ``(decimal, null)`` for a double below the decimal magnitude limit, otherwise ``(null, double)``."""
    exceeds_limit = F.abs(measure) >= _DECIMAL_MAGNITUDE_LIMIT
    return F.when(~exceeds_limit, to_decimal(measure)), F.when(
        exceeds_limit, _to_column(measure)
    )


def combine_partial_sums(
    decimal_part: Column, double_part: Column, places: int | None = None
) -> Column:
    """Combine the sums of both ``split_by_magnitude`` parts as a double, rounding half to even if ``places`` is set."""
    total = (
        decimal_part.cast("double")
        if places is None
        else round_decimal(decimal_part, places)
    )
    return F.coalesce(total + F.zeroifnull(double_part), double_part)


def decimal_sum(measure: Column | str, places: int | None = None) -> Column:
    """Aggregate function: sum a measure using decimal arithmetic and return a double."""
    return combine_partial_sums(*map(F.sum, split_by_magnitude(measure)), places)


def decimal_mean(measure: Column | str, window: WindowSpec) -> Column:
    """Average a measure over a window using decimal arithmetic, so equal means compare equal. Return a double."""
    count = F.count(measure).over(window)
    return combine_partial_sums(
        *[
            F.try_divide(F.sum(part).over(window), count)
            for part in split_by_magnitude(measure)
        ]
    )


def decimal_difference(left: Column | str, right: Column | str) -> Column:
    """Compute ``left - right`` using decimal arithmetic, so equal differences compare equal. Return a double."""
    return F.coalesce(
        (split_by_magnitude(left)[0] - split_by_magnitude(right)[0]).cast("double"),
        _to_column(left) - _to_column(right),
    )


def round_decimal(value: Column, places: int) -> Column:
    """Round half to even based on the decimal representation: 0.15 and 0.25 both round to 0.2."""
    return F.bround(value, places).cast("double")


def round_binary(value: Column, places: int) -> Column:
    """Round a double based on its exact binary value: 0.15 is stored just below the midpoint and rounds to 0.1."""
    return F.call_function("format_number", value, F.lit("0." + "0" * places)).try_cast(
        "double"
    )

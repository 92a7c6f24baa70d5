"""Convert weather measures to their published units and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidowatch.functions.numbers import round_binary

# Dutch compass points, clockwise from north: O is east and Z is south.
COMPASS_POINTS = ("N", "NO", "O", "ZO", "Z", "ZW", "W", "NW")


def to_compass_point(degrees: Column, points: Sequence[str] = COMPASS_POINTS) -> Column:
    """Map any angle to the nearest compass point, rounding ties to the even sector. Return "" if it is missing."""
    sector = F.pmod(
        F.rint(degrees.try_cast("double") / (360 / len(points))), F.lit(len(points))
    )
    return F.coalesce(F.get(F.lit(list(points)), sector.try_cast("int")), F.lit(""))


def observed_sunshine_hours(seconds: Column) -> Column:
    """Convert observed sunshine to hours, rounded to two decimal places. Zero stays 0."""
    return round_binary(seconds / 3600, 2)


def forecast_sunshine_hours(seconds: Column) -> Column:
    """Convert forecast sunshine to hours, rounded to one decimal place. Zero seconds becomes null."""
    return F.when(seconds != 0, round_binary(seconds / 3600, 1))

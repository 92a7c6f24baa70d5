"""Small helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_tail(array: Column) -> Column:
    """Return all elements after the first. An empty array stays empty."""
    return F.slice(array, 2, F.array_size(array))


def has_null(array: Column) -> Column:
    """Return whether the array contains a null element."""
    return F.exists(array, lambda element: element.isNull())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)

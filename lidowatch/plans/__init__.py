"""End-to-end jobs and reports: functions that take a SparkSession and a data directory and return a DataFrame.

Reports are read-only. Jobs also take an ``output_dir``, commit their tables there (see ``sinks.store``) and
resume from it when rerun; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a plan is its DuckDB reference query, and the tests compare the two results.
"""

from collections.abc import Callable
from datetime import date
from typing import TypeVar

# Used when a plan is called without a run date. The system clock is never read, so runs are reproducible.
DEFAULT_RUN_DATE = date(2026, 10, 31)

_Function = TypeVar("_Function", bound=Callable)


def plan(function: _Function) -> _Function:
    """Mark a function as a job or report exposed by the CLI, without wrapping it."""
    function.is_plan = True
    return function

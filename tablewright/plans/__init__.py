"""Job definitions. Each job takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables, models or reports also take an ``output_dir``.
"""

from collections.abc import Callable
from typing import TypeVar

Function = TypeVar("Function", bound=Callable)


def job(function: Function) -> Function:
    """Mark a function as a job that the CLI can list and run, without wrapping it."""
    function.is_job = True
    return function

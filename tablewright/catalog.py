"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all functions marked as jobs under ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: member
                for name, member in members
                if getattr(member, "is_job", False)
            }
    return dict(sorted(jobs.items(), key=lambda entry: (entry[1].__module__, entry[0])))

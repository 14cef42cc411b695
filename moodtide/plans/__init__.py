"""Predefined jobs that run on a directory of input tables.

Every plan is a function that takes ``(spark, data_dir)`` and keyword options and returns a DataFrame. Plans that
write data also take a ``work_dir``; the input directory is read-only. To read some tables from a post store or a
database, pass ``inputs.Sources`` instead of the directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from moodtide.plans import (
    audience,
    monitoring,
    reports,
    searches,
    store,
    streams,
    trends,
)

PLAN_MODULES = (reports, monitoring, store, trends, audience, searches, streams)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taxolink.plans import (
    evaluation,
    hierarchy,
    ingest,
    jobs,
    learning,
    matching,
    predictions,
    quality,
    records,
    streams,
)

_PLAN_MODULES = (
    jobs,
    ingest,
    quality,
    matching,
    predictions,
    evaluation,
    hierarchy,
    learning,
    records,
    streams,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }

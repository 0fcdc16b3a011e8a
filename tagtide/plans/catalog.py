"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    archiving,
    authors,
    consuming,
    dashboard,
    hashtags,
    indexing,
    learning,
    messages,
    monitoring,
    publishing,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    publishing,
    messages,
    consuming,
    windows,
    indexing,
    archiving,
    monitoring,
    hashtags,
    authors,
    dashboard,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from askmill.plans import (
    answers,
    archive,
    collection,
    dataset,
    habits,
    models,
    snapshots,
    tags,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            snapshots,
            dataset,
            archive,
            tags,
            answers,
            habits,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

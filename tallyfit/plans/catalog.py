"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans import artists, comments, embeddings, estimators, prices, strength


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that accept ``sf_dir``, keyed by name."""
    return {
        name: function
        for module in (prices, artists, comments, strength, embeddings, estimators)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }

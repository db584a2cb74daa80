"""Registry of the predefined queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quadra.queries import (
    evaluation,
    features,
    files,
    listings,
    market,
    panels,
    refresh,
    streams,
    training,
)

QUERY_MODULES = (
    panels,
    listings,
    files,
    market,
    features,
    training,
    evaluation,
    refresh,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

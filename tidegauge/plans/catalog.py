"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans import (
    calendar,
    corpus,
    drift,
    enrichment,
    evaluation,
    features,
    models,
    quantiles,
    sparse,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    features,
    quantiles,
    drift,
    calendar,
    sparse,
    models,
    evaluation,
    enrichment,
    corpus,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_descriptions() -> dict[str, str]:
    """Return the first line of each named query's docstring, keyed by query name."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_named_queries().items()
    }

"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

The directory contains one `<table>.parquet` per table in `sensepick.sources.tables`. Queries that
write intermediate data use a fresh scratch location. `sql/` contains the equivalent plain SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensepick.plans import corpus, indexing, links, topics, traffic


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (corpus, indexing, links, topics, traffic)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

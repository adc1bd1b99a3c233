"""Built-in queries over a data directory that stores tables as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
outputs to scratch space; use the CLI or `rentlens.plans` to persist them. Each module has a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.queries import (
    cleaning,
    extraction,
    market,
    models,
    quality,
    releases,
    streams,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in (extraction, cleaning, quality, releases, market, streams, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

"""Look up and run the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    curation,
    graphs,
    histories,
    ingestion,
    knowledge,
    profiling,
    recommenders,
    retrieval,
    splitting,
    streams,
)
from footfall.sources.tables import write_table

MODULES = (
    curation,
    splitting,
    ingestion,
    profiling,
    graphs,
    histories,
    retrieval,
    recommenders,
    knowledge,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def store_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a query on the Parquet tables in ``data_dir`` and write it to ``output_dir/name``."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return write_table(queries[name](spark, data_dir), output_dir, name)

"""Named queries over a directory of input tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write output use
a new directory under `spark.checkpoint.dir`; call the functions in `meterlens.jobs` to choose the
directory. The `*_sql` modules hold equivalent DuckDB SQL queries, which the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "sheets",
    "exploration",
    "preparation",
    "modelling",
    "operations",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

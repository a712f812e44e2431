"""Ready-made queries: functions of a session and a folder that holds the input tables as Parquet.

Each wires those tables to an operator, job, stream or model. Jobs work on copies in a new lake in
the shared folder, so the input is never changed. Beside each module, ``<module>_sql`` states the
same results independently as DuckDB SQL, which the tests compare them with.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "nightly",
    "source",
    "records",
    "counts",
    "storage",
    "audit",
    "availability",
    "rain",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Every ready-made query by name: the public functions that the topic modules define."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries

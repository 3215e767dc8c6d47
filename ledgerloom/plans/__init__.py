"""Ready-to-run queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries that stand for a job run it in a new warehouse in the shared folder, and return what it
stored; the input folder is only read. Beside each module, ``<module>_sql`` states its results in
plain DuckDB SQL, against which the tests compare them.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "pricing",
    "change_feed",
    "portfolios",
    "leaderboards",
    "governance",
    "accounting",
    "markets",
    "investing",
    "community",
    "models",
    "replays",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name: the public functions of the modules in ``TOPICS``."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import (
    categories,
    cleaning,
    ingest,
    landing,
    media,
    models,
    serving,
    streams,
    tags,
    trends,
    upkeep,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


_QUERY_MODULES = (
    ingest,
    landing,
    cleaning,
    serving,
    upkeep,
    categories,
    trends,
    tags,
    media,
    streams,
    models,
)

QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

"""Registry of query functions, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from viewtide.queries import (
    broadcasts,
    dashboard,
    estimates,
    games,
    ingest,
    models,
    quality,
    refreshes,
    streamers,
    streams,
    trends,
    views,
)

TOPICS = (
    ingest,
    refreshes,
    views,
    dashboard,
    quality,
    trends,
    games,
    broadcasts,
    streamers,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

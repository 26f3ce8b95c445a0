"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.queries import (
    accounts,
    audience,
    behaviour,
    dimensions,
    events,
    learning,
    listeners,
    music,
    plays,
    quality,
    responses,
    similarity,
    streams,
    synthetic,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    plays,
    dimensions,
    events,
    synthetic,
    responses,
    accounts,
    quality,
    listeners,
    music,
    audience,
    behaviour,
    similarity,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

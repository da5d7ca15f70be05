"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from branchvoice.queries import (
    cleaning,
    estimates,
    files,
    history,
    pages,
    quality,
    reports,
    sentiment,
    staging,
    streams,
    topics,
    warehouse,
)

QUERY_MODULES = (
    pages,
    files,
    cleaning,
    staging,
    sentiment,
    topics,
    warehouse,
    quality,
    reports,
    history,
    estimates,
    streams,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of the predefined queries, keyed by name."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimloom.queries import (
    analysis,
    cleaning,
    loads,
    models,
    publishing,
    quality,
    streams,
    warehouse,
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in (
        cleaning,
        quality,
        warehouse,
        analysis,
        loads,
        publishing,
        streams,
        models,
    )
    for name, query in discover_queries(module).items()
}

"""Registry of :mod:`remitscope.queries` entry points, indexed by topic and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from remitscope.queries import (
    audit,
    enforcement,
    learning,
    loading,
    maintenance,
    markets,
    model,
    reports,
    staging,
    streams,
)

_MODULES = (
    loading,
    staging,
    model,
    reports,
    audit,
    markets,
    enforcement,
    maintenance,
    streams,
    learning,
)

TOPICS: dict[str, dict[str, Callable[..., DataFrame]]] = {
    module.__name__.rpartition(".")[2]: {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
    for module in _MODULES
}
QUERIES = {name: query for topic in TOPICS.values() for name, query in topic.items()}

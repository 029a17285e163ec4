"""Registry that maps query names to functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmetrics.queries import (
    audits,
    cleaning,
    estimates,
    jobs,
    movies,
    network,
    similarity,
    streams,
    tags,
    trends,
    upserts,
)

_QUERY_MODULES = (
    jobs,
    cleaning,
    movies,
    tags,
    trends,
    audits,
    upserts,
    streams,
    similarity,
    estimates,
    network,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

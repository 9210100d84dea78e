"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from priceloom.queries import (
    advertising,
    daily,
    facts,
    ledgers,
    modeling,
    planning,
    pricing,
    quality,
    serving,
    streams,
    workspace,
)

MODULES = (
    facts,
    pricing,
    workspace,
    advertising,
    ledgers,
    serving,
    daily,
    planning,
    quality,
    streams,
    modeling,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

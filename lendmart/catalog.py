"""Registry of runnable queries and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmart.plans import (
    builds,
    credit,
    economy,
    files,
    merges,
    portfolio,
    quality,
    sheets,
    statistics,
)
from lendmart.streaming import deliveries, loans

_MODULES = (
    builds,
    merges,
    files,
    sheets,
    statistics,
    portfolio,
    credit,
    economy,
    quality,
    deliveries,
    loans,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}

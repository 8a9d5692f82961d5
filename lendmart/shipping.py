"""Serialize the Python helpers that run inside tasks, so they need not be installed on the executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so executors can run their functions without importing them."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])

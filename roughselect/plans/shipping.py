"""Support for running library code on executors that do not have the package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle the named modules by value, so their code is shipped with every task that uses it."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])

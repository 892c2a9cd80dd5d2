"""Serialization support for functions that run in Python workers on the executors."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Modules pickled by value reference their imports, including this module, so register it too.
register_module_by_value(__name__)

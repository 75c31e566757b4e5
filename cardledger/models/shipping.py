"""Serialization of the NumPy helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are serialized with the tasks that call them.

    Executors then need NumPy and pandas installed, but not this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

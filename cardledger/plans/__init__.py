"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write tables use scratch storage and return the written data. To persist the tables,
call the underlying jobs with your own output paths.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans import (
    audits,
    history,
    ingestion,
    modelling,
    prices,
    searches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (ingestion, history, audits, prices, searches, modelling, streams)
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }

"""General-purpose helpers for column expressions."""

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Force ``expr`` to be evaluated once per row; pass the result directly to ``withColumn``.

    Catalyst inlines a regular column's expression into every filter that references it. A
    generator acts as an optimization barrier, and exploding one element preserves the rows.
    """
    return F.explode(F.array(expr))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` within a single expression."""
    return F.transform(F.array(value), body)[0]


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null, in a form that supports Parquet pushdown."""
    return functools.reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return functools.reduce(operator.add, terms)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent aggregate checksum, sensitive to row content and duplicates."""
    hash_inputs = [part for column in columns for part in (column, F.isnull(column))]
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def whole(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the full partition, so both windows share one sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

"""Arithmetic on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def total(values: Column, map_fn: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``map_fn`` to each element and return the sum as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + map_fn(x))

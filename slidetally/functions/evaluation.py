"""Helpers that make Spark evaluate an expensive expression, such as a parse, once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression, for use in ``select`` or ``withColumn``.

    Predicate pushdown copies an ordinary derived column's expression into any filter on it.
    A filter on a generator's output is not pushed below the generator.
    """
    return explode(array(value))

"""Small combinators for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def count_true(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by copying the expression, but not below a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches or inside array
    functions, so an expensive expression would otherwise be recomputed for each reference.
    """
    return F.transform(F.array(value), body)[0]

"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def coalesce_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive expression.

    Spark pushes a filter through a projection by inlining the projected expressions, but not
    through a generator. A `select` can contain only one such column.
    """
    return explode(array(expression))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def built_once(
    build: Callable[[ColumnOrName], Column],
) -> Callable[[ColumnOrName], Column]:
    """Memoize a large expression by column name, since building it takes hundreds of JVM calls."""
    cached_build = cache(build)
    return wraps(build)(
        lambda column: (cached_build if isinstance(column, str) else build)(column)
    )

"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[Column]) -> Column:
    """Check whether all columns are non-null. Empty strings and empty structs count as non-null."""
    return reduce(and_, (column.isNotNull() for column in columns))


def collect_in_order(position_column: str, value: Column) -> Column:
    """Collect a group's values into an array sorted by ascending position, skipping rows with a null position."""
    indexed_value = F.when(
        F.col(position_column).isNotNull(),
        F.struct(position_column, value.alias("value")),
    )
    return F.sort_array(F.collect_list(indexed_value))["value"]


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression so that downstream filters and projections do not re-evaluate it.

    Predicate pushdown inlines the expressions that a filter depends on. Spark cannot do that
    through an ``explode``, even of a single-element array.
    """
    return F.explode(F.array(expression))

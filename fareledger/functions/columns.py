"""Helpers for column references, aliases and predicates."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in names)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_match(conditions: Mapping[str | int, Column], otherwise: str | int) -> Column:
    """Return the key of the first true condition, or `otherwise` if none matches."""
    (key, condition), *remaining = conditions.items()
    result = F.when(condition, key)
    for key, condition in remaining:
        result = result.when(condition, key)
    return result.otherwise(otherwise)


def array_literal(values: Iterable[int] | Iterable[float]) -> Column:
    """Build an array literal from one JSON string, since `lit` makes a JVM call per element."""
    values = list(values)
    element_type = (
        "int" if all(isinstance(value, int) for value in values) else "double"
    )
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to avoid re-evaluating it.

    The optimizer would otherwise inline it into every downstream filter that references it.
    """
    return F.explode(F.array(expr))

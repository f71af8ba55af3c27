"""Helpers for functions that accept column names or Column expressions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
Key = str | Sequence[str]


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def key_names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def as_struct(*columns: ColumnLike) -> Column:
    """Build a struct for field-by-field comparison. Nulls sort first and compare equal."""
    return F.struct(
        *(as_column(column).alias(f"f{i}") for i, column in enumerate(columns))
    )


def is_distinct_from(left: ColumnLike, right: ColumnLike) -> Column:
    """Test null-safe inequality (SQL `IS DISTINCT FROM`). The result is never null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def null_safe_join_condition(key: Key, prefix: str) -> Column:
    """Build a null-safe equi-join condition between key columns and their prefixed counterparts.

    Each pair must have the same type. Hashes are compared first, as they sort much faster than IDs.
    """
    names = key_names(key)
    same_hash = F.xxhash64(*names) == F.xxhash64(*(prefix + name for name in names))
    key_conditions = (F.col(name).eqNullSafe(F.col(prefix + name)) for name in names)
    return reduce(operator.and_, key_conditions, same_hash)


def prefix_key_columns(key: Key, prefix: str) -> list[Column]:
    return [F.col(name).alias(prefix + name) for name in key_names(key)]

"""Ordered window functions that stay parallel under data skew.

A standard window sends all rows of a key to one task. `with_window_columns` does that only for
non-skewed keys. It range-partitions each heavy key into slices, evaluates the window within each
slice, and adjusts the results for the other slices using one summary row per slice. Both paths
produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changeledger.functions.columns import (
    ColumnLike,
    Key,
    as_struct,
    key_names,
    alias_columns,
)
from changeledger.operators.skew import (
    SLICE,
    TIE_BREAKER,
    HeavyKeys,
    assign_slices,
    find_heavy_keys,
    is_heavy,
)

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be evaluated per slice and then merged."""

    within: Callable[[WindowSpec], Column]
    """Evaluate the function over the rows of one key or one slice."""
    summary: Callable[[Column], Column]
    """Compute the partial aggregate that other slices need, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the value a slice inherits from its key's ordered slice summaries."""
    merge: Callable[[Column, Column], Column]
    """Combine the slice-local and inherited values into the final result."""


def with_window_columns(
    rows: DataFrame,
    key: Key,
    order: Sequence[ColumnLike],
    heavy: HeavyKeys | None = None,
    **values: SliceableWindowFunction,
) -> DataFrame:
    """Add one window column per keyword, partitioned by `key` and sorted ascending by `order`.

    Nulls sort first. If `heavy` is omitted, a sampling job runs eagerly to detect heavy keys.
    Pass it to reuse one sampling job across several steps, which then also share a shuffle.
    """
    key = key_names(key)
    heavy = find_heavy_keys(rows, key) if heavy is None else heavy
    window = Window.partitionBy(*key).orderBy(*order)
    window_cols = {name: window_fn.within(window) for name, window_fn in values.items()}
    if not heavy:
        return rows.withColumns(window_cols)
    is_heavy_key = is_heavy(key, heavy)
    light_df = rows.filter(~is_heavy_key).withColumns(window_cols)
    sliced_df = assign_slices(rows.filter(is_heavy_key), key, order)
    heavy_df = _evaluate_sliced_windows(
        sliced_df, key, [*order, TIE_BREAKER], values
    ).select(light_df.columns)
    # Repeating the filter lets the optimizer prune this branch from a later step's light-key path.
    return light_df.unionByName(heavy_df.filter(is_heavy_key))


def previous(*columns: ColumnLike) -> SliceableWindowFunction:
    """Return a struct of `columns` from the previous row, or null on a key's first row."""
    row = F.struct(*columns)
    return SliceableWindowFunction(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda last_row, slices: F.lag(last_row).over(slices),
        merge=F.coalesce,
    )


def lead_struct(*columns: ColumnLike) -> SliceableWindowFunction:
    """Return a struct of `columns` from the next row, or null on a key's last row."""
    row = F.struct(*columns)
    return SliceableWindowFunction(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        across=lambda first_row, slices: F.lead(first_row).over(slices),
        merge=F.coalesce,
    )


def position() -> SliceableWindowFunction:
    """Return the 1-based row number within the key, as a bigint."""
    return SliceableWindowFunction(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        across=_sum_preceding_slices,
        merge=_null_safe_add,
    )


def running_sum(column: ColumnLike) -> SliceableWindowFunction:
    """Return the cumulative sum of `column` up to and including the current row."""
    return SliceableWindowFunction(
        within=lambda window: F.sum(column).over(window.rowsBetween(_START, _HERE)),
        summary=lambda _: F.sum(column),
        across=_sum_preceding_slices,
        merge=_null_safe_add,
    )


def last_non_null(column: ColumnLike) -> SliceableWindowFunction:
    """Forward-fill `column` with its last non-null value up to and including the current row."""
    return SliceableWindowFunction(
        within=lambda window: F.last(column, True).over(
            window.rowsBetween(_START, _HERE)
        ),
        summary=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        across=lambda last_value, slices: F.last(last_value, True).over(
            slices.rowsBetween(_START, -1)
        ),
        merge=F.coalesce,
    )


def key_total(column: ColumnLike) -> SliceableWindowFunction:
    """Return the sum of `column` over all rows of the key."""
    return SliceableWindowFunction(
        within=lambda window: F.sum(column).over(window.rowsBetween(_START, _END)),
        summary=lambda _: F.sum(column),
        across=lambda subtotal, slices: F.sum(subtotal).over(
            slices.rowsBetween(_START, _END)
        ),
        merge=_use_inherited,
    )


def last_row_value(column: ColumnLike) -> SliceableWindowFunction:
    """Return the value of `column` on the key's last row."""
    return SliceableWindowFunction(
        within=lambda window: F.last(column).over(window.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.max_by(column, sort_key),
        across=lambda last_value, slices: F.last(last_value).over(
            slices.rowsBetween(_START, _END)
        ),
        merge=_use_inherited,
    )


def _evaluate_sliced_windows(
    sliced_df: DataFrame,
    key: list[str],
    order: list[ColumnLike],
    values: dict[str, SliceableWindowFunction],
) -> DataFrame:
    # Wrapping the key in a struct makes the join null-safe and lets it reuse the window's shuffle.
    sliced_df = sliced_df.withColumn("_key", F.struct(*key))
    partition_cols = [SLICE, "_key"]
    local_window = Window.partitionBy(partition_cols).orderBy(*order)
    summary_window = Window.partitionBy("_key").orderBy(SLICE)

    local_cols = {}
    summary_cols = {}
    inherited_cols = {}
    merged_cols = {}
    for name, window_fn in values.items():
        inherited_name = f"_inherited_{name}"
        local_cols[name] = window_fn.within(local_window)
        summary_cols[inherited_name] = window_fn.summary(as_struct(*order))
        inherited_cols[inherited_name] = window_fn.across(
            F.col(inherited_name), summary_window
        )
        merged_cols[name] = window_fn.merge(F.col(name), F.col(inherited_name))

    slice_summaries = (
        sliced_df.groupBy(partition_cols)
        .agg(*alias_columns(**summary_cols))
        .withColumns(inherited_cols)
    )
    return (
        sliced_df.withColumns(local_cols)
        .join(slice_summaries, partition_cols)
        .withColumns(merged_cols)
    )


def _sum_preceding_slices(subtotal: Column, slices: WindowSpec) -> Column:
    return F.sum(subtotal).over(slices.rowsBetween(_START, -1))


def _null_safe_add(local: Column, inherited: Column) -> Column:
    return F.coalesce(local + inherited, local, inherited)


def _use_inherited(_local: Column, inherited: Column) -> Column:
    return inherited

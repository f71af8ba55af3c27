"""Derive current state, version history and validity intervals from a CDC feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.feeds import DELETED_AT, EXTRACTED_AT, LSN, UPDATED_AT
from changeledger.functions.clocks import (
    EXTRACTION_ORDER,
    SOURCE_ORDER,
    has_updated_at,
    is_tombstone,
)
from changeledger.functions.columns import (
    ColumnLike,
    Key,
    is_distinct_from,
    key_names,
    alias_columns,
)
from changeledger.operators.sequences import (
    with_window_columns,
    last_row_value,
    lead_struct,
    position,
    previous,
)
from changeledger.operators.skew import HeavyKeys, find_heavy_keys


def aggregate_by_key(rows: DataFrame, key: Key, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key; intended for the sort-based `greatest_row` and `least_row`."""
    grouped = rows.groupBy(_sort_prefix(key).alias("_prefix"), *key_names(key))
    return grouped.agg(*alias_columns(**aggregates)).drop("_prefix")


def greatest_row(
    columns: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    condition: Column | None = None,
) -> Column:
    """Aggregate to a struct of `columns` from the last matching row by `order_by`, or null."""
    return F.max_by(F.struct(*columns), _rank(order_by, condition))


def least_row(
    columns: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    condition: Column | None = None,
) -> Column:
    """Aggregate to a struct of `columns` from the first matching row by `order_by`, or null."""
    return F.min_by(F.struct(*columns), _rank(order_by, condition))


def current(rows: DataFrame, key: Key, joined_by_key: bool = False) -> DataFrame:
    """Return each key's most recently extracted version, with all columns plus `is_deleted`.

    Spark plans this as a top-1 limit on both sides of the shuffle, so each input task emits at
    most one row per key, and columns unused downstream are pruned.
    `joined_by_key` skips the sort optimization so that a downstream join on the key needs no shuffle.
    """
    prefix = [] if joined_by_key else [_sort_prefix(key)]
    recency_window = Window.partitionBy(*prefix, *key_names(key)).orderBy(
        *map(F.desc, EXTRACTION_ORDER.order(rows))
    )
    return (
        rows.withColumn("_recency", F.row_number().over(recency_window))
        .filter("_recency = 1")
        .drop("_recency")
        .withColumn("is_deleted", is_tombstone())
    )


def with_current_timestamps(rows: DataFrame, key: Key) -> DataFrame:
    """Add a `current` struct with the extraction and update times of the key's current version."""
    timestamp_columns = [EXTRACTED_AT, UPDATED_AT]
    return with_window_columns(
        rows,
        key,
        timestamp_columns,
        current=last_row_value(F.struct(*timestamp_columns)),
    )


def first_deliveries(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate source changes by key and LSN, keeping the earliest extracted row."""
    value_columns = [name for name in rows.columns if name not in (key, LSN)]
    earliest_df = aggregate_by_key(
        rows, [key, LSN], first=least_row(value_columns, [EXTRACTED_AT])
    )
    return earliest_df.select(key, LSN, "first.*").select(rows.columns)


def history(
    rows: DataFrame, key: str, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Return every version with its version number, validity interval and deletion flags.

    `version_number` follows extraction order, while `valid_from` and `valid_to` use source time,
    so the highest version may not be the open interval. `is_deleted` applies to the version itself
    and `entity_is_deleted` to the key's current version.
    """
    heavy_keys = find_heavy_keys(rows, key) if heavy_keys is None else heavy_keys
    numbered_df = with_window_columns(
        rows.withColumns(
            {"valid_from": F.col(UPDATED_AT), "is_deleted": is_tombstone()}
        ),
        key,
        EXTRACTION_ORDER.order(rows),
        heavy_keys,
        version_number=position(),
        entity_is_deleted=last_row_value("is_deleted"),
    )
    order_by = [F.isnull("valid_from"), "valid_from", "version_number"]
    return close_intervals(numbered_df, key, order_by, heavy_keys)


def close_intervals(
    rows: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    heavy_keys: HeavyKeys | None = None,
    number_as: str | None = None,
) -> DataFrame:
    """Set `valid_to` to the key's next `valid_from`; optionally add a row number as `number_as`."""
    numbering = {number_as: position()} if number_as else {}
    windowed_df = with_window_columns(
        rows, key, order_by, heavy_keys, _next=lead_struct("valid_from"), **numbering
    )
    return windowed_df.withColumn("valid_to", F.col("_next.valid_from")).drop("_next")


def intervals(
    rows: DataFrame, key: str, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Return the versions with a non-empty source-time interval [`valid_from`, `valid_to`).

    Versions without an update timestamp are dropped. On a timestamp tie, only the last is kept.
    """
    timestamped_df = rows.filter(has_updated_at()).withColumns(
        {"valid_from": F.col(UPDATED_AT), "is_deleted": is_tombstone()}
    )
    intervals_df = close_intervals(
        timestamped_df, key, SOURCE_ORDER.order(rows), heavy_keys
    )
    return intervals_df.filter(is_distinct_from("valid_from", "valid_to"))


def get_state_changes(
    rows: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    state_columns: Sequence[str],
    heavy_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Keep the first row of each run of equal `state_columns`; `previous` holds the prior state."""
    windowed_df = with_window_columns(
        rows, key, order_by, heavy_keys, previous=previous(*state_columns)
    )
    return windowed_df.filter(is_distinct_from(F.struct(*state_columns), "previous"))


def compact_history(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return one numbered SCD Type 2 row per period of unchanged `fields` and `is_deleted`."""
    heavy_keys = find_heavy_keys(rows, key)
    intervals_df = intervals(
        select_with_cdc_metadata(rows, key, *fields), key, heavy_keys
    )
    changes_df = get_state_changes(
        intervals_df, key, ["valid_from"], [*fields, "is_deleted"], heavy_keys
    )
    compacted_df = close_intervals(
        changes_df, key, ["valid_from"], heavy_keys, number_as="version_number"
    )
    return compacted_df.select(
        key, *fields, "valid_from", "valid_to", "version_number", "is_deleted"
    )


def select_with_cdc_metadata(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the CDC metadata needed to order versions and detect tombstones."""
    return rows.select(
        *dict.fromkeys([*columns, *SOURCE_ORDER.order(rows), DELETED_AT])
    )


def _rank(order_by: Sequence[ColumnLike], condition: Column | None) -> Column:
    return (
        F.struct(*order_by)
        if condition is None
        else F.when(condition, F.struct(*order_by))
    )


def _sort_prefix(key: Key) -> Column:
    # Spark's sort compares an eight-byte prefix of the first column before comparing full rows.
    # Business keys usually share that prefix, so hash them to make it selective.
    return F.xxhash64(*key_names(key))

"""Merge batches of versions into stored tables.

Each merge writes and returns only the changed rows. Merges are idempotent, so replaying a batch
writes nothing, and downstream steps can process just the returned keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.feeds import TIME, UPDATED_AT
from changeledger.functions.columns import (
    Key,
    as_struct,
    is_distinct_from,
    key_names,
    prefix_key_columns,
    null_safe_join_condition,
)
from changeledger.operators.changes import explode_changes
from changeledger.operators.versions import current
from changeledger.runtime import materialize
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Tables


@dataclass(frozen=True)
class SnapshotResult:
    """Materialized outputs of a snapshot run, which can be reused without recomputation."""

    latest: DataFrame
    """The current version of each input key, whether or not it opened a new snapshot row."""
    opened: DataFrame


def merge_rows(
    tables: Tables,
    table_name: str,
    source_df: DataFrame,
    key: Key,
    greatest: Sequence[str] = (),
    least: Sequence[str] = (),
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source_df`, which has one row per non-null key, and return the rows written.

    A source row replaces the entire stored row if it sorts higher on the `greatest` columns or
    lower on the `least` columns, with nulls lowest. Either way, each column in `earliest` keeps the
    smaller non-null value of the two. The result is independent of batch order.
    """
    if table_name not in tables:
        return tables.upsert(table_name, source_df, key)

    def build_sort_key(columns: Sequence[str], prefix: str = "") -> Column:
        return as_struct(*(prefix + column for column in columns))

    key, source_df = key_names(key), materialize(source_df)
    stored_df = tables.read(
        table_name, keys=KeySet(source_df, key[0], distinct=len(key) == 1)
    )
    use_source = F.isnull("_stored")
    if greatest:
        use_source |= build_sort_key(greatest) > build_sort_key(greatest, "_stored.")
    if least:
        use_source |= build_sort_key(least) < build_sort_key(least, "_stored.")

    if not earliest:
        # Stored rows are replaced entirely, so only their ordering columns need to be read.
        joined = _join_stored_rows(source_df, stored_df, key, [*greatest, *least])
        return tables.upsert(table_name, joined.filter(use_source).drop("_stored"), key)

    value_cols = [column for column in source_df.columns if column not in key]
    merged_cols = {
        c: F.when(use_source, F.col(c)).otherwise(F.col(f"_stored.{c}"))
        for c in value_cols
    }
    is_changed = use_source
    for column in earliest:
        merged_cols[column] = F.least(column, f"_stored.{column}")
        is_changed = is_changed | is_distinct_from(
            merged_cols[column], f"_stored.{column}"
        )
    changed_df = _join_stored_rows(source_df, stored_df, key, value_cols).filter(
        is_changed
    )
    return tables.upsert(
        table_name, changed_df.withColumns(merged_cols).drop("_stored"), key
    )


def get_changed_rows(source_df: DataFrame, stored_df: DataFrame, key: Key) -> DataFrame:
    """Return source rows that are new or differ from `stored_df`. Both must be unique on `key`."""
    key = key_names(key)
    value_cols = [column for column in source_df.columns if column not in key]
    joined = _join_stored_rows(source_df, stored_df, key, value_cols)
    return joined.filter(is_distinct_from(F.struct(*value_cols), "_stored")).drop(
        "_stored"
    )


def take_snapshot(
    tables: Tables, table_name: str, source_df: DataFrame, key: str, run_number: int
) -> SnapshotResult:
    """Merge the current version of each key in `source_df` into an SCD Type 2 snapshot.

    A version opens a new row if its key is new or its source time is later than that of the key's
    open row, which is then closed. Each snapshot row holds the version plus `is_deleted`,
    `valid_from`, `valid_to` and the `run_number` that opened it.
    """

    def upsert_changes(changes: DataFrame) -> DataFrame:
        return tables.upsert(table_name, changes, [key, "run_number"], "valid_from")

    latest_df = current(source_df, key).withColumns(
        {
            "valid_from": F.col(UPDATED_AT),
            "valid_to": F.lit(None).cast(TIME),
            "run_number": F.lit(run_number),
        }
    )
    if table_name not in tables:
        written_df = upsert_changes(latest_df)
        return SnapshotResult(latest=written_df, opened=written_df)

    latest_df = materialize(latest_df)
    open_rows = tables.read(
        table_name, keys=KeySet(latest_df, key, distinct=True)
    ).filter(F.isnull("valid_to"))
    is_later = as_struct("valid_from") > as_struct("_stored.valid_from")
    new_versions = _join_stored_rows(
        latest_df, open_rows, [key], latest_df.columns
    ).filter(F.isnull("_stored") | is_later)
    closed_row = F.col("_stored").withField("valid_to", F.col("valid_from"))
    changes = explode_changes(new_versions, [closed_row, F.struct(*latest_df.columns)])
    return SnapshotResult(
        latest=latest_df,
        opened=upsert_changes(changes).filter(F.col("run_number") == run_number),
    )


def _join_stored_rows(
    source_df: DataFrame, stored_df: DataFrame, key: list[str], columns: Sequence[str]
) -> DataFrame:
    lookup_df = stored_df.select(
        *prefix_key_columns(key, "_old"), F.struct(*columns).alias("_stored")
    )
    return source_df.join(
        lookup_df, null_safe_join_condition(key, "_old"), "left"
    ).select(*source_df.columns, "_stored")

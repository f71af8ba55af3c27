"""Detect field-level changes between consecutive versions in a single pass.

A feed is shuffled and sorted once to pair each version with the previous one. Each change type is
then a nullable struct on that row, and `explode_changes` turns the non-null ones into rows. A union
of one filter per change type would scan and shuffle the feed once per type.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.feeds import Feed
from changeledger.functions.clocks import SOURCE_ORDER, VersionOrder, is_tombstone
from changeledger.functions.columns import ColumnLike, is_distinct_from, alias_columns
from changeledger.functions.text import to_text
from changeledger.operators.sequences import with_window_columns, previous
from changeledger.operators.skew import HeavyKeys
from changeledger.operators.versions import select_with_cdc_metadata


def with_previous_version(
    df: DataFrame,
    feed: Feed,
    fields: Iterable[str],
    version_order: VersionOrder = SOURCE_ORDER,
    carry: Sequence[str] = (),
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add `valid_from`, `is_deleted` and a `previous` struct that lags both along with `fields`.

    Other business columns are dropped unless listed in `carry`.
    """
    versions = select_with_cdc_metadata(df, feed.key, *carry, *fields).withColumns(
        {"valid_from": F.col(version_order.time), "is_deleted": is_tombstone()}
    )
    previous_version = previous(*fields, "valid_from", "is_deleted")
    return with_window_columns(
        versions,
        feed.key,
        version_order.order_undated_last(df),
        heavy,
        previous=previous_version,
    )


def field_change(
    feed: Feed, field: str, condition: Column, **extra_cols: ColumnLike
) -> Column:
    """Build a change struct of old and new values as text, if they differ and `condition` holds."""
    previous_col = f"previous.{field}"
    field_type = feed.fields[field]
    change = _change_struct(
        field, to_text(previous_col, field_type), to_text(field, field_type), extra_cols
    )
    return F.when(condition & is_distinct_from(field, previous_col), change)


def change_event(name: str, condition: Column, **extra_cols: ColumnLike) -> Column:
    """Build a change struct with null values, for an event such as an insert or a delete."""
    null_string = F.lit(None).cast("string")
    return F.when(condition, _change_struct(name, null_string, null_string, extra_cols))


def was_deleted() -> Column:
    """Return whether this version is a tombstone that does not directly follow another."""
    return F.col("is_deleted") & is_distinct_from("is_deleted", "previous.is_deleted")


def was_restored() -> Column:
    return ~F.col("is_deleted") & F.col("previous.is_deleted")


def explode_changes(
    df: DataFrame, changes: Iterable[Column], *keep_cols: ColumnLike
) -> DataFrame:
    """Return one row per non-null struct in `changes`, with `keep_cols` followed by its fields."""
    return (
        df.withColumn("_emitted", F.explode(F.array(*changes)))
        .filter(F.isnotnull("_emitted"))
        .select(*keep_cols, "_emitted.*")
    )


def _change_struct(
    name: str, before: Column, after: Column, extra_cols: dict[str, ColumnLike]
) -> Column:
    return F.struct(
        *alias_columns(
            changed_field=F.lit(name),
            previous_value=before,
            current_value=after,
            **extra_cols,
        )
    )

"""Append-only history tables for feeds that capture every change.

Versions are valid from their extraction time, so new versions never modify stored rows. Storing
`valid_to` would require updates, so it is derived on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    DELETED_AT,
    EXTRACTED_AT,
    LINES,
    LSN,
    UPDATED_AT,
    Feed,
)
from changeledger.functions.clocks import EXTRACTION_ORDER, is_tombstone
from changeledger.incremental.audit_repair import (
    StoredVersions,
    read_audit_log,
    repair_log,
)
from changeledger.incremental.runs import Arrivals, Run, schedule_runs
from changeledger.operators.sieve import deduplicate_rows
from changeledger.plans import views
from changeledger.plans.marts import AUDIT_LOG
from changeledger.plans.staging import for_each_feed
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds, read_feed, read_feeds
from changeledger.sources.warehouse import INTERMEDIATE, Warehouse


def history_name(feed: Feed) -> str:
    return f"{feed.entity}_history"


def to_history_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Map feed rows to the history schema, with extraction time as `valid_from` and no end time."""
    return rows.select(
        *feed.record_columns,
        UPDATED_AT,
        F.col(EXTRACTED_AT).alias("valid_from"),
        LSN,
        is_tombstone().alias("is_deleted"),
    )


def append_versions(
    tables: Tables, run: Run, feed: Feed, arrivals: Arrivals
) -> DataFrame:
    """Deduplicate the batch, then append and return the versions not yet in the history table."""
    table = history_name(feed)
    dedup_key = [feed.key, "valid_from", LSN]
    versions = deduplicate_rows(to_history_rows(arrivals.batch, feed), dedup_key)
    if arrivals.reopened_days:
        existing = arrivals.reopened(
            tables.read(table, or_empty_like=versions), "valid_from"
        )
        new_versions = versions.join(existing, dedup_key, "left_anti")
        versions = new_versions.select(versions.columns)
    with_run_number = versions.withColumn("run_number", F.lit(run.number))
    return tables.append(table, with_run_number, feed.key, dated_by="valid_from")


def append_all_and_audit(
    tables: Tables, run: Run, arrivals: dict[Feed, Arrivals]
) -> None:
    """Append to each feed's history table and update the audit log for claims and lines.

    The log is ordered by extraction time, so a late-arriving older version appears as a revert.
    """
    raw: RawFeeds = {
        feed: feed_arrivals.visible for feed, feed_arrivals in arrivals.items()
    }
    appended = for_each_feed(
        raw, lambda feed, _: append_versions(tables, run, feed, arrivals[feed])
    )
    storage = StoredVersions(history_name, _to_feed_rows, EXTRACTION_ORDER)
    repair_log(tables, AUDIT_LOG, dict(zip(raw, appended)), storage)


def append_history(
    store: Store, run: Run, rows: DataFrame, feed: Feed, full_rebuild: bool = False
) -> None:
    """Append new versions up to the run's cutoff, or rebuild the history if `full_rebuild`."""

    def process_batch(tables: Tables) -> None:
        if full_rebuild:
            tables.forget(history_name(feed))
            run.forget(tables, feed)
        append_versions(tables, run, feed, run.take_in(tables, feed, rows))

    store.apply(process_batch, run.number)


def publish_scd2_view(
    warehouse: Warehouse, store: Store, feed: Feed, model: str
) -> str:
    """Publish a persistent SCD Type 2 view that adds `valid_to` and `version_number` to a history.

    The view reflects later appends automatically. Its open-ended rows are the current state.
    """
    (history,) = warehouse.follow(store, history_name(feed))
    return warehouse.define_view(
        INTERMEDIATE, model, views.extraction_intervals_sql(history, feed)
    )


def append_and_audit(
    store: Store, run: Run, claims: DataFrame, lines: DataFrame
) -> None:
    """Append to the claim and line histories and update their audit log in one commit."""

    def process_batch(tables: Tables) -> None:
        append_all_and_audit(
            tables, run, run.take_in_all(tables, {CLAIMS: claims, LINES: lines})
        )

    store.apply(process_batch, run.number)


def run_incremental_claim_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append every captured claim version to a history table."""
    store = Store.at(spark, output)
    claims = read_feed(spark, data_dir, CLAIMS)
    for run in schedule_runs():
        append_history(store, run, claims, CLAIMS)
    return store.read(history_name(CLAIMS))


def run_incremental_line_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append line versions and expose their validity intervals through a view."""
    warehouse = Warehouse.at(spark, output)
    lines = read_feed(spark, data_dir, LINES)
    store, (first_run, *remaining_runs) = (
        warehouse.store(history_name(LINES)),
        schedule_runs(),
    )
    append_history(store, first_run, lines, LINES)
    view = publish_scd2_view(warehouse, store, LINES, f"int_{LINES.entity}_intervals")
    for run in remaining_runs:
        append_history(store, run, lines, LINES)
    return spark.table(view)


def run_incremental_history_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally build claim and line histories and an audit log based on extraction time."""
    store = Store.at(spark, output)
    feeds = read_feeds(spark, data_dir, CLAIMS, LINES)
    for run in schedule_runs():
        append_and_audit(store, run, *feeds)
    return read_audit_log(store)


def _to_feed_rows(history: DataFrame) -> DataFrame:
    extracted_at = F.col("valid_from")
    return history.withColumns(
        {
            EXTRACTED_AT: extracted_at,
            DELETED_AT: F.when(F.col("is_deleted"), extracted_at),
        }
    )

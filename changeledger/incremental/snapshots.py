"""Scheduled snapshots that build history for sources that only expose their current state.

A run captures one version per key, so intermediate changes between runs are lost. For feeds that
include every change, `incremental.history` retains the full history.
"""

from pyspark.sql import DataFrame, SparkSession

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    EXTRACTED_AT,
    LINES,
    LSN,
    UPDATED_AT,
    Feed,
)
from changeledger.functions.clocks import is_tombstone
from changeledger.incremental.audit_repair import (
    StoredVersions,
    read_audit_log,
    repair_log,
)
from changeledger.incremental.runs import Arrivals, Run, schedule_runs
from changeledger.operators.merges import SnapshotResult, take_snapshot
from changeledger.operators.versions import first_deliveries
from changeledger.plans import views
from changeledger.plans.marts import AUDIT_LOG
from changeledger.plans.staging import for_each_feed
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import read_feed, read_feeds
from changeledger.sources.warehouse import INTERMEDIATE, Warehouse


def snapshot_name(feed: Feed) -> str:
    return f"snap_{feed.entity}"


def capture_snapshot(
    tables: Tables, run: Run, feed: Feed, arrivals: Arrivals
) -> SnapshotResult:
    """Merge the current version of every key with new rows into the snapshot."""
    rows = arrivals.fresh
    if arrivals.reopened_days:
        # Whether a late-arriving row is the current version depends on the other rows for its key.
        late_keys = KeySet(arrivals.reopened(arrivals.visible), feed.key)
        rows = rows.unionByName(late_keys.select(arrivals.visible))
    return take_snapshot(tables, snapshot_name(feed), rows, feed.key, run.number)


def capture_all_snapshots(
    tables: Tables, run: Run, arrivals: dict[Feed, Arrivals]
) -> dict[Feed, SnapshotResult]:
    """Snapshot each feed."""
    raw_feeds = {
        feed: feed_arrivals.visible for feed, feed_arrivals in arrivals.items()
    }
    results = for_each_feed(
        raw_feeds, lambda feed, _: capture_snapshot(tables, run, feed, arrivals[feed])
    )
    return dict(zip(raw_feeds, results))


def audit_snapshot_changes(tables: Tables, results: dict[Feed, SnapshotResult]) -> None:
    """Update the audit log with the claim and line versions opened by a run."""
    opened_rows = {feed: result.opened for feed, result in results.items()}
    repair_log(tables, AUDIT_LOG, opened_rows, StoredVersions(snapshot_name))


def snapshot_feed(store: Store, run: Run, rows: DataFrame, feed: Feed) -> None:
    """Merge the state of a feed as of the run's cutoff into its stored snapshot."""

    def transaction(tables: Tables) -> None:
        capture_snapshot(tables, run, feed, run.take_in(tables, feed, rows))

    store.apply(transaction, run.number)


def snapshot_and_audit(
    store: Store, run: Run, claims: DataFrame, lines: DataFrame
) -> None:
    """Snapshot claims and lines and add the captured changes to the audit log in one commit."""

    def transaction(tables: Tables) -> None:
        arrivals = run.take_in_all(tables, {CLAIMS: claims, LINES: lines})
        audit_snapshot_changes(tables, capture_all_snapshots(tables, run, arrivals))

    store.apply(transaction, run.number)


def read_snapshot(store: Store, feed: Feed) -> DataFrame:
    return store.read(snapshot_name(feed)).select(
        *feed.record_columns, "valid_from", "valid_to", "is_deleted", "run_number"
    )


def publish_history(warehouse: Warehouse, store: Store, feed: Feed, model: str) -> str:
    """Publish a persistent view over a stored snapshot, using the history model schema."""
    (snapshot,) = warehouse.follow(store, snapshot_name(feed))
    return warehouse.define_view(
        INTERMEDIATE, model, views.snapshot_history_sql(snapshot, feed)
    )


def find_missed_changes(store: Store, rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the deduplicated source changes in `rows` that the stored snapshot never captured.

    These changes were lost between runs and show whether the schedule is frequent enough for audits.
    """
    snapshot_df = store.read(snapshot_name(feed))
    missed_df = first_deliveries(rows, feed.key).join(
        snapshot_df, [feed.key, LSN], "left_anti"
    )
    version_columns = [
        UPDATED_AT,
        EXTRACTED_AT,
        LSN,
        is_tombstone().alias("is_deleted"),
    ]
    return missed_df.select(*feed.record_columns, *version_columns)


def run_claim_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the claims over scheduled runs, closing changed rows and opening new ones."""
    store = Store.at(spark, output)
    claims = read_feed(spark, data_dir, CLAIMS)
    for run in schedule_runs():
        snapshot_feed(store, run, claims, CLAIMS)
    return read_snapshot(store, CLAIMS)


def run_missed_claim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the claims over scheduled runs and return the changes the snapshots missed."""
    store = Store.at(spark)
    run_claim_snapshot(spark, data_dir, store.root)
    return find_missed_changes(store, read_feed(spark, data_dir, CLAIMS), CLAIMS)


def run_employee_snapshot_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the employees over scheduled runs and publish the result as a history view."""
    warehouse = Warehouse.at(spark, output)
    employees = read_feed(spark, data_dir, EMPLOYEES)
    store = warehouse.store(snapshot_name(EMPLOYEES))
    for run in schedule_runs():
        snapshot_feed(store, run, employees, EMPLOYEES)
    view = publish_history(
        warehouse, store, EMPLOYEES, "int_employees_snapshot_history"
    )
    return spark.table(view)


def run_snapshot_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot claims and lines over scheduled runs and maintain an audit log of the snapshots."""
    store = Store.at(spark, output)
    feeds = read_feeds(spark, data_dir, CLAIMS, LINES)
    for run in schedule_runs():
        snapshot_and_audit(store, run, *feeds)
    return read_audit_log(store)

"""Incremental audit log maintenance with support for late-arriving versions.

The log cannot be append-only: a late version changes the diff of the next version, and a late
approval changes the flags on every row of its claim. Rows are therefore keyed by their source
claim or line, and each batch replaces only the rows of the affected records.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, LINES, Feed
from changeledger.functions.clocks import SOURCE_ORDER, VersionOrder
from changeledger.functions.columns import alias_columns
from changeledger.incremental.runs import Arrivals, Run, schedule_runs
from changeledger.operators.joins import union_by_name
from changeledger.operators.merges import merge_rows
from changeledger.operators.skew import find_heavy_keys
from changeledger.operators.versions import select_with_cdc_metadata
from changeledger.plans import audit
from changeledger.plans.claims import first_approvals
from changeledger.plans.marts import AUDIT_LOG
from changeledger.plans.staging import for_each_feed
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds, read_feeds

_APPROVALS = "first_approvals"
_AUDITED_COLUMNS = {
    CLAIMS: ("claim_id", *audit.CLAIM_FIELDS),
    LINES: ("line_item_id", "claim_id", *audit.LINE_FIELDS),
}


@dataclass(frozen=True)
class StoredVersions:
    """The table name, mapping to the feed schema and sort order of a job's audited versions."""

    table: Callable[[Feed], str]
    as_feed_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    clock: VersionOrder = SOURCE_ORDER


SEEN_VERSIONS = StoredVersions(lambda feed: f"seen_{feed.entity}")


def select_audited_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the claim or line columns needed to compute the audit log."""
    return select_with_cdc_metadata(df, *_AUDITED_COLUMNS[feed])


def record_seen_versions(tables: Tables, batch: RawFeeds) -> RawFeeds:
    """Append a batch to the `SEEN_VERSIONS` tables and return the stored rows by feed."""
    appended = for_each_feed(
        batch, lambda feed, df: tables.append(SEEN_VERSIONS.table(feed), df, feed.key)
    )
    return dict(zip(batch, appended))


def repair_log(
    tables: Tables,
    log_table: str,
    batch: RawFeeds,
    storage: StoredVersions = SEEN_VERSIONS,
    line_changes: Collection[str] = audit.LINE_CHANGES,
    keep: Column | None = None,
) -> None:
    """Recompute the rows of `log_table` affected by `batch`, which is already in `storage`.

    A line is recomputed if it has a new version or ever belonged to a claim whose first approval
    changed. This avoids reprocessing every line of a large claim when only one of them changes.
    `keep` is an optional filter on the rows written to the log.
    """
    approvals = first_approvals(storage.as_feed_rows(batch[CLAIMS]), storage.clock)
    changed_approvals = merge_rows(
        tables, _APPROVALS, approvals, "claim_id", earliest=["first_approved_at"]
    )
    tracked_changes = {CLAIMS: audit.CLAIM_CHANGES, LINES: line_changes}

    def select_tracked(feed: Feed, df: DataFrame) -> DataFrame:
        fields = (field for field in tracked_changes[feed] if field in feed.fields)
        return select_with_cdc_metadata(
            storage.as_feed_rows(df), feed.key, "claim_id", *fields
        )

    def read_affected_versions(feed: Feed, df: DataFrame) -> DataFrame:
        if (
            feed == LINES
            and not (
                claim_keys := KeySet(changed_approvals, "claim_id", distinct=True)
            ).is_empty
        ):
            related_lines = tables.mentions(storage.table(LINES), claim_keys)
            df = materialize(
                union_by_name([df, related_lines]).select(feed.key).distinct()
            )
            keys = KeySet(df, feed.key, distinct=True)
        else:
            keys = KeySet(df, feed.key)
        return materialize(
            select_tracked(feed, tables.read(storage.table(feed), keys=keys)), "zstd"
        )

    def compute_changes(feed: Feed, versions: DataFrame) -> DataFrame:
        return audit.entity_changes(
            versions, feed, tracked_changes[feed], storage.clock
        )

    histories, approvals = {
        feed: select_tracked(feed, batch[feed]) for feed in _AUDITED_COLUMNS
    }, changed_approvals
    if log_table in tables:
        histories = dict(
            zip(histories, for_each_feed(histories, read_affected_versions))
        )
        referenced_claims = union_by_name(
            df.select("claim_id") for df in histories.values()
        )
        approvals = tables.read(_APPROVALS, keys=KeySet(referenced_claims, "claim_id"))

    changes, skewed_claims = run_in_parallel(
        tables.spark,
        lambda: union_by_name(for_each_feed(histories, compute_changes)),
        lambda: find_heavy_keys(histories[LINES], "claim_id"),
    )
    audit_rows = audit.flag_changes(changes, approvals, skewed_claims)
    affected_keys = union_by_name(
        _select_source_keys(feed, df) for feed, df in histories.items()
    ).distinct()
    filtered_rows = audit_rows if keep is None else audit_rows.filter(keep)
    tables.replace_keys(log_table, filtered_rows, affected_keys, dated_by="valid_from")


def update_audit_log(tables: Tables, arrivals: dict[Feed, Arrivals]) -> None:
    """Apply unprocessed change events to the audit log, counting each duplicate separately."""

    def get_unprocessed_rows(feed: Feed, feed_arrivals: Arrivals) -> DataFrame:
        new_rows = select_audited_columns(feed_arrivals.fresh, feed)
        if not feed_arrivals.reopened_days:
            return new_rows
        candidates = select_audited_columns(
            feed_arrivals.reopened(feed_arrivals.visible), feed
        )
        processed = feed_arrivals.reopened(
            tables.read(SEEN_VERSIONS.table(feed), or_empty_like=new_rows)
        )
        return new_rows.unionByName(candidates.exceptAll(processed))

    batch = {
        feed: get_unprocessed_rows(feed, arrivals[feed]) for feed in _AUDITED_COLUMNS
    }
    repair_log(tables, AUDIT_LOG, record_seen_versions(tables, batch))


def apply_audit_batch(
    store: Store, run: Run, claims: DataFrame, lines: DataFrame
) -> None:
    """Update the stored audit log with new feed rows up to the run's cutoff."""
    raw = {CLAIMS: claims, LINES: lines}
    store.apply(
        lambda tables: update_audit_log(tables, run.take_in_all(tables, raw)),
        run.number,
    )


def read_audit_log(store: Store) -> DataFrame:
    return store.read(AUDIT_LOG).select(audit.LOG_COLUMNS)


def run_incremental_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the audit log incrementally, correcting it for late-arriving versions."""
    store = Store.at(spark, output)
    feeds = read_feeds(spark, data_dir, CLAIMS, LINES)
    for run in schedule_runs():
        apply_audit_batch(store, run, *feeds)
    return read_audit_log(store)


def _select_source_keys(feed: Feed, df: DataFrame) -> DataFrame:
    return df.select(
        *alias_columns(entity_type=F.lit(audit.ENTITY_TYPES[feed]), source_id=feed.key)
    )

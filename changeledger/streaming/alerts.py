"""Streaming monitoring: compliance alerts, orphan line items and daily claim activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EXTRACTED_AT, LINES, TIME, UPDATED_AT
from changeledger.functions.clocks import day_of, has_updated_at, is_late, is_tombstone
from changeledger.functions.columns import alias_columns
from changeledger.incremental.audit_repair import (
    select_audited_columns,
    record_seen_versions,
    repair_log,
)
from changeledger.operators.joins import lookup_join, union_by_name, anti_join
from changeledger.operators.merges import merge_rows
from changeledger.plans.audit import CHANGE_COLUMNS, OWN_LINE_CHANGES, needs_review
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds
from changeledger.streaming.files import replay_feeds
from changeledger.streaming.sinks import process_stream, process_streams

ALERTS = "post_approval_alerts"
ORPHAN_LINES = "orphan_lines"
STATUS_ACTIVITY = "status_activity"

_LINES_FIRST_SEEN = "line_sightings"
_CLAIMS_FIRST_SEEN = "claim_sightings"


def keep_post_approval_alerts(
    store: Store, claims: DataFrame, lines: DataFrame
) -> DataFrame:
    """Maintain one alert per post-approval change. Late versions can add or retract alerts."""

    def process_batch(tables: Tables, batch: RawFeeds) -> None:
        new_versions = record_seen_versions(tables, batch)
        repair_log(
            tables,
            ALERTS,
            new_versions,
            line_changes=OWN_LINE_CHANGES,
            keep=needs_review(),
        )

    streams = {
        CLAIMS: select_audited_columns(claims, CLAIMS),
        LINES: select_audited_columns(lines, LINES),
    }
    process_streams(store, streams, process_batch)
    return store.read(ALERTS).select(*CHANGE_COLUMNS, "first_approved_at")


def keep_orphan_lines(
    store: Store, lines: DataFrame, claims: DataFrame, patience: str = "1 HOUR"
) -> DataFrame:
    """Maintain a table of the line items whose claim is 'missing' or 'late'.

    A claim is late if it is first seen more than `patience` after the line. A stream-stream join
    would stop matching claims past its watermark. Storing first-seen timestamps instead allows the
    outcome to be updated however late the claim arrives.
    """
    key_columns = ["line_item_id", "claim_id"]
    deadline = F.col("line_seen_at") + F.expr(f"INTERVAL {patience}")
    outcome = F.when(F.isnull("claim_seen_at"), "missing").when(
        F.col("claim_seen_at") > deadline, "late"
    )

    def process_batch(tables: Tables, batch: RawFeeds) -> None:
        changed_lines, changed_claims = run_in_parallel(
            tables.spark,
            lambda: _upsert_first_seen(
                tables, _LINES_FIRST_SEEN, batch[LINES], key_columns, "line_seen_at"
            ),
            lambda: _upsert_first_seen(
                tables, _CLAIMS_FIRST_SEEN, batch[CLAIMS], ["claim_id"], "claim_seen_at"
            ),
        )
        matched_lines = tables.read(
            _LINES_FIRST_SEEN, keys=KeySet(changed_claims, "claim_id", distinct=True)
        )
        affected_lines = materialize(
            union_by_name(
                [matched_lines, anti_join(changed_lines, changed_claims, "claim_id")]
            )
        )
        parent_claims = tables.read(
            _CLAIMS_FIRST_SEEN, keys=KeySet(affected_lines, "claim_id")
        )
        joined_df = lookup_join(affected_lines, parent_claims, "claim_id")
        orphan_lines = joined_df.withColumn("outcome", outcome).filter(
            F.isnotnull("outcome")
        )
        tables.replace_keys(
            ORPHAN_LINES, orphan_lines, affected_lines.select(key_columns)
        )

    streams = {
        LINES: lines.filter(F.isnotnull("claim_id")).select(*key_columns, EXTRACTED_AT),
        CLAIMS: claims.select("claim_id", EXTRACTED_AT),
    }
    process_streams(store, streams, process_batch)
    return store.read(ORPHAN_LINES)


def keep_status_activity(store: Store, claims: DataFrame) -> DataFrame:
    """Maintain counts of claim versions by status and update date.

    The aggregation's state has one row per day and status, so it never needs to be evicted.
    """
    group_columns = ["window_start", "status"]
    counts = (
        claims.filter(has_updated_at())
        .withColumn("window_start", day_of(UPDATED_AT).cast(TIME))
        .groupBy(group_columns)
        .agg(
            *alias_columns(
                version_count=F.count("*"),
                tombstones=F.count_if(is_tombstone()),
                late_rows=F.count_if(is_late()),
                last_extracted_at=F.max(EXTRACTED_AT),
            )
        )
    )

    def process_batch(tables: Tables, updated_counts: DataFrame) -> None:
        tables.upsert(STATUS_ACTIVITY, updated_counts, group_columns)

    process_stream(store, counts, process_batch, output_mode="update")
    return store.read(STATUS_ACTIVITY)


def run_stream_post_approval_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and lines into alerts for changes after approval."""
    streams = replay_feeds(spark, data_dir, CLAIMS, LINES)
    return keep_post_approval_alerts(Store.at(spark), *streams)


def run_stream_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines and claims to detect lines whose claim does not arrive within an hour."""
    return keep_orphan_lines(
        Store.at(spark), *replay_feeds(spark, data_dir, LINES, CLAIMS)
    )


def run_stream_status_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed into counts per day and status."""
    return keep_status_activity(Store.at(spark), *replay_feeds(spark, data_dir, CLAIMS))


def _upsert_first_seen(
    tables: Tables, name: str, df: DataFrame, key: list[str], seen_at_column: str
) -> DataFrame:
    """Upsert each key's earliest extraction time and return the new or changed rows."""
    first_seen_df = df.groupBy(key).agg(F.min(EXTRACTED_AT).alias(seen_at_column))
    return merge_rows(tables, name, first_seen_df, key, earliest=[seen_at_column])

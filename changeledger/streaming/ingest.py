"""Streaming ingestion of feeds into raw, history, deduplicated change and current-state tables.

Each `run_` function replays the stored input through its job and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from changeledger.feeds import CLAIMS, EXTRACTED_AT, LINES, LSN, Feed
from changeledger.incremental.history import to_history_rows, history_name
from changeledger.incremental.state import (
    current_table_name,
    get_latest_versions,
    upsert_latest,
    read_current,
)
from changeledger.operators.merges import merge_rows
from changeledger.operators.versions import first_deliveries
from changeledger.plans.loading import QUARANTINE
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources import landing
from changeledger.sources.csv_records import LINE_END
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import read_landed_records
from changeledger.streaming.files import replay_csv, replay_feeds
from changeledger.streaming.sinks import append_stream, process_stream


def ingest_csv(
    store: Store, lines: DataFrame, feed: Feed, record_end: str = LINE_END
) -> DataFrame:
    """Append valid records from `files.read_csv_stream` to a raw table and quarantine the rest."""

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        records_df = landing.split_files(batch_df, feed, record_end).filter(
            "record_no > 1"
        )
        parsed_df = materialize(landing.parse_records(records_df, feed))
        run_in_parallel(
            tables.spark,
            lambda: tables.append(
                feed.table, landing.select_valid_records(parsed_df, feed)
            ),
            lambda: tables.append(QUARANTINE, landing.rejected(parsed_df)),
        )

    process_stream(store, lines, process_batch)
    return store.read(feed.table)


def keep_history(store: Store, stream: DataFrame, feed: Feed) -> DataFrame:
    """Append every version, including duplicates, to the history, valid from extraction time."""
    return append_stream(store, to_history_rows(stream, feed), history_name(feed))


def keep_first_deliveries(store: Store, stream: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate source changes by key and LSN, storing the earliest extraction of each.

    `dropDuplicates` would keep whichever row reaches the stream first, which may be a redelivery.
    """
    table_name = f"{feed.entity}_changes"

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        deduplicated_df = first_deliveries(batch_df, feed.key)
        merge_rows(
            tables, table_name, deduplicated_df, [feed.key, LSN], least=[EXTRACTED_AT]
        )

    process_stream(store, stream, process_batch)
    return store.read(table_name)


def keep_current(store: Store, stream: DataFrame, feed: Feed) -> DataFrame:
    """Upsert the most recently extracted version of each key, regardless of arrival order."""

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        upsert_latest(
            tables,
            current_table_name(feed),
            get_latest_versions(batch_df, feed),
            feed.key,
        )

    process_stream(store, stream, process_batch)
    return read_current(store, feed)


def run_stream_line_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest line item CSV files as a stream, quarantining invalid records."""
    store = Store.at(spark, output)
    if store.last_run:
        raise FileExistsError(f"{store.root} holds an earlier replay")
    lines, record_end = replay_csv(read_landed_records(spark, data_dir), LINES)
    return ingest_csv(store, lines, LINES, record_end)


def run_stream_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every claim version into an append-only history table."""
    (claims,) = replay_feeds(spark, data_dir, CLAIMS)
    return keep_history(Store.at(spark), claims, CLAIMS)


def run_stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the line item feed into a deduplicated change table."""
    (line_items,) = replay_feeds(spark, data_dir, LINES)
    return keep_first_deliveries(Store.at(spark), line_items, LINES)


def run_stream_claims_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed into a current-state table."""
    (claims,) = replay_feeds(spark, data_dir, CLAIMS)
    return keep_current(Store.at(spark), claims, CLAIMS)

"""Intermediate models: current state and history of each feed, by source or extraction time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    EXTRACTED_AT,
    LINES,
    LSN,
    SUPPLIERS,
    UPDATED_AT,
    Feed,
)
from changeledger.functions.clocks import (
    EXTRACTION_ORDER,
    SOURCE_ORDER,
    timestamp_ntz_literal,
    is_tombstone,
)
from changeledger.functions.columns import is_distinct_from, alias_columns
from changeledger.operators import versions
from changeledger.operators.joins import find_heavy_join_keys, join_intervals
from changeledger.operators.skew import HeavyKeys
from changeledger.plans.staging import union_version_metadata
from changeledger.runtime import run_in_parallel
from changeledger.sources.tables import RawFeeds, read_feed, read_feeds, read_raw
from changeledger.sources.warehouse import INTERMEDIATE, publish_temp_view

HALF_YEAR_CLOSE = datetime(2025, 6, 30, 18)


def current_columns(feed: Feed) -> list[str]:
    return [*feed.record_columns, UPDATED_AT, EXTRACTED_AT, "is_deleted"]


def history_columns(feed: Feed) -> list[str]:
    version_columns = [
        "valid_from",
        "valid_to",
        EXTRACTED_AT,
        "version_number",
        "is_deleted",
    ]
    return [*feed.record_columns, *version_columns]


def current_state(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest extracted version of each key. Deleted keys are retained and flagged."""
    return versions.current(rows, feed.key).select(current_columns(feed))


def version_history(
    rows: DataFrame, feed: Feed, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Return every version with its source-time validity interval, numbered in extraction order."""
    return versions.history(rows, feed.key, heavy).select(history_columns(feed))


def history_with_deletions(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the version history, flagging all versions of currently deleted records."""
    return versions.history(rows, feed.key).select(
        *history_columns(feed), "entity_is_deleted"
    )


def count_tied_versions(raw_feeds: RawFeeds) -> DataFrame:
    """Return each key's current version and the number of changes that share both its timestamps.

    `tied_versions` above 1 means the log sequence number (LSN) alone determines the current state.
    """
    key_columns = ["feed", "entity_id"]
    timestamp_columns = [EXTRACTED_AT, UPDATED_AT]
    versions_df = versions.with_current_timestamps(
        union_version_metadata(raw_feeds), key_columns
    )
    return (
        versions_df.filter(F.struct(*timestamp_columns) == F.col("current"))
        .groupBy(*key_columns, *timestamp_columns)
        .agg(
            F.max(LSN).alias(LSN),
            *alias_columns(
                is_deleted=F.max_by(is_tombstone(), LSN),
                tied_versions=F.count_distinct(LSN),
            ),
        )
    )


def claims_as_of(claims_df: DataFrame, moment: datetime) -> DataFrame:
    """Return each claim as of `moment`, by source time (`true_*`) and extraction time (`known_*`)."""
    state_columns = ["status", "total_amount", "is_deleted"]
    orderings = {"true": SOURCE_ORDER, "known": EXTRACTION_ORDER}
    as_of_filters = {
        prefix: F.col(ordering.time) <= timestamp_ntz_literal(moment)
        for prefix, ordering in orderings.items()
    }
    snapshots_df = versions.aggregate_by_key(
        claims_df.filter(as_of_filters["true"] | as_of_filters["known"]).withColumn(
            "is_deleted", is_tombstone()
        ),
        "claim_id",
        **{
            f"{prefix}_row": versions.greatest_row(
                state_columns, ordering.order(claims_df), as_of_filters[prefix]
            )
            for prefix, ordering in orderings.items()
        },
    )
    return snapshots_df.select(
        "claim_id",
        *alias_columns(
            **{
                f"{prefix}_{name}": f"{prefix}_row.{name}"
                for prefix in orderings
                for name in state_columns
            }
        ),
        is_distinct_from("true_row", "known_row").alias("was_out_of_date"),
    )


def claim_employee_timeline(claims_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Return the state of each claim and its employee for every interval in which neither changed."""
    shared_columns = ["valid_from", "valid_to", "employee_id"]
    claim_intervals_df, employee_intervals_df, heavy_keys = run_in_parallel(
        claims_df.sparkSession,
        lambda: versions.intervals(claims_df, "claim_id"),
        lambda: versions.intervals(employees_df, "employee_id"),
        lambda: find_heavy_join_keys("employee_id", claims_df, employees_df),
    )
    return join_intervals(
        claim_intervals_df.select(
            "claim_id", *shared_columns, "status", "total_amount"
        ),
        employee_intervals_df.select(
            *shared_columns, "department", "cost_centre", "manager_id"
        ),
        "employee_id",
        heavy_keys,
    )


def run_claims_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each claim."""
    return current_state(read_feed(spark, data_dir, CLAIMS), CLAIMS)


def run_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each line item."""
    return current_state(read_feed(spark, data_dir, LINES), LINES)


def run_employees_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each employee."""
    return current_state(read_feed(spark, data_dir, EMPLOYEES), EMPLOYEES)


def run_suppliers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each supplier."""
    return current_state(read_feed(spark, data_dir, SUPPLIERS), SUPPLIERS)


def run_claims_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current claims as an intermediate view and read them back by name."""
    model = f"int_{CLAIMS.entity}_current"
    current_df = run_claims_current(spark, data_dir)
    return publish_temp_view(INTERMEDIATE, model, current_df)


def run_claims_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim history with validity intervals and version numbers."""
    return version_history(read_feed(spark, data_dir, CLAIMS), CLAIMS)


def run_lines_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item history with validity intervals and version numbers."""
    return version_history(read_feed(spark, data_dir, LINES), LINES)


def run_employees_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee history with validity intervals and version numbers."""
    return version_history(read_feed(spark, data_dir, EMPLOYEES), EMPLOYEES)


def run_compact_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier history, merging consecutive identical states into one interval."""
    suppliers_df = read_feed(spark, data_dir, SUPPLIERS)
    return versions.compact_history(suppliers_df, SUPPLIERS.key, list(SUPPLIERS.fields))


def run_history_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim history, flagging all versions of currently deleted claims."""
    return history_with_deletions(read_feed(spark, data_dir, CLAIMS), CLAIMS)


def run_tiebreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current version of every key and any ties that were broken by LSN."""
    return count_tied_versions(read_raw(spark, data_dir))


def run_claims_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Return a point-in-time snapshot of every claim, by both source and extraction time."""
    return claims_as_of(read_feed(spark, data_dir, CLAIMS), moment)


def run_claim_employee_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department and manager responsible for each claim in each interval."""
    return claim_employee_timeline(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES))

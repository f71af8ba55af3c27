"""Data quality checks that return the failing records, so they can be corrected at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    EXTRACTED_AT,
    FEEDS_WITH_HISTORY,
    LINES,
    LSN,
    SUPPLIERS,
    UPDATED_AT,
    Feed,
)
from changeledger.functions.clocks import has_updated_at
from changeledger.functions.columns import as_struct, is_distinct_from, alias_columns
from changeledger.functions.money import difference, coalesce_zero
from changeledger.functions.text import normalize_identifier
from changeledger.operators.changes import (
    explode_changes,
    field_change,
    with_previous_version,
)
from changeledger.operators.joins import find_orphans, union_by_name
from changeledger.operators.versions import with_current_timestamps, current
from changeledger.plans.claims import LIFE_CYCLE
from changeledger.plans.intermediate import current_state
from changeledger.plans.marts import TERMINATED
from changeledger.plans.staging import union_version_metadata, for_each_feed, label_feed
from changeledger.sources.tables import RawFeeds, read_feeds, read_raw

# Feed columns in which a null would fail a declared check downstream.
REQUIRED_COLUMNS = {
    CLAIMS: ("employee_id", "supplier_id", UPDATED_AT),
    LINES: ("claim_id", UPDATED_AT),
    EMPLOYEES: (UPDATED_AT,),
}

# The free-text column of each feed that the models compare exactly, and its accepted values.
ACCEPTED_VALUES = {
    CLAIMS: ("status", tuple(LIFE_CYCLE)),
    EMPLOYEES: ("employment_status", ("active", "on_leave", TERMINATED)),
}


def missing_values(raw_feeds: RawFeeds) -> DataFrame:
    """Return one row for each null value in a feed's required columns."""

    def check_feed(feed: Feed) -> DataFrame:
        null_checks = {name: F.isnull(name) for name in REQUIRED_COLUMNS[feed]}
        violations = explode_changes(
            raw_feeds[feed].filter(
                " OR ".join(f"{name} IS NULL" for name in null_checks)
            ),
            [
                F.when(is_null, F.struct(F.lit(name).alias("column_name")))
                for name, is_null in null_checks.items()
            ],
            *feed.identity,
        )
        return label_feed(
            violations.select(feed.key, "column_name", EXTRACTED_AT, LSN), feed
        )

    return union_by_name(map(check_feed, REQUIRED_COLUMNS))


def unaccepted_values(raw_feeds: RawFeeds) -> DataFrame:
    """Return the current records whose status is not an accepted value.

    For example, a claim with status 'Approved' is silently excluded from every spend report.
    `probably_meant` is the accepted value that differs only in case and spaces, if there is one.
    """

    def check_feed(feed: Feed) -> DataFrame:
        column, accepted = ACCEPTED_VALUES[feed]
        normalized = normalize_identifier(column)
        finding_columns = alias_columns(
            column_name=F.lit(column),
            value=column,
            probably_meant=F.when(normalized.isin(*accepted), normalized),
        )
        violations = current(raw_feeds[feed], feed.key).filter(
            ~F.col(column).isin(*accepted)
        )
        return label_feed(
            violations.select(feed.key, *finding_columns, "is_deleted"), feed
        )

    return union_by_name(map(check_feed, ACCEPTED_VALUES))


def shared_instants(raw_feeds: RawFeeds) -> DataFrame:
    """Return the source timestamps at which a key has more than one row.

    A `change_count` of 1 means duplicate deliveries of one change; more means distinct changes tie.
    """
    return (
        union_version_metadata(raw_feeds)
        .filter(has_updated_at())
        .groupBy("feed", "entity_id", F.col(UPDATED_AT).alias("valid_from"))
        .agg(*alias_columns(row_count=F.count("*"), change_count=F.count_distinct(LSN)))
        .filter("row_count > 1")
    )


def unknown_parents(
    claims: DataFrame, employees: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the current claims that reference an employee or supplier missing from its feed."""
    foreign_keys = (
        current(claims, "claim_id")
        .unpivot(
            "claim_id", ["employee_id", "supplier_id"], "column_name", "missing_id"
        )
        .filter(F.isnotnull("missing_id"))
        .withColumn("parent", as_struct("column_name", "missing_id"))
    )
    parent_keys = union_by_name(
        df.select(as_struct(F.lit(key), key).alias("parent"))
        for key, df in (("employee_id", employees), ("supplier_id", suppliers))
    )
    return find_orphans(foreign_keys, parent_keys, "parent").drop("parent")


def lost_values(raw_feeds: RawFeeds) -> DataFrame:
    """Return the updates that null out a value, excluding tombstones, where this is expected."""

    def check_feed(feed: Feed, df: DataFrame) -> DataFrame:
        updates = with_previous_version(df, feed, feed.fields).filter("NOT is_deleted")
        changes_to_null = [
            field_change(feed, name, F.isnull(name)) for name in feed.fields
        ]
        violations = explode_changes(
            updates, changes_to_null, feed.key, "valid_from"
        ).select(
            feed.key,
            F.col("changed_field").alias("field"),
            "previous_value",
            "valid_from",
        )
        return label_feed(violations, feed)

    return union_by_name(for_each_feed(raw_feeds, check_feed))


def orphan_lines(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the current lines whose `claim_id` is null or missing from the claim feed."""
    return find_orphans(current_state(lines, LINES), claims, "claim_id")


def claims_without_lines(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the current claims that no current line references. Deleted lines still count."""
    return find_orphans(
        current_state(claims, CLAIMS), current(lines, "line_item_id"), "claim_id"
    )


def unreconciled_totals(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-deleted claims whose total is null or not the sum of their non-deleted lines."""
    line_totals = (
        current(lines, "line_item_id")
        .filter("NOT is_deleted")
        .groupBy("claim_id")
        .agg(F.sum("amount").alias("line_total"))
    )
    return (
        current(claims, "claim_id", joined_by_key=True)
        .filter("NOT is_deleted")
        .join(line_totals, "claim_id", "left")
        .select(
            "claim_id", "total_amount", coalesce_zero("line_total").alias("line_total")
        )
        .filter(is_distinct_from("total_amount", "line_total"))
        .withColumn("difference", difference("total_amount", "line_total"))
    )


def stale_records(raw_feeds: RawFeeds) -> DataFrame:
    """Return the keys whose current state is stale because an older version was extracted last."""
    key_columns = ["feed", "entity_id"]
    current_timestamps = alias_columns(
        current_updated_at=f"current.{UPDATED_AT}",
        current_extracted_at=f"current.{EXTRACTED_AT}",
    )
    return (
        with_current_timestamps(union_version_metadata(raw_feeds), key_columns)
        .filter(as_struct(UPDATED_AT) > as_struct(f"current.{UPDATED_AT}"))
        .groupBy(*key_columns, *current_timestamps)
        .agg(
            *alias_columns(
                newest_updated_at=F.max(UPDATED_AT),
                newer_versions=F.count_distinct(LSN),
            )
        )
    )


def run_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed rows that are missing a required value."""
    return missing_values(read_raw(spark, data_dir, tuple(REQUIRED_COLUMNS)))


def run_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims and employees whose current status is not an accepted value."""
    return unaccepted_values(read_raw(spark, data_dir, tuple(ACCEPTED_VALUES)))


def run_shared_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source timestamps per key, distinguishing redeliveries from true ties."""
    return shared_instants(read_raw(spark, data_dir, FEEDS_WITH_HISTORY))


def run_unknown_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims whose employee or supplier does not exist."""
    return unknown_parents(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES, SUPPLIERS))


def run_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that overwrite an existing value with null."""
    return lost_values(read_raw(spark, data_dir))


def run_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items whose claim does not exist."""
    return orphan_lines(*read_feeds(spark, data_dir, LINES, CLAIMS))


def run_claims_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that have no line items."""
    return claims_without_lines(*read_feeds(spark, data_dir, CLAIMS, LINES))


def run_unreconciled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims whose total differs from the sum of their lines."""
    return unreconciled_totals(*read_feeds(spark, data_dir, CLAIMS, LINES))


def run_stale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose current state was overwritten by an older version."""
    return stale_records(read_raw(spark, data_dir))

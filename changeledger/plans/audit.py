"""Audit log of changes to claims and line items, flagging those made after approval.

The standard log has three caveats:

- A claim's first version produces no row, so its initial status is not logged.
- A new line produces two `added` rows, one under its own id and one under its claim's.
- A version whose predecessor has a null timestamp is treated as a first version.

`all_field_changes` has none of these caveats and covers every field of every feed.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EXTRACTED_AT, LINES, LSN, Feed
from changeledger.functions.clocks import SOURCE_ORDER, VersionOrder
from changeledger.functions.columns import alias_columns
from changeledger.operators.changes import (
    explode_changes,
    change_event,
    field_change,
    was_deleted,
    was_restored,
    with_previous_version,
)
from changeledger.operators.joins import salted_lookup_join, union_by_name
from changeledger.operators.skew import HeavyKeys
from changeledger.plans.claims import APPROVED, PAID, first_approvals
from changeledger.plans.staging import UNSAMPLED, HeavyByFeed, for_each_feed, label_feed
from changeledger.runtime import run_in_parallel
from changeledger.sources.tables import RawFeeds, read_feed, read_raw

ADDED = "added"
ADDED_TO_CLAIM = "added to claim"
DELETED = "deleted"
RESTORED = "restored"

CLAIM_FIELDS = ("status", "total_amount")
LINE_FIELDS = ("amount", "category", "description", "receipt_url")

CLAIM_CHANGES = (*CLAIM_FIELDS, DELETED)
OWN_LINE_CHANGES = (*LINE_FIELDS, ADDED, DELETED)
LINE_CHANGES = (*OWN_LINE_CHANGES, ADDED_TO_CLAIM)

ENTITY_TYPES = {CLAIMS: "claim", LINES: "line_item"}

CHANGE_COLUMNS = [
    "claim_id",
    "entity_type",
    "entity_id",
    "changed_field",
    "previous_value",
    "current_value",
    "valid_from",
]
LOG_COLUMNS = [
    *CHANGE_COLUMNS,
    "first_approved_at",
    "changed_after_first_approval",
    "is_approved_to_paid",
]


def entity_changes(
    rows: DataFrame,
    feed: Feed,
    tracked: Collection[str],
    clock: VersionOrder = SOURCE_ORDER,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Extract changes from the claim or line feed for the fields and events in `tracked`.

    Returns `CHANGE_COLUMNS` and `source_id`, the key of the record that changed.
    """
    is_first_version = F.isnull("previous.valid_from")
    fields = [name for name in tracked if name in feed.fields]

    def build_change_expr(name: str) -> Column:
        if name == ADDED_TO_CLAIM:
            return change_event(ADDED, is_first_version, entity_id="claim_id")
        if name == ADDED:
            return change_event(ADDED, is_first_version, entity_id=feed.key)
        if name == DELETED:
            return change_event(DELETED, was_deleted(), entity_id=feed.key)
        return field_change(feed, name, ~is_first_version, entity_id=feed.key)

    return explode_changes(
        with_previous_version(rows, feed, fields, clock, ["claim_id"], heavy),
        map(build_change_expr, tracked),
        "claim_id",
        "valid_from",
        *alias_columns(entity_type=F.lit(ENTITY_TYPES[feed]), source_id=feed.key),
    )


def claim_and_line_changes(
    claims: DataFrame,
    lines: DataFrame,
    clock: VersionOrder = SOURCE_ORDER,
    line_changes: Collection[str] = LINE_CHANGES,
    heavy: HeavyByFeed = UNSAMPLED,
) -> DataFrame:
    return union_by_name(
        run_in_parallel(
            claims.sparkSession,
            partial(
                entity_changes, claims, CLAIMS, CLAIM_CHANGES, clock, heavy.get(CLAIMS)
            ),
            partial(
                entity_changes, lines, LINES, line_changes, clock, heavy.get(LINES)
            ),
        )
    )


def flag_changes(
    changes: DataFrame, approvals: DataFrame, heavy: HeavyKeys = ()
) -> DataFrame:
    """Flag changes made after first approval, and approved-to-paid status transitions.

    `approvals` must have one row per claim, with `first_approved_at`. A flag is null when it
    cannot be determined: for a change without a timestamp on an approved claim, and for a status
    transition from approved to null or from null to paid. The join is salted to spread the
    changes of `heavy` claims across all tasks.
    """
    approved_at = F.col("first_approved_at")
    is_after_approval = approved_at.isNotNull() & (F.col("valid_from") > approved_at)
    is_payment = (
        (F.col("changed_field") == "status")
        & (F.col("previous_value") == APPROVED)
        & (F.col("current_value") == PAID)
    )
    return salted_lookup_join(
        changes, approvals, "claim_id", heavy, by="source_id"
    ).withColumns(
        {
            "changed_after_first_approval": is_after_approval,
            "is_approved_to_paid": is_payment,
        }
    )


def needs_review() -> Column:
    """Return whether an audit row is a post-approval change other than the expected payment."""
    return F.col("changed_after_first_approval") & ~F.col("is_approved_to_paid")


def audit_log(
    claims: DataFrame,
    lines: DataFrame,
    clock: VersionOrder = SOURCE_ORDER,
    line_changes: Collection[str] = LINE_CHANGES,
    heavy: HeavyByFeed = UNSAMPLED,
) -> DataFrame:
    """Return one row per field change, added line or deletion, including for orphaned lines.

    Pass `OWN_LINE_CHANGES` to log a new line once instead of twice.
    """
    changes = claim_and_line_changes(claims, lines, clock, line_changes, heavy)
    return flag_changes(changes, first_approvals(claims, clock)).select(LOG_COLUMNS)


def all_field_changes(raw_feeds: RawFeeds) -> DataFrame:
    """Return every business field change, addition, deletion and restoration in the feeds."""

    def get_feed_changes(feed: Feed, rows: DataFrame) -> DataFrame:
        is_first_version = F.isnull("previous")
        change_exprs = [
            *(field_change(feed, name, ~is_first_version) for name in feed.fields),
            change_event(ADDED, is_first_version),
            change_event(DELETED, was_deleted()),
            change_event(RESTORED, was_restored()),
        ]
        version_columns = ["valid_from", EXTRACTED_AT, LSN]
        changes = explode_changes(
            with_previous_version(rows, feed, feed.fields),
            change_exprs,
            feed.key,
            *version_columns,
        )
        diff_columns = ["changed_field", "previous_value", "current_value"]
        return label_feed(
            changes.select(feed.key, *diff_columns, *version_columns), feed
        )

    return union_by_name(for_each_feed(raw_feeds, get_feed_changes))


def with_previous_values(
    rows: DataFrame, feed: Feed, fields: Collection[str]
) -> DataFrame:
    """Return each version's audited values, with the previous version's in `prev_` columns."""
    compared_columns = [*fields, "is_deleted", "valid_from"]
    return with_previous_version(rows, feed, fields, carry=["claim_id"]).select(
        *dict.fromkeys([feed.key, "claim_id", "valid_from", *compared_columns]),
        *alias_columns(
            **{f"prev_{name}": f"previous.{name}" for name in compared_columns}
        ),
    )


def run_all_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every business field of all four feeds."""
    return all_field_changes(read_raw(spark, data_dir))


def run_claim_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each claim version with its previous values."""
    return with_previous_values(
        read_feed(spark, data_dir, CLAIMS), CLAIMS, CLAIM_FIELDS
    )


def run_line_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line item version with its previous values."""
    return with_previous_values(read_feed(spark, data_dir, LINES), LINES, LINE_FIELDS)


def run_claim_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all claim status changes."""
    return _read_changes_of_kind(spark, data_dir, CLAIMS, "status")


def run_claim_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all changes to claim totals."""
    return _read_changes_of_kind(spark, data_dir, CLAIMS, "total_amount")


def run_claim_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all claim deletions."""
    return _read_changes_of_kind(spark, data_dir, CLAIMS, DELETED)


def run_claim_line_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item additions, using the claim id as the entity id."""
    return _read_changes_of_kind(spark, data_dir, LINES, ADDED_TO_CLAIM)


def run_line_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item additions, using the line item id as the entity id."""
    return _read_changes_of_kind(spark, data_dir, LINES, ADDED)


def run_line_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item amount changes."""
    return _read_changes_of_kind(spark, data_dir, LINES, "amount")


def run_line_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item category changes."""
    return _read_changes_of_kind(spark, data_dir, LINES, "category")


def run_line_description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item description changes."""
    return _read_changes_of_kind(spark, data_dir, LINES, "description")


def run_line_receipt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item receipt additions, replacements and removals."""
    return _read_changes_of_kind(spark, data_dir, LINES, "receipt_url")


def run_line_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line item deletions."""
    return _read_changes_of_kind(spark, data_dir, LINES, DELETED)


def _read_changes_of_kind(
    spark: SparkSession, data_dir: str, feed: Feed, change_type: str
) -> DataFrame:
    return entity_changes(read_feed(spark, data_dir, feed), feed, [change_type]).select(
        CHANGE_COLUMNS
    )

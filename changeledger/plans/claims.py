"""Claim lifecycle: statuses, milestones and current state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS
from changeledger.functions.clocks import (
    EXTRACTION_ORDER,
    SOURCE_ORDER,
    VersionOrder,
    has_updated_at,
    is_tombstone,
)
from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import lookup_join
from changeledger.operators.versions import (
    greatest_row,
    intervals,
    least_row,
    select_with_cdc_metadata,
    aggregate_by_key,
)
from changeledger.sources.tables import read_feed

# Status is free text in the source. Only these exact values are recognised.
DRAFT = "draft"
SUBMITTED = "submitted"
ON_HOLD = "on_hold"
APPROVED = "approved"
REJECTED = "rejected"
PAID = "paid"

# Expected transitions from each status.
LIFE_CYCLE = {
    DRAFT: (SUBMITTED,),
    SUBMITTED: (APPROVED, REJECTED, ON_HOLD),
    ON_HOLD: (SUBMITTED, APPROVED, REJECTED),
    REJECTED: (DRAFT, SUBMITTED),
    APPROVED: (PAID,),
    PAID: (),
}


def is_spend(status_column: str = "latest_status") -> Column:
    """Return whether a claim counts as committed spend (approved or paid)."""
    return F.col(status_column).isin(APPROVED, PAID)


def reaches_status(status: str) -> Column:
    """Return whether a version has `status` and is not a tombstone."""
    return (F.col("status") == status) & ~is_tombstone()


def first_reached_at(status: str, clock: VersionOrder = SOURCE_ORDER) -> Column:
    """Aggregate to the time the claim first reached `status`, or null if it never did."""
    return F.min(F.when(reaches_status(status), F.col(clock.time)))


def first_version(claims: DataFrame, status: str, *columns: str) -> Column:
    """Aggregate to a struct of the source sort keys and `columns` of the first `status` version."""
    order_by = SOURCE_ORDER.order(claims)
    return least_row(
        [*order_by, *columns], order_by, reaches_status(status) & has_updated_at()
    )


def milestone_times(clock: VersionOrder = SOURCE_ORDER) -> dict[str, Column]:
    return {
        "approved_at": first_reached_at(APPROVED, clock),
        "paid_at": first_reached_at(PAID, clock),
    }


def get_milestones(claims: DataFrame) -> DataFrame:
    """Return each claim's first approval and first payment timestamps."""
    return claims.groupBy("claim_id").agg(*alias_columns(**milestone_times()))


def first_approvals(claims: DataFrame, clock: VersionOrder = SOURCE_ORDER) -> DataFrame:
    """Return `first_approved_at` for each claim that was ever approved."""
    approvals = claims.filter(reaches_status(APPROVED) & F.isnotnull(clock.time))
    return approvals.groupBy("claim_id").agg(
        F.min(clock.time).alias("first_approved_at")
    )


def is_awaiting_payment() -> Column:
    """Return whether a claim is currently approved and was never paid, even before a reopening."""
    return (F.col("latest_status") == APPROVED) & F.isnull("paid_at")


def claim_states(
    claims: DataFrame, *columns: str, clock: VersionOrder = SOURCE_ORDER
) -> DataFrame:
    """Return one row per claim with its current `columns` and status, and milestones by `clock`.

    A single aggregation computes both the current version and the milestones, so the feed is
    scanned once and partially aggregated before the shuffle, with no self-join.
    """
    state_columns = [
        *columns,
        *alias_columns(latest_status="status", is_deleted=is_tombstone()),
    ]
    latest_version = greatest_row(state_columns, EXTRACTION_ORDER.order(claims))
    return (
        aggregate_by_key(
            claims, "claim_id", latest=latest_version, **milestone_times(clock)
        )
        .select("claim_id", "latest.*", "approved_at", "paid_at")
        .withColumn("is_awaiting_payment", is_awaiting_payment())
    )


def get_lines_as_of(
    lines: DataFrame, as_of_df: DataFrame, as_of_column: str
) -> DataFrame:
    """Return each claim's non-deleted lines as of `as_of_column`, using a point-in-time join.

    `as_of_df` must have one row per claim. Lines already reassigned or added later are excluded.
    Returns `claim_id`, `amount` and `has_receipt`.
    """
    state_columns = ["claim_id", "amount", "has_receipt"]
    flagged_df = lines.withColumn("has_receipt", F.isnotnull("receipt_url"))
    intervals_df = intervals(
        select_with_cdc_metadata(flagged_df, "line_item_id", *state_columns),
        "line_item_id",
    )
    is_in_interval = F.expr(
        f"valid_from <= {as_of_column} AND (valid_to IS NULL OR {as_of_column} < valid_to)"
    )
    timestamps_df = as_of_df.select("claim_id", as_of_column)
    return lookup_join(
        intervals_df.filter("NOT is_deleted"),
        timestamps_df,
        "claim_id",
        "inner",
        is_in_interval,
    ).select(state_columns)


def run_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each claim was first approved and first paid."""
    return get_milestones(read_feed(spark, data_dir, CLAIMS))


def run_first_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each claim's first approval time, used as the audit baseline; null if never approved."""
    milestones_df = run_milestones(spark, data_dir)
    return milestones_df.select(
        "claim_id", F.col("approved_at").alias("first_approved_at")
    )

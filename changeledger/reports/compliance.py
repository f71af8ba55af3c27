"""Compliance reports on approvals, post-approval changes and policy exceptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    CREATED_AT,
    EMPLOYEES,
    LINES,
    SUPPLIERS,
    UPDATED_AT,
)
from changeledger.functions.clocks import EXTRACTION_ORDER, has_updated_at, is_tombstone
from changeledger.functions.columns import is_distinct_from, alias_columns
from changeledger.functions.money import difference, coalesce_zero
from changeledger.operators.changes import explode_changes, with_previous_version
from changeledger.operators.joins import find_heavy_join_keys, join_as_of, lookup_join
from changeledger.operators.versions import greatest_row, least_row, aggregate_by_key
from changeledger.plans import audit
from changeledger.plans.claims import (
    APPROVED,
    PAID,
    first_approvals,
    first_version,
    is_spend,
    get_lines_as_of,
)
from changeledger.plans.marts import TERMINATED
from changeledger.runtime import run_in_parallel
from changeledger.sources.tables import read_feed, read_feeds


def post_approval_changes(audit_log: DataFrame) -> DataFrame:
    """Return the changes made after a claim's first approval, excluding its payment."""
    return audit_log.filter(audit.needs_review()).select(
        "claim_id",
        "entity_type",
        "changed_field",
        "current_value",
        "previous_value",
        "first_approved_at",
        "valid_from",
        "changed_after_first_approval",
    )


def post_approval_summary(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize post-approval changes per claim: change counts, changed fields and amount drift.

    A line added after approval counts as one change.
    """
    approval_and_latest = aggregate_by_key(
        claims,
        "claim_id",
        approval=first_version(claims, APPROVED, "total_amount"),
        latest=greatest_row(["total_amount"], EXTRACTION_ORDER.order(claims)),
    )
    approvals = approval_and_latest.filter(F.isnotnull("approval")).select(
        "claim_id",
        *alias_columns(
            first_approved_at=f"approval.{UPDATED_AT}",
            approved_amount="approval.total_amount",
            current_amount="latest.total_amount",
        ),
    )
    changes = audit.claim_and_line_changes(
        claims, lines, line_changes=audit.OWN_LINE_CHANGES
    )
    aggregations = {
        "change_count": F.count("*"),
        "line_change_count": F.count_if(
            F.col("entity_type") == audit.ENTITY_TYPES[LINES]
        ),
        "last_changed_at": F.max("valid_from"),
        # collect_set is bounded: there are at most eight audited field and event names.
        "changed_fields": F.array_join(
            F.sort_array(F.collect_set("changed_field")), ","
        ),
    }
    return (
        audit.flag_changes(changes, approvals)
        .filter(audit.needs_review())
        .groupBy(approvals.columns)
        .agg(*alias_columns(**aggregations))
        .select(
            "claim_id",
            "first_approved_at",
            *aggregations,
            "approved_amount",
            "current_amount",
        )
        .withColumn("amount_drift", difference("current_amount", "approved_amount"))
    )


def reconciliation_at_approval(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each claim's total against its lines as of the first approval."""
    approvals = aggregate_by_key(
        claims.filter(F.col("status") == APPROVED),
        "claim_id",
        approval=first_version(claims, APPROVED, "total_amount"),
    )
    approved_claims = approvals.filter(F.isnotnull("approval")).select(
        "claim_id",
        F.col(f"approval.{UPDATED_AT}").alias("approved_at"),
        "approval.total_amount",
    )
    line_totals = (
        get_lines_as_of(lines, approved_claims, "approved_at")
        .groupBy("claim_id")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                lines_without_receipt=F.count_if(~F.col("has_receipt")),
                line_total=F.sum("amount"),
            )
        )
    )
    return (
        approved_claims.join(line_totals, "claim_id", "left")
        .fillna(0, ["line_count", "lines_without_receipt"])
        .withColumn("line_total", coalesce_zero("line_total"))
        .withColumn("difference", difference("total_amount", "line_total"))
    )


def approval_exceptions(
    claims: DataFrame, employees: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Find claims approved for a former employee or inactive supplier, or paid before any approval.

    Employee and supplier status are evaluated as of the first approval.
    """
    heavy_employee_keys, heavy_supplier_keys = run_in_parallel(
        claims.sparkSession,
        lambda: find_heavy_join_keys("employee_id", claims, employees),
        lambda: find_heavy_join_keys("supplier_id", claims, suppliers),
    )
    detail_columns = ["employee_id", "supplier_id", "total_amount"]
    events = aggregate_by_key(
        claims.filter(is_spend("status") & has_updated_at()),
        "claim_id",
        approval=first_version(claims, APPROVED, *detail_columns),
        payment=first_version(claims, PAID, *detail_columns),
    ).select("*", "approval.employee_id", "approval.supplier_id")

    approved_at = f"approval.{UPDATED_AT}"
    has_left = is_tombstone() | (F.col("employment_status") == TERMINATED)
    is_inactive = is_tombstone() | ~F.col("is_active")
    events = join_as_of(
        events,
        employees,
        "employee_id",
        approved_at,
        heavy_employee_keys,
        has_left=has_left,
    )
    events = join_as_of(
        events,
        suppliers,
        "supplier_id",
        approved_at,
        heavy_supplier_keys,
        is_inactive=is_inactive,
    )

    def build_finding(name: str, condition: Column, version: str) -> Column:
        finding_columns = alias_columns(
            finding=F.lit(name), event_at=f"{version}.{UPDATED_AT}"
        )
        return F.when(
            condition,
            F.struct(*finding_columns, *(f"{version}.{c}" for c in detail_columns)),
        )

    # Both structs start with their source-order sort key, so they compare in source order.
    paid_before_approval = F.coalesce(
        F.col("payment") < F.col("approval"), F.isnotnull("payment")
    )
    findings = [
        build_finding("employee_left", F.col("has_left"), "approval"),
        build_finding("supplier_inactive", F.col("is_inactive"), "approval"),
        build_finding("paid_unapproved", paid_before_approval, "payment"),
    ]
    return explode_changes(events, findings, "claim_id")


def reused_receipts(lines: DataFrame) -> DataFrame:
    """Return non-deleted lines sharing a receipt across claims, with the first line to use it."""
    # Both branches below use the same struct, so Spark scans and shuffles the feed only once.
    state_columns = [
        "claim_id",
        "receipt_url",
        "amount",
        CREATED_AT,
        is_tombstone().alias("is_deleted"),
    ]
    receipt_lines = (
        aggregate_by_key(
            lines,
            "line_item_id",
            latest=greatest_row(state_columns, EXTRACTION_ORDER.order(lines)),
        )
        .select("line_item_id", "latest.*")
        .filter("NOT is_deleted AND claim_id IS NOT NULL AND receipt_url != ''")
    )
    creation_order = [F.isnull(CREATED_AT), CREATED_AT, "line_item_id"]
    shared_receipts = aggregate_by_key(
        receipt_lines,
        "receipt_url",
        claim_count=F.count_distinct("claim_id"),
        first_line_item_id=least_row(["line_item_id"], creation_order)["line_item_id"],
    ).filter("claim_count > 1")
    return lookup_join(
        receipt_lines.drop(CREATED_AT, "is_deleted"),
        shared_receipts,
        "receipt_url",
        "inner",
    )


def line_moves(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each move of a line between claims, flagging whether each claim was already approved.

    A move changes the contents of an approved claim but does not appear in the standard audit log.
    """
    moves = (
        with_previous_version(
            lines.filter(has_updated_at()), LINES, ["claim_id"], carry=["amount"]
        )
        .filter(
            F.isnotnull("previous") & is_distinct_from("claim_id", "previous.claim_id")
        )
        .select(
            "line_item_id",
            F.col("valid_from").alias("moved_at"),
            *alias_columns(from_claim_id="previous.claim_id", to_claim_id="claim_id"),
            "amount",
        )
    )
    was_approved = F.coalesce(
        F.col("first_approved_at") < F.col("moved_at"), F.lit(False)
    )
    for side in ("from_claim", "to_claim"):
        approvals = first_approvals(claims).withColumnRenamed("claim_id", f"{side}_id")
        moves = lookup_join(moves, approvals, f"{side}_id")
        moves = moves.withColumn(f"{side}_approved", was_approved).drop(
            "first_approved_at"
        )
    return moves


def run_post_approval_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes made to claims after their first approval."""
    return post_approval_changes(
        audit.audit_log(*read_feeds(spark, data_dir, CLAIMS, LINES))
    )


def run_post_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each claim that was modified after approval."""
    return post_approval_summary(*read_feeds(spark, data_dir, CLAIMS, LINES))


def run_reconciliation_at_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each claim's total against its lines and receipts at the instant of approval."""
    return reconciliation_at_approval(*read_feeds(spark, data_dir, CLAIMS, LINES))


def run_approval_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-compliant approvals and payments."""
    return approval_exceptions(
        *read_feeds(spark, data_dir, CLAIMS, EMPLOYEES, SUPPLIERS)
    )


def run_reused_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that are attached to more than one claim."""
    return reused_receipts(read_feed(spark, data_dir, LINES))


def run_line_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items that were moved between claims, flagging moves after approval."""
    return line_moves(*read_feeds(spark, data_dir, CLAIMS, LINES))

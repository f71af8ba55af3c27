"""Data quality checks for the warehouse models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeledger.feeds import EXTRACTED_AT, FEEDS, FEEDS_WITH_HISTORY
from changeledger.operators.checks import Check, NotNull, Relationship, primary_key

log = logging.getLogger(__name__)

STAGING_CHECKS = [
    NotNull(f"stg_{feed.entity}", column)
    for feed in FEEDS
    for column in (feed.key, EXTRACTED_AT)
]
CURRENT_CHECKS = [
    check
    for feed in FEEDS
    for check in primary_key(f"int_{feed.entity}_current", feed.key)
]
HISTORY_CHECKS = [
    NotNull(f"int_{feed.entity}_history", column)
    for feed in FEEDS_WITH_HISTORY
    for column in (feed.key, "valid_from")
]

# Primary key violations cause fan-out in downstream joins, so these checks block publishing a mart.
MART_KEY_CHECKS = [
    *primary_key("dim_employees", "employee_id"),
    *primary_key("dim_suppliers", "supplier_id"),
    *primary_key("fct_expense_claims", "claim_id"),
]

# These detect source data issues. Violations are reported, but the rows are kept.
MART_CONTENT_CHECKS = [
    NotNull("fct_expense_claims", "employee_id"),
    NotNull("fct_expense_claims", "supplier_id"),
    Relationship("fct_expense_claims", "employee_id", parent="dim_employees"),
    Relationship("fct_expense_claims", "supplier_id", parent="dim_suppliers"),
    NotNull("fct_expense_claim_audit_log", "claim_id"),
    NotNull("fct_expense_claim_audit_log", "valid_from"),
]

DECLARED_CHECKS = [
    *STAGING_CHECKS,
    *CURRENT_CHECKS,
    *HISTORY_CHECKS,
    *MART_KEY_CHECKS,
    *MART_CONTENT_CHECKS,
]


class CheckFailed(RuntimeError):
    """Raised when a check required for publishing a table fails."""


def report_failures(report: DataFrame, blocking: Sequence[Check] = ()) -> None:
    """Log each failed check in `report`, and raise `CheckFailed` if any is in `blocking`."""
    blocking_keys = {(check.model, check.column, check.name) for check in blocking}
    blocking_errors = []
    failed_df = report.filter("NOT passed").select(
        "model", "column_name", "check_name", "failures"
    )
    for model, column, check, failure_count in failed_df.collect():
        message = f"{check} check on {model}.{column} found {failure_count} violations"
        log.warning(message)
        if (model, column, check) in blocking_keys:
            blocking_errors.append(message)
    if blocking_errors:
        raise CheckFailed("; ".join(blocking_errors))

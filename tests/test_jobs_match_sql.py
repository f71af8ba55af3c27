"""Test that every job with an exact result matches its reference SQL in columns, types and rows.

Each job runs on sample tables, edge-case tables with skewed keys split, and empty tables.
"""

import pytest

from changeledger.incremental import (
    audit_repair,
    checked,
    history,
    snapshots,
    state,
    warehouses,
)
from changeledger.incremental import sql as incremental_sql
from changeledger.plans import (
    audit,
    build,
    catalog,
    claims,
    currency,
    intermediate,
    loading,
    marts,
    staging,
)
from changeledger.plans import sql as model_sql
from changeledger.quality import findings, monitoring
from changeledger.quality import sql as quality_sql
from changeledger.reports import compliance, journeys, networks, pack, payables, spend
from changeledger.reports import sql as report_sql
from changeledger.streaming import alerts, finance, ingest
from changeledger.streaming import sql as stream_sql
from tests.comparison import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    warehouses.run_log_warehouse: incremental_sql.LOG_WAREHOUSE,
    warehouses.run_snapshot_warehouse: incremental_sql.SNAPSHOT_WAREHOUSE,
    checked.run_checked_marts: incremental_sql.CHECKS_BY_RUN,
    pack.run_report_pack: report_sql.FINANCE_SUMMARY,
    marts.run_spend_movements: model_sql.SPEND_MOVEMENTS,
    catalog.run_publish_catalog: model_sql.CATALOG_BY_PHASE,
    staging.run_line_csv_export: model_sql.LINES_CSV_ROUND_TRIP,
    loading.run_raw_claims_scan: model_sql.STAGED_CLAIMS,
    intermediate.run_claims_current_view: model_sql.CLAIMS_CURRENT,
    marts.run_milestone_fact: model_sql.CLAIM_MILESTONES,
    loading.run_load_feed_files: model_sql.LOAD_REPORT,
    loading.run_stage_claim_files: model_sql.STAGED_CLAIM_FILES,
    loading.run_refresh: model_sql.REFRESHED_CLAIM_FACT,
    build.run_build_warehouse: model_sql.PUBLISHED_MODELS,
    staging.run_staged_claims: model_sql.STAGED_CLAIMS,
    staging.run_staged_lines: model_sql.STAGED_LINES,
    staging.run_staged_employees: model_sql.STAGED_EMPLOYEES,
    staging.run_staged_suppliers: model_sql.STAGED_SUPPLIERS,
    intermediate.run_claims_current: model_sql.CLAIMS_CURRENT,
    intermediate.run_lines_current: model_sql.LINES_CURRENT,
    intermediate.run_employees_current: model_sql.EMPLOYEES_CURRENT,
    intermediate.run_suppliers_current: model_sql.SUPPLIERS_CURRENT,
    intermediate.run_tiebreaks: model_sql.TIEBREAKS,
    intermediate.run_claims_history: model_sql.CLAIMS_HISTORY,
    intermediate.run_lines_history: model_sql.LINES_HISTORY,
    intermediate.run_employees_history: model_sql.EMPLOYEES_HISTORY,
    intermediate.run_compact_supplier_history: model_sql.COMPACT_SUPPLIER_HISTORY,
    intermediate.run_history_with_deletions: model_sql.HISTORY_WITH_DELETIONS,
    intermediate.run_claims_as_of: model_sql.CLAIMS_AS_OF,
    intermediate.run_claim_employee_timeline: model_sql.CLAIM_EMPLOYEE_TIMELINE,
    marts.run_dim_employees: model_sql.DIM_EMPLOYEES,
    marts.run_dim_suppliers: model_sql.DIM_SUPPLIERS,
    marts.run_dim_date: model_sql.DIM_DATE,
    marts.run_dim_fx_rate: model_sql.DIM_FX_RATE,
    claims.run_milestones: model_sql.CLAIM_MILESTONES,
    marts.run_claim_fact: model_sql.CLAIM_FACT,
    marts.run_line_fact: model_sql.LINE_FACT,
    marts.run_audit_log: model_sql.AUDIT_LOG,
    currency.run_claims_in_pounds: model_sql.CLAIMS_IN_GBP,
    audit.run_claim_previous_values: model_sql.CLAIM_PREVIOUS_VALUES,
    audit.run_line_previous_values: model_sql.LINE_PREVIOUS_VALUES,
    claims.run_first_approvals: model_sql.FIRST_APPROVALS,
    audit.run_claim_status_changes: model_sql.CLAIM_STATUS_CHANGES,
    audit.run_claim_amount_changes: model_sql.CLAIM_AMOUNT_CHANGES,
    audit.run_claim_line_additions: model_sql.CLAIM_LINE_ADDITIONS,
    audit.run_claim_deletions: model_sql.CLAIM_DELETIONS,
    audit.run_line_amount_changes: model_sql.LINE_AMOUNT_CHANGES,
    audit.run_line_category_changes: model_sql.LINE_CATEGORY_CHANGES,
    audit.run_line_description_changes: model_sql.LINE_DESCRIPTION_CHANGES,
    audit.run_line_receipt_changes: model_sql.LINE_RECEIPT_CHANGES,
    audit.run_line_additions: model_sql.LINE_ADDITIONS,
    audit.run_line_deletions: model_sql.LINE_DELETIONS,
    audit.run_all_field_changes: model_sql.ALL_FIELD_CHANGES,
    spend.run_department_spend: report_sql.DEPARTMENT_SPEND,
    spend.run_department_spend_in_month: report_sql.DEPARTMENT_SPEND_IN_MONTH,
    payables.run_awaiting_payment: report_sql.AWAITING_PAYMENT,
    spend.run_supplier_category_spend: report_sql.SUPPLIER_CATEGORY_SPEND,
    spend.run_department_at_approval: report_sql.DEPARTMENT_AT_APPROVAL,
    spend.run_monthly_spend_rollup: report_sql.MONTHLY_SPEND_ROLLUP,
    spend.run_month_end_restatement: report_sql.MONTH_END_RESTATEMENT,
    payables.run_payment_aging: report_sql.PAYMENT_AGING,
    payables.run_daily_payable_balance: report_sql.DAILY_PAYABLE_BALANCE,
    payables.run_cycle_times: report_sql.CYCLE_TIMES,
    compliance.run_post_approval_changes: report_sql.POST_APPROVAL_CHANGES,
    journeys.run_status_history: report_sql.STATUS_HISTORY,
    journeys.run_status_timelines: report_sql.STATUS_TIMELINES,
    journeys.run_status_transitions: report_sql.STATUS_TRANSITIONS,
    journeys.run_approval_cycles: report_sql.APPROVAL_CYCLES,
    compliance.run_post_approval_summary: report_sql.POST_APPROVAL_SUMMARY,
    compliance.run_reconciliation_at_approval: report_sql.RECONCILIATION_AT_APPROVAL,
    compliance.run_approval_exceptions: report_sql.APPROVAL_EXCEPTIONS,
    compliance.run_reused_receipts: report_sql.REUSED_RECEIPTS,
    compliance.run_line_moves: report_sql.LINE_MOVES,
    networks.run_manager_chains: report_sql.MANAGER_CHAINS,
    networks.run_team_spend: report_sql.TEAM_SPEND,
    networks.run_linked_claim_groups: report_sql.LINKED_CLAIM_GROUPS,
    networks.run_supplier_identity_groups: report_sql.SUPPLIER_IDENTITY_GROUPS,
    build.run_check_suite: model_sql.CHECK_REPORT,
    findings.run_missing_values: quality_sql.MISSING_VALUES,
    findings.run_unaccepted_values: quality_sql.UNACCEPTED_VALUES,
    findings.run_shared_instants: quality_sql.DUPLICATE_TIMESTAMPS,
    findings.run_unknown_parents: quality_sql.UNKNOWN_PARENTS,
    findings.run_lost_values: quality_sql.NULLED_VALUES,
    findings.run_orphan_lines: quality_sql.ORPHAN_LINES,
    findings.run_claims_without_lines: quality_sql.CLAIMS_WITHOUT_LINES,
    findings.run_unreconciled_totals: quality_sql.UNRECONCILED_TOTALS,
    findings.run_stale_records: quality_sql.STALE_RECORDS,
    monitoring.run_daily_deliveries: quality_sql.DAILY_DELIVERIES,
    snapshots.run_claim_snapshot: incremental_sql.CLAIM_SNAPSHOT,
    snapshots.run_employee_snapshot_history: incremental_sql.EMPLOYEE_SNAPSHOT_HISTORY,
    snapshots.run_snapshot_audit_log: incremental_sql.SNAPSHOT_AUDIT_LOG,
    snapshots.run_missed_claim_changes: incremental_sql.MISSED_CLAIM_CHANGES,
    audit_repair.run_incremental_audit_log: model_sql.AUDIT_LOG,
    history.run_incremental_claim_history: incremental_sql.APPENDED_CLAIM_HISTORY,
    history.run_incremental_line_intervals: incremental_sql.LINE_INTERVALS,
    history.run_incremental_history_audit: incremental_sql.AUDIT_LOG_BY_EXTRACTION,
    state.run_incremental_line_merge: incremental_sql.MERGED_LINES,
    state.run_incremental_claim_fact: incremental_sql.MAINTAINED_CLAIM_FACT,
    ingest.run_stream_claim_history: stream_sql.DELIVERED_CLAIM_HISTORY,
    ingest.run_stream_line_files: stream_sql.INGESTED_LINES,
    ingest.run_stream_claims_current: model_sql.CLAIMS_CURRENT,
    ingest.run_stream_first_deliveries: stream_sql.FIRST_DELIVERIES,
    finance.run_stream_payment_queue: stream_sql.PAYMENT_QUEUE,
    finance.run_stream_department_spend: stream_sql.MONTHLY_DEPARTMENT_SPEND,
    alerts.run_stream_post_approval_alerts: stream_sql.POST_APPROVAL_ALERTS,
    alerts.run_stream_orphan_lines: stream_sql.EARLY_ARRIVING_LINES,
    alerts.run_stream_status_activity: stream_sql.STATUS_ACTIVITY,
}


@pytest.mark.concurrent
@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__.removeprefix("run_")
)
def test_job_matches_reference_sql(inputs, job, tables):
    session, data_dir = inputs[tables]
    assert_matches_sql(job(session, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)

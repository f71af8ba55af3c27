"""Check that the scans, shuffles and joins in physical plans scale to large inputs."""

import re

import pytest

from changeledger.operators.skew import HEAVY_KEY_ROWS
from changeledger.plans import audit, build, currency, intermediate
from changeledger.quality import findings
from changeledger.reports import compliance, journeys, payables, spend
from tests.comparison import initial_plan


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job: initial_plan(job(session, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "job",
    [
        intermediate.run_claims_current,
        intermediate.run_claims_history,
        intermediate.run_history_with_deletions,
        intermediate.run_compact_supplier_history,
        intermediate.run_claims_as_of,
        journeys.run_status_timelines,
        journeys.run_approval_cycles,
        payables.run_awaiting_payment,
    ],
)
def test_single_feed_jobs_scan_and_shuffle_once(plan_of, job):
    plan = plan_of(job)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_field_change_audit_scans_and_shuffles_each_feed_once(plan_of):
    plan = plan_of(audit.run_all_field_changes)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 4)


def test_reconciliation_shuffles_claims_once(plan_of):
    assert plan_of(findings.run_unreconciled_totals).count("Exchange") == 3


def test_all_models_are_counted_in_one_aggregation(plan_of):
    assert plan_of(build.run_build_warehouse).count("Exchange") == 6


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (spend.run_monthly_spend_rollup, 11),
        (compliance.run_approval_exceptions, 5),
        (intermediate.run_claim_employee_timeline, 8),
    ],
)
def test_skew_handling_does_not_recompute_upstream_stages(
    spark, hostile_dir, job, most
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HEAVY_KEY_ROWS, "30")
    plan = initial_plan(job(session, hostile_dir))
    assert "_slice" in plan and plan.count("Exchange hashpartitioning") <= most


def test_current_state_applies_partial_window_limit_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of(intermediate.run_lines_current).split("Exchange")[1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(claim_id,EC-000000000)" in plan_of(journeys.run_status_history)
    assert "description" not in plan_of(compliance.run_reconciliation_at_approval)
    assert "full_name" not in plan_of(spend.run_department_spend)


@pytest.mark.parametrize(
    "job",
    [
        intermediate.run_claim_employee_timeline,
        currency.run_claims_in_pounds,
        spend.run_monthly_spend_rollup,
        spend.run_month_end_restatement,
        payables.run_daily_payable_balance,
        compliance.run_approval_exceptions,
        compliance.run_post_approval_changes,
        compliance.run_reused_receipts,
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(plan_of, job):
    assert not re.search("Broadcast|CartesianProduct", plan_of(job))

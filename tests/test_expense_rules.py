"""Test business rules on small synthetic scenarios with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, SUPPLIERS
from changeledger.plans import audit, intermediate, marts
from changeledger.plans.claims import claim_states
from changeledger.plans.currency import convert_claims_to_gbp
from changeledger.reports import compliance, journeys, payables, spend
from changeledger.sources.tables import FX_RATES_SCHEMA
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import day, make_feed_df, make_feed_row

CHANGE_COLUMNS = ["changed_field", "previous_value", "current_value", "valid_from"]


def claim(key, updated_day, status, total="10.00", **values):
    return make_feed_row(
        CLAIMS, key, updated_day, status=status, total_amount=Decimal(total), **values
    )


def make_claim_history(key, *statuses, **values):
    return [
        claim(key, updated_day, status, **values)
        for updated_day, status in enumerate(statuses)
    ]


def line(key, updated_day, claim_id="c", **values):
    return make_feed_row(LINES, key, updated_day, claim_id=claim_id, **values)


@pytest.fixture
def log_of(spark):
    def build(claims=(), lines=(), **options):
        feed_dfs = make_feed_df(spark, CLAIMS, list(claims)), make_feed_df(
            spark, LINES, list(lines)
        )
        return audit.audit_log(*feed_dfs, **options)

    return build


@pytest.fixture
def fact_of(spark):
    def build(claims, employees=(), suppliers=()):
        return marts.claim_fact(
            claim_states(make_feed_df(spark, CLAIMS, claims), *marts.FACT_FIELDS),
            marts.build_employee_dimension(
                make_feed_df(spark, EMPLOYEES, list(employees))
            ),
            marts.build_supplier_dimension(
                make_feed_df(spark, SUPPLIERS, list(suppliers))
            ),
        )

    return build


def test_late_arriving_version_is_current_but_has_closed_interval(spark):
    claims_df = make_feed_df(
        spark, CLAIMS, [claim("c", 1, "submitted", seen=5), claim("c", 2, "paid")]
    )
    assert_same_rows(
        intermediate.current_state(claims_df, CLAIMS).select("status"), [("submitted",)]
    )
    history_df = intermediate.version_history(claims_df, CLAIMS)
    assert_same_rows(
        history_df.select("status", "version_number", "valid_to"),
        [("submitted", 2, day(2)), ("paid", 1, None)],
    )


def test_lsn_breaks_tie_when_both_timestamps_match(spark):
    claims_df = make_feed_df(
        spark, CLAIMS, [claim("c", 1, "won", lsn=9), claim("c", 1, "lost", lsn=8)]
    )
    assert_same_rows(
        intermediate.current_state(claims_df, CLAIMS).select("status"), [("won",)]
    )


def test_post_approval_changes_include_edits_and_exclude_payment(log_of):
    claims = [
        *make_claim_history("c", "draft", "submitted", "approved", total="60.50"),
        claim("c", 3, "approved", "75.00"),
        claim("c", 4, "paid", "75.00"),
    ]
    lines = [
        line("l", 0, amount=Decimal("60.50")),
        line("l", 1, amount=Decimal("60.50")),
        line("l", 2, amount=Decimal("60.50"), category="at the instant of approval"),
        line("l", 3, amount=Decimal("75.00"), category="at the instant of approval"),
    ]
    assert_same_rows(
        compliance.post_approval_changes(log_of(claims, lines)),
        [
            ("c", "claim", "total_amount", "75.00", "60.50", day(2), day(3), True),
            ("c", "line_item", "amount", "75.00", "60.50", day(2), day(3), True),
        ],
    )


def test_new_line_is_logged_under_line_id_and_claim_id_by_default(log_of):
    lines = [line("a", 1), line("b", 1)]
    assert_same_rows(
        log_of(lines=lines).select("entity_id"), [("a",), ("b",), ("c",), ("c",)]
    )
    line_only_df = log_of(lines=lines, line_changes=audit.OWN_LINE_CHANGES)
    assert_same_rows(
        line_only_df.select(
            "entity_id", "first_approved_at", "changed_after_first_approval"
        ),
        [("a", None, False), ("b", None, False)],
    )


def test_logs_null_transitions_and_tombstone_field_changes(log_of):
    lines = [line("l", 0), line("l", 1, receipt_url="scan"), line("l", 2, deleted=True)]
    assert_same_rows(
        log_of(lines=lines).filter("changed_field != 'added'").select(CHANGE_COLUMNS),
        [
            ("receipt_url", None, "scan", day(1)),
            ("receipt_url", "scan", None, day(2)),
            ("deleted", None, None, day(2)),
        ],
    )


def test_only_full_log_includes_restores_and_supplier_changes(spark, log_of):
    claims = [
        claim("c", 0, "draft", deleted=True),
        claim("c", 1, "draft", deleted=True),
        claim("c", 2, "draft", supplier_id="s"),
        claim("c", 3, "draft", supplier_id="s", deleted=True),
    ]
    deletions = [("deleted", None, None, day(0)), ("deleted", None, None, day(3))]
    assert_same_rows(log_of(claims).select(CHANGE_COLUMNS), deletions)
    assert_same_rows(
        audit.all_field_changes({CLAIMS: make_feed_df(spark, CLAIMS, claims)}).select(
            CHANGE_COLUMNS
        ),
        [
            *deletions,
            ("added", None, None, day(0)),
            ("restored", None, None, day(2)),
            ("supplier_id", None, "s", day(2)),
        ],
    )


def test_approved_to_null_status_is_logged_with_null_flag_and_not_reported(log_of):
    log_df = log_of(make_claim_history("c", "approved", None))
    assert_same_rows(log_df.select("is_approved_to_paid"), [(None,)])
    assert compliance.post_approval_changes(log_df).isEmpty()


def test_status_history_is_newest_first_and_excludes_initial_status(log_of):
    statuses = ["draft", "submitted", "rejected", "submitted", "approved"]
    log_df = log_of(
        [
            *make_claim_history("c", *statuses),
            *make_claim_history("other", "draft", "paid"),
        ]
    )
    actual = collect_rows(journeys.status_history(log_df, "c").select("current_value"))
    assert actual == [("approved",), ("submitted",), ("rejected",), ("submitted",)]


def test_milestone_timestamps_and_claims_awaiting_payment(fact_of):
    fact_df = fact_of(
        [
            *make_claim_history("twice", "approved", "submitted", "approved"),
            *make_claim_history("reopened", "approved", "paid", "approved"),
            claim("deleted", 0, "approved", deleted=True),
            claim("blank", 0, None),
        ]
    )
    assert_same_rows(
        fact_df.select("claim_id", "approved_at", "paid_at", "is_awaiting_payment"),
        [
            ("twice", day(0), None, True),
            ("reopened", day(0), day(1), False),
            ("deleted", None, None, True),
            ("blank", None, None, None),
        ],
    )
    assert_same_rows(
        payables.awaiting_payment(fact_df).select("claim_id"),
        [("twice",), ("deleted",)],
    )
    non_deleted_df = payables.awaiting_payment(fact_df, include_deleted=False)
    assert_same_rows(non_deleted_df.select("claim_id"), [("twice",)])


def test_spend_uses_current_department_unless_joined_as_of_approval(spark, fact_of):
    employees = [
        make_feed_row(EMPLOYEES, "e", -5, department="Sales"),
        make_feed_row(
            EMPLOYEES, "e", 9, department="Legal", employment_status="terminated"
        ),
    ]
    claims = [
        *make_claim_history("paid", "approved", "paid", employee_id="e"),
        claim("next month", 31, "approved", employee_id="e"),
        claim("stranger's", 0, "approved", "2.50", employee_id="unknown", deleted=True),
    ]
    fact_df = fact_of(claims, employees)
    march = date(2025, 3, 15)
    legal_row = ("Legal", None, Decimal("10.00"))
    assert_same_rows(
        spend.department_spend_in_month(fact_df, march),
        [legal_row, (None, Decimal("2.50"), None)],
    )
    assert_same_rows(
        spend.department_spend_in_month(fact_df, march, include_deleted=False),
        [legal_row],
    )

    feed_dfs = make_feed_df(spark, CLAIMS, claims), make_feed_df(
        spark, EMPLOYEES, employees
    )
    assert_same_rows(
        spend.department_at_approval(*feed_dfs).select(
            "claim_id", "department_at_approval"
        ),
        [("paid", "Sales"), ("next month", "Legal"), ("stranger's", None)],
    )


def test_supplier_categories_are_sorted_by_code_point_with_nulls_last(fact_of):
    categories = ["taxi", "Rail", "éclairs"]
    suppliers = [
        make_feed_row(SUPPLIERS, name, 0, category=name) for name in categories
    ]
    claims = [
        claim(name, 0, "paid", supplier_id=name) for name in ["unknown", *categories]
    ]
    report_df = spend.supplier_category_spend(fact_of(claims, suppliers=suppliers))
    assert [row[0] for row in collect_rows(report_df)] == [
        "Rail",
        "taxi",
        "éclairs",
        None,
    ]


def test_conversion_uses_corrected_rate_regardless_of_age(spark):
    rates_df = spark.createDataFrame(
        [
            (day(1).date(), "EUR", Decimal("0.9"), day(1)),
            (day(1).date(), "EUR", Decimal("0.85"), day(200)),
            (day(2).date(), "EUR", None, day(2)),
        ],
        FX_RATES_SCHEMA,
    )
    claims = [
        claim("too early", 0, "approved", currency="EUR"),
        claim("refund", 90, "approved", "-0.10", currency="EUR"),
        claim("undated", None, "draft", currency="GBP", seen=0),
    ]
    converted_df = convert_claims_to_gbp(make_feed_df(spark, CLAIMS, claims), rates_df)
    assert_same_rows(
        converted_df.select("claim_id", "amount_gbp"),
        [
            ("too early", None),
            ("refund", Decimal("-0.09")),
            ("undated", Decimal("10.00")),
        ],
    )

"""Test jobs on small synthetic edge-case datasets against manually calculated results.

Day offsets are relative to 1 March 2025 (day 0).
"""

from datetime import date
from decimal import Decimal

import pytest

from changeledger import cli
from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS, LINES, SUPPLIERS
from tests.comparison import assert_same_rows
from tests.samples import day, make_feed_row, write_tables

MICROSECOND = 1 / 86_400e6
APRIL = 31
HALF_YEAR_CLOSE = 121.75
REPORT_DAY = 263


def claim(key, updated_day, status=None, total=None, **values):
    amount = None if total is None else Decimal(total)
    return CLAIMS, make_feed_row(
        CLAIMS, key, updated_day, status=status, total_amount=amount, **values
    )


def line(key, updated_day, claim_id=None, amount=None, **values):
    amount = None if amount is None else Decimal(amount)
    return LINES, make_feed_row(
        LINES, key, updated_day, claim_id=claim_id, amount=amount, **values
    )


def employee(key, updated_day, **values):
    return EMPLOYEES, make_feed_row(EMPLOYEES, key, updated_day, **values)


def supplier(key, updated_day, **values):
    return SUPPLIERS, make_feed_row(SUPPLIERS, key, updated_day, **values)


# The first scheduled run loads data through day 122, including the approval.
# The next run loads a late-arriving older version.
LATE_SUBMISSION = [
    claim("c", 1, "draft"),
    claim("c", 122, "approved"),
    claim("c", 2, "submitted", seen=130),
    claim("c", 250, "paid"),
    claim("c", 250, "paid"),
]

# Maps each job name to (input rows, columns to compare, expected rows).
EXAMPLES = {
    "payment_aging": (
        [
            *(
                claim(str(n), REPORT_DAY - n + 0.9, "approved", n)
                for n in (-1, 30, 31, 60, 61, 91)
            ),
            claim("undated", None, "approved", seen=1),
            claim("reopened", 1, "paid"),
            claim("reopened", 2, "approved", 500),
        ],
        "age_band claim_count amount",
        [
            ("0-30", 2, 29),
            ("31-60", 2, 91),
            ("61-90", 1, 61),
            ("91+", 1, 91),
            ("unknown", 1, None),
        ],
    ),
    "month_end_restatement": (
        [
            employee("e", 0, department="Sales"),
            employee("e", 20, seen=APRIL, department="Legal"),
            claim(
                "in time", 30, "approved", 1, seen=APRIL - MICROSECOND, employee_id="e"
            ),
            claim("at midnight", 30, "paid", 20, seen=APRIL, employee_id="e"),
            claim("moves on", 5, "approved", 300),
            claim("moves on", APRIL, "paid", 300),
        ],
        "*",
        [
            (date(2025, 3, 1), "Sales", 1, 1, 0, 0),
            (date(2025, 3, 1), "Legal", 0, 0, 2, 21),
            (date(2025, 3, 1), None, 1, 300, 0, 0),
            (date(2025, 4, 1), None, 1, 300, 1, 300),
        ],
    ),
    "approval_exceptions": (
        [
            employee("e", 5, employment_status="terminated"),
            supplier("shut", 5, is_active=False),
            supplier("unsure", 0),
            claim("at once", 5, "approved", employee_id="e", supplier_id="shut"),
            claim(
                "earlier",
                5 - MICROSECOND,
                "approved",
                employee_id="e",
                supplier_id="unsure",
            ),
            claim("paid first", 3, "paid", lsn=1),
            claim("paid first", 3, "approved", lsn=2),
            claim("in order", 3, "approved", lsn=1),
            claim("in order", 3, "paid", lsn=2),
        ],
        "claim_id finding event_at",
        [
            ("at once", "employee_left", day(5)),
            ("at once", "supplier_inactive", day(5)),
            ("paid first", "paid_unapproved", day(3)),
        ],
    ),
    "approval_cycles": (
        [
            claim("twice", 1, "approved", 10),
            claim("twice", 2, "approved", 11),
            claim("twice", 3, "Approved"),
            claim("twice", 4, "approved", 25),
            claim("once", 1, "approved"),
            claim("once", 2, "rejected", deleted=True),
            claim("once", 3, "approved"),
        ],
        "*",
        [
            ("twice", 1, 2, day(1), 10, None, None),
            ("twice", 2, 2, day(4), 25, "Approved", 15),
        ],
    ),
    "reconciliation_at_approval": (
        [
            claim("c", 5, "approved", 100),
            claim("c", 6, "approved", 999),
            line("at approval", 5, "c", 1),
            line("just after", 5 + MICROSECOND, "c", 2),
            line("moved away", 1, "c", 4),
            line("moved away", 5, "other", 4),
            line("deleted later", 1, "c", 8, receipt_url=""),
            line("deleted later", 6, "c", 8, deleted=True),
            claim("bare", 5, "approved"),
        ],
        "*",
        [("c", day(5), 100, 2, 1, 9, 91), ("bare", day(5), None, 0, 0, 0, None)],
    ),
    "post_approval_summary": (
        [
            claim("c", 5, "approved", 10, lsn=1),
            claim("c", 5, "approved", 11, lsn=2),
            claim("c", 7, "paid", 14),
            line("with approval", 5, "c"),
            line("afterwards", 6, "c"),
            claim("only paid", 5, "approved", 10),
            claim("only paid", 7, "paid", 10),
        ],
        "*",
        [("c", day(5), 2, 1, day(7), "added,total_amount", 10, 14, 4)],
    ),
    "reused_receipts": (
        [
            line("a", 1, "one", receipt_url="r"),
            line("b", 1, "one", receipt_url="r", created_at=day(1)),
            line("B", 1, "two", receipt_url="r", created_at=day(1)),
            line("deleted", 1, "three", receipt_url="r", deleted=True),
            line("other case", 1, "four", receipt_url="R"),
            *(line(f"same claim {n}", 1, "one", receipt_url="s") for n in (1, 2)),
            *(line(f"empty {n}", 1, str(n), receipt_url="") for n in (1, 2)),
        ],
        "line_item_id claim_count first_line_item_id",
        [("a", 2, "B"), ("b", 2, "B"), ("B", 2, "B")],
    ),
    "claims_as_of": (
        [
            claim("on the dot", HALF_YEAR_CLOSE, "paid", 1),
            claim("lagging", 1, "draft", 2),
            claim("lagging", 2, "approved", 2, seen=HALF_YEAR_CLOSE + MICROSECOND),
            claim("undated", None, "draft", seen=3),
            claim("too new", HALF_YEAR_CLOSE + MICROSECOND, "draft"),
        ],
        "*",
        [
            ("on the dot", "paid", 1, False, "paid", 1, False, False),
            ("lagging", "approved", 2, False, "draft", 2, False, True),
            ("undated", None, None, None, "draft", None, False, True),
        ],
    ),
    "status_timelines": (
        [
            claim("c", 1, "draft"),
            claim("c", 2, "draft"),
            claim("c", 2.5, None, lsn=1),
            claim("c", 2.5, "draft", lsn=2, deleted=True),
            claim("c", None, "paid", seen=9),
        ],
        "*",
        [
            ("c", 1, "draft", day(1), day(2.5), None, 36.0),
            ("c", 2, None, day(2.5), day(2.5), "draft", 0.0),
            ("c", 3, "draft", day(2.5), None, None, None),
        ],
    ),
    "status_transitions": (
        [
            claim("c", n, s)
            for n, s in [(0, "approved"), (1, "paid"), (2, "approved"), (5, "paid")]
        ],
        "*",
        [
            ("approved", "paid", 2, 1, 48.0, True),
            ("paid", "approved", 1, 1, 24.0, False),
        ],
    ),
    "line_moves": (
        [
            claim("a", 2, "approved"),
            claim("b", 3, "approved"),
            *(
                line("l", n, parent, 7)
                for n, parent in [(1, "a"), (2, "a"), (3, "b"), (4, None)]
            ),
        ],
        "*",
        [
            ("l", day(3), "a", "b", 7, True, False),
            ("l", day(4), "b", None, 7, True, False),
        ],
    ),
    "missed_claim_changes": (LATE_SUBMISSION, "status", [("draft",), ("submitted",)]),
    "snapshot_audit_log": (
        LATE_SUBMISSION,
        "previous_value current_value valid_from first_approved_at",
        [("approved", "paid", day(250), day(122))],
    ),
    "incremental_history_audit": (
        LATE_SUBMISSION,
        "previous_value current_value valid_from changed_after_first_approval",
        [
            ("draft", "approved", day(122), False),
            ("approved", "submitted", day(130), True),
            ("submitted", "paid", day(250), True),
        ],
    ),
    "log_warehouse": (
        [
            *LATE_SUBMISSION,
            claim("c", None, "paid", seen=240),
            line("l", 1, "c", seen=125),
        ],
        "approved_at paid_at claim_versions line_versions audit_rows post_approval_changes",
        [(day(122), day(240), 5, 1, 5, 4)],
    ),
    "snapshot_warehouse": (
        [*LATE_SUBMISSION, claim("c", 100, "approved"), line("l", 1, "c", seen=125)],
        "approved_at paid_at claim_versions line_versions audit_rows post_approval_changes",
        [(day(122), day(250), 2, 1, 3, 0)],
    ),
    "spend_movements": (
        [
            claim("c", 1, "approved", 10),
            claim("c", 2, "approved", 10),
            claim("c", 0, "approved", -4, seen=3),
            claim("c", 4, "approved", -4, deleted=True),
            claim("c", 5, "paid"),
        ],
        "posted_at movement amount",
        [
            (day(1), "posting", 10),
            (day(3), "reversal", -10),
            (day(3), "posting", -4),
            (day(4), "reversal", 4),
        ],
    ),
    "report_pack": (
        [
            claim("october", 245 - MICROSECOND, "paid", 1),
            claim("november", 245, "paid", 20),
            claim("deleted", 246, "approved", 300),
            claim("deleted", 260, "approved", 300, deleted=True),
        ],
        "*",
        [
            ("department_spend", None, "paid", 1, 20, 1, 20),
            ("department_spend", None, "approved", 1, 300, 0, None),
            ("awaiting_payment", "deleted", "awaiting", 1, 300, 0, None),
            ("supplier_spend", None, "not_awaiting", 2, 21, 2, 21),
            ("supplier_spend", None, "awaiting", 1, 300, 0, None),
        ],
    ),
    "daily_deliveries": (
        [
            claim("a", 0, seen=1),
            claim("a", 0, seen=1),
            claim("a", 0, seen=1 + MICROSECOND),
            claim("b", None, seen=3, deleted=True),
        ],
        "extracted_on row_count key_count tombstones late_rows redelivered",
        [
            (date(2025, 3, 2), 3, 1, 0, 1, 2),
            (date(2025, 3, 3), 0, 0, 0, 0, 0),
            (date(2025, 3, 4), 1, 1, 1, 0, 0),
        ],
    ),
    "missing_values": (
        [
            *[claim("c", 1, employee_id="")] * 2,
            line("l", None, seen=1),
            supplier("s", None, seen=1),
        ],
        "entity_id column_name",
        [
            ("c", "supplier_id"),
            ("c", "supplier_id"),
            ("l", "claim_id"),
            ("l", "updated_at"),
        ],
    ),
    "unaccepted_values": (
        [
            claim("slip", 1, " Approved"),
            claim("mended", 1, "Paid"),
            claim("mended", 2, "paid"),
            claim("blank", 1),
            employee("e", 1, employment_status="retired"),
        ],
        "entity_id value probably_meant",
        [("slip", " Approved", "approved"), ("e", "retired", None)],
    ),
    "shared_instants": (
        [
            *(claim("c", 1, lsn=lsn) for lsn in (1, 1, 2)),
            *[claim("undated", None, seen=1), supplier("s", 1), employee("e", 2)] * 2,
        ],
        "entity_id valid_from row_count change_count",
        [("c", day(1), 3, 2), ("e", day(2), 2, 1)],
    ),
    "unknown_parents": (
        [
            employee("e", 1, deleted=True),
            claim("mended", 1, employee_id="nobody"),
            claim("mended", 2, employee_id="e"),
            claim("twice", 1, employee_id="E", supplier_id="", deleted=True),
        ],
        "*",
        [("twice", "employee_id", "E"), ("twice", "supplier_id", "")],
    ),
    "lost_values": (
        [
            line("l", 1, amount="1.5", category="taxi"),
            *[line("l", 2, category="")] * 2,
            line("l", 3, amount=2, deleted=True),
            line("l", None, seen=0),
        ],
        "field previous_value valid_from",
        [("amount", "1.50", day(2)), ("amount", "2.00", None)],
    ),
    "orphan_lines": (
        [
            claim("c", 1, deleted=True),
            line("rehomed", 1, "gone"),
            line("rehomed", 2, "c"),
            line("no claim", 1),
            line("other case", 1, "C", deleted=True),
        ],
        "line_item_id is_deleted",
        [("no claim", False), ("other case", True)],
    ),
    "claims_without_lines": (
        [
            claim("left", 1, deleted=True),
            claim("joined", 1),
            line("l", 1, "left"),
            line("l", 2, "joined", deleted=True),
        ],
        "claim_id is_deleted",
        [("left", True)],
    ),
    "unreconciled_totals": (
        [
            claim("a penny", 1, total="10.01"),
            line("kept", 1, "a penny", 10),
            line("deleted", 1, "a penny", "0.01", deleted=True),
            claim("nothing", 1, total=0),
            claim("no total", 1),
            claim("deleted", 1, total=5, deleted=True),
        ],
        "*",
        [
            ("a penny", Decimal("10.01"), 10, Decimal("0.01")),
            ("no total", None, 0, None),
        ],
    ),
    "stale_records": (
        [
            *(supplier("stale", n) for n in (2, 3, 3)),
            supplier("stale", None, seen=9),
            *(claim("tied", 1, seen=n) for n in (1, 2)),
        ],
        "*",
        [(SUPPLIERS.table, "stale", None, day(9), day(3), 2)],
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    rows, columns, expected = EXAMPLES[job]
    tables = {
        feed.table: [row for row_feed, row in rows if row_feed == feed]
        for feed in FEEDS
    }
    result = cli.jobs()[job](spark, write_tables(tmp_path, tables))
    assert_same_rows(result.select(columns.split()), expected)

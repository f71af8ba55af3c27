"""DuckDB reference queries over the input tables, used to test the streaming jobs' final output."""

from changeledger.feeds import CLAIMS, LINES
from changeledger.plans.sql import (
    CLAIM_FACT,
    DELETED,
    changes,
    first_reached_at,
    union,
    valid_records,
)
from changeledger.reports.sql import SPEND

INGESTED_LINES = f"SELECT * EXCLUDE (record_id) FROM ({valid_records(LINES)})"

DELIVERED_CLAIM_HISTORY = f"""
    SELECT {", ".join(CLAIMS.record_columns)}, updated_at, _sdc_extracted_at AS valid_from,
           _sdc_lsn, {DELETED} AS is_deleted
    FROM raw_expense_claims"""

FIRST_DELIVERIES = """
    SELECT DISTINCT ON (line_item_id, _sdc_lsn) * FROM raw_expense_line_items
    ORDER BY line_item_id, _sdc_lsn, _sdc_extracted_at"""

PAYMENT_QUEUE = f"""
    SELECT claim_id, employee_id, total_amount, currency, approved_at, is_deleted
    FROM ({CLAIM_FACT}) WHERE is_awaiting_payment"""

MONTHLY_DEPARTMENT_SPEND = f"""
    SELECT date_trunc('month', updated_at)::DATE AS spend_month, employee_department,
           count(*) AS claim_count,
           (sum(total_amount) FILTER (NOT settled))::DECIMAL(30,2) AS approved_amount,
           (sum(total_amount) FILTER (settled))::DECIMAL(30,2) AS paid_amount
    FROM ({SPEND}) GROUP BY spend_month, employee_department"""

_MONITORED_CHANGES = union(
    changes(feed, kind)
    for feed, kinds in [
        (CLAIMS, ["status", "total_amount", "deleted"]),
        (
            LINES,
            ["amount", "category", "description", "receipt_url", "added", "deleted"],
        ),
    ]
    for kind in kinds
)

POST_APPROVAL_ALERTS = f"""
    FROM (SELECT *, {first_reached_at("approved")} AS first_approved_at FROM ({_MONITORED_CHANGES}) c)
    WHERE first_approved_at < valid_from
      AND (changed_field <> 'status' OR previous_value <> 'approved' OR current_value <> 'paid')"""

EARLY_ARRIVING_LINES = """
    SELECT *, if(claim_seen_at IS NULL, 'missing', 'late') AS outcome
    FROM (SELECT line_item_id, claim_id, min(_sdc_extracted_at) AS line_seen_at
          FROM raw_expense_line_items WHERE claim_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT claim_id, min(_sdc_extracted_at) AS claim_seen_at
               FROM raw_expense_claims GROUP BY ALL) USING (claim_id)
    WHERE claim_seen_at IS NULL OR claim_seen_at > line_seen_at + INTERVAL 1 HOUR"""

STATUS_ACTIVITY = """
    SELECT updated_at::DATE::TIMESTAMP AS window_start, status, count(*) AS version_count,
           count(_sdc_deleted_at) AS tombstones,
           count(*) FILTER (_sdc_extracted_at > updated_at + INTERVAL 24 HOUR) AS late_rows,
           max(_sdc_extracted_at) AS last_extracted_at
    FROM raw_expense_claims WHERE updated_at IS NOT NULL GROUP BY window_start, status"""

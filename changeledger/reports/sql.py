"""DuckDB reference queries over the input tables, used to verify the reports in tests."""

from changeledger.plans.sql import (
    SOURCE_ORDER,
    AUDIT_LOG,
    CLAIM_FACT,
    CLAIM_MILESTONES,
    CLAIMS_CURRENT,
    CLAIMS_IN_GBP,
    DELETED,
    EMPLOYEES_CURRENT,
    LAST_EXTRACTED_FIRST,
    LAST_WRITTEN_FIRST,
    LINES_CURRENT,
    first_reached_at,
)


def _as_of(expr: str, entity: str, time_col: str) -> str:
    """Build a subquery for `expr` on outer row `f`'s employee or supplier as of `time_col`."""
    return f"""(SELECT {expr} FROM raw_{entity}s p WHERE p.{entity}_id = f.{entity}_id
                AND p.updated_at <= f.{time_col} ORDER BY {LAST_WRITTEN_FIRST} LIMIT 1)"""


def _first_version(status: str) -> str:
    return f"""
        SELECT DISTINCT ON (claim_id) * FROM raw_expense_claims
        WHERE status = '{status}' AND updated_at IS NOT NULL AND NOT {DELETED}
        ORDER BY claim_id, {SOURCE_ORDER}"""


SPEND = f"""
    SELECT *, latest_status = 'paid' AS settled FROM ({CLAIM_FACT})
    WHERE latest_status = 'approved' OR latest_status = 'paid'"""

DEPARTMENT_SPEND = f"""
    SELECT updated_at AS date, employee_department,
           (sum(total_amount) FILTER (NOT settled))::DECIMAL(30,2) AS approved_amount,
           max(approved_at) FILTER (NOT settled) AS approved_at,
           (sum(total_amount) FILTER (settled))::DECIMAL(30,2) AS paid_amount,
           max(paid_at) FILTER (settled) AS paid_at
    FROM ({SPEND}) GROUP BY updated_at, employee_department"""

DEPARTMENT_SPEND_IN_MONTH = f"""
    SELECT employee_department, sum(approved_amount)::DECIMAL(30,2) AS approved_amount,
           sum(paid_amount)::DECIMAL(30,2) AS paid_amount
    FROM ({DEPARTMENT_SPEND}) WHERE strftime(date, '%Y-%m') = '2025-11'
    GROUP BY employee_department"""

SUPPLIER_CATEGORY_SPEND = f"""
    SELECT supplier_category, sum(total_amount)::DECIMAL(30,2) AS spend, is_awaiting_payment
    FROM ({SPEND}) GROUP BY supplier_category, is_awaiting_payment
    ORDER BY supplier_category NULLS LAST, is_awaiting_payment"""

DEPARTMENT_AT_APPROVAL = f"""
    SELECT claim_id, employee_id, total_amount, approved_at, employee_department,
           {_as_of("department", "employee", "approved_at")} AS department_at_approval
    FROM ({CLAIM_FACT}) f"""

MONTHLY_SPEND_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(spend_month, department, supplier_category)))::INT
               AS group_level,
           spend_month, department, supplier_category, count(*) AS claim_count,
           count(*) - count(amount_gbp) AS unconverted_claims,
           sum(amount_gbp)::DECIMAL(30,2) AS spend_gbp
    FROM (SELECT date_trunc('month', approved_at)::DATE AS spend_month, amount_gbp,
                 {_as_of("department", "employee", "approved_at")} AS department,
                 {_as_of("category", "supplier", "approved_at")} AS supplier_category
          FROM ({SPEND}) f JOIN ({CLAIMS_IN_GBP}) USING (claim_id)
          WHERE NOT is_deleted AND approved_at IS NOT NULL)
    GROUP BY ROLLUP (spend_month, department, supplier_category) HAVING count(*) > 0"""

MONTH_END_RESTATEMENT = f"""
    WITH months AS (
        SELECT DISTINCT claim_id, date_trunc('month', updated_at)::DATE AS report_month
        FROM raw_expense_claims WHERE updated_at IS NOT NULL),
    readings AS (
        SELECT *, false AS restated, report_month + INTERVAL 1 MONTH AS horizon FROM months
        UNION ALL SELECT *, true, 'infinity'::TIMESTAMP FROM months),
    known AS (
        SELECT DISTINCT ON (claim_id, report_month, restated) *
        FROM readings JOIN raw_expense_claims USING (claim_id) WHERE _sdc_extracted_at < horizon
        ORDER BY claim_id, report_month, restated, {LAST_EXTRACTED_FIRST}),
    placed AS (
        SELECT *, (SELECT department FROM raw_employees e WHERE e.employee_id = known.employee_id
                   AND e._sdc_extracted_at < horizon ORDER BY {LAST_EXTRACTED_FIRST} LIMIT 1
                  ) AS employee_department
        FROM known
        WHERE status IN ('approved', 'paid') AND date_trunc('month', updated_at) = report_month)
    SELECT report_month, employee_department, count(*) FILTER (NOT restated) AS reported_claims,
           coalesce(sum(total_amount) FILTER (NOT restated), 0)::DECIMAL(30,2) AS reported_amount,
           count(*) FILTER (restated) AS restated_claims,
           coalesce(sum(total_amount) FILTER (restated), 0)::DECIMAL(30,2) AS restated_amount
    FROM placed GROUP BY report_month, employee_department"""

AWAITING_PAYMENT = f"""
    SELECT claim_id, status AS latest_status, total_amount, true AS is_awaiting_payment
    FROM ({CLAIMS_CURRENT}) c WHERE status = 'approved' AND {first_reached_at("paid")} IS NULL"""

PAYMENT_AGING = f"""
    SELECT employee_department, currency,
           CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
                WHEN age <= 30 THEN '0-30' ELSE 'unknown' END AS age_band,
           count(*) AS claim_count, sum(total_amount)::DECIMAL(30,2) AS amount,
           min(approved_at) AS oldest_approved_at
    FROM (SELECT *, DATE '2025-11-19' - approved_at::DATE AS age FROM ({CLAIM_FACT}))
    WHERE is_awaiting_payment GROUP BY ALL"""

DAILY_PAYABLE_BALANCE = f"""
    WITH days AS (
        SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-11-19', INTERVAL 1 DAY))::DATE
                   AS balance_date),
    versions AS (
        SELECT *, {first_reached_at("paid")}::DATE AS paid_on,
               lead(updated_at::DATE) OVER (PARTITION BY claim_id ORDER BY {SOURCE_ORDER}) AS ends_on
        FROM raw_expense_claims c WHERE updated_at IS NOT NULL)
    SELECT balance_date, currency, count(*) AS open_claims,
           sum(total_amount)::DECIMAL(30,2) AS open_amount
    FROM versions JOIN days ON updated_at::DATE <= balance_date
         AND balance_date < least(ends_on, paid_on, 'infinity'::DATE)
    WHERE status = 'approved' AND NOT {DELETED} GROUP BY balance_date, currency"""

CYCLE_TIMES = f"""
    SELECT employee_department, stage, count(*) AS claim_count, avg(hours) AS mean_hours,
           quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
    FROM (SELECT employee_department, unnest(['review', 'payment']) AS stage,
                 epoch(unnest([approved_at - {first_reached_at("submitted")}, paid_at - approved_at]))
                     / 3600 AS hours
          FROM ({CLAIM_FACT}) c)
    WHERE hours >= 0 GROUP BY employee_department, stage"""

CHANGES_TO_REVIEW = f"""
    FROM ({AUDIT_LOG}) WHERE first_approved_at < valid_from AND is_approved_to_paid IS FALSE"""

POST_APPROVAL_CHANGES = f"""
    SELECT claim_id, entity_type, changed_field, current_value, previous_value, first_approved_at,
           valid_from, true AS changed_after_first_approval {CHANGES_TO_REVIEW}"""

POST_APPROVAL_SUMMARY = f"""
    SELECT r.*, a.total_amount AS approved_amount, c.total_amount AS current_amount,
           (c.total_amount - a.total_amount)::DECIMAL(30,2) AS amount_drift
    FROM (SELECT claim_id, first_approved_at, sum(weight)::BIGINT AS change_count,
                 sum(if(entity_type = 'line_item', weight, 0))::BIGINT AS line_change_count,
                 max(valid_from) AS last_changed_at,
                 string_agg(DISTINCT changed_field, ',' ORDER BY changed_field) AS changed_fields
          FROM (SELECT *, if(changed_field = 'added', 0.5, 1) AS weight {CHANGES_TO_REVIEW})
          GROUP BY claim_id, first_approved_at) r
    JOIN ({_first_version("approved")}) a ON a.claim_id = r.claim_id
    JOIN ({CLAIMS_CURRENT}) c ON c.claim_id = r.claim_id"""

RECONCILIATION_AT_APPROVAL = f"""
    WITH signed AS (
        SELECT claim_id AS signed_id, updated_at AS approved_at, total_amount
        FROM ({_first_version("approved")})),
    ever_named AS (
        SELECT DISTINCT claim_id AS signed_id, line_item_id FROM raw_expense_line_items),
    states AS (
        SELECT DISTINCT ON (signed_id, line_item_id) * EXCLUDE (approved_at, total_amount)
        FROM signed JOIN ever_named USING (signed_id)
        JOIN raw_expense_line_items USING (line_item_id) WHERE updated_at <= approved_at
        ORDER BY signed_id, line_item_id, {LAST_WRITTEN_FIRST})
    SELECT signed_id AS claim_id, approved_at, total_amount, count(line_item_id) AS line_count,
           count(line_item_id) - count(receipt_url) AS lines_without_receipt,
           coalesce(sum(amount), 0)::DECIMAL(30,2) AS line_total,
           (total_amount - line_total)::DECIMAL(30,2) AS difference
    FROM signed
    LEFT JOIN (FROM states WHERE claim_id = signed_id AND NOT {DELETED}) USING (signed_id)
    GROUP BY signed_id, approved_at, total_amount"""

_HAS_LEFT = "p._sdc_deleted_at IS NOT NULL OR employment_status = 'terminated'"
_IS_INACTIVE = "p._sdc_deleted_at IS NOT NULL OR NOT is_active"

APPROVAL_EXCEPTIONS = f"""
    WITH approvals AS ({_first_version("approved")}), payments AS ({_first_version("paid")})
    SELECT claim_id, finding, updated_at AS event_at, employee_id, supplier_id, total_amount
    FROM (SELECT *, 'employee_left' AS finding FROM approvals f
          WHERE {_as_of(_HAS_LEFT, "employee", "updated_at")}
          UNION ALL
          SELECT *, 'supplier_inactive' FROM approvals f
          WHERE {_as_of(_IS_INACTIVE, "supplier", "updated_at")}
          UNION ALL
          SELECT *, 'paid_unapproved' FROM payments p WHERE NOT EXISTS (
              FROM approvals a WHERE a.claim_id = p.claim_id
              AND (a.updated_at, a._sdc_extracted_at, a._sdc_lsn)
                  < (p.updated_at, p._sdc_extracted_at, p._sdc_lsn)))"""

REUSED_RECEIPTS = f"""
    SELECT line_item_id, claim_id, receipt_url, amount,
           count(DISTINCT claim_id) OVER (PARTITION BY receipt_url) AS claim_count,
           first_value(line_item_id) OVER (
               PARTITION BY receipt_url ORDER BY created_at NULLS LAST, line_item_id
           ) AS first_line_item_id
    FROM ({LINES_CURRENT}) WHERE NOT is_deleted AND claim_id IS NOT NULL AND receipt_url <> ''
    QUALIFY claim_count >= 2"""

LINE_MOVES = f"""
    SELECT line_item_id, moved_at, from_claim_id, to_claim_id, amount,
           (giver.approved_at < moved_at) IS TRUE AS from_claim_approved,
           (taker.approved_at < moved_at) IS TRUE AS to_claim_approved
    FROM (SELECT line_item_id, updated_at AS moved_at, lag(claim_id) OVER life AS from_claim_id,
                 claim_id AS to_claim_id, amount, row_number() OVER life AS n
          FROM raw_expense_line_items WHERE updated_at IS NOT NULL
          WINDOW life AS (PARTITION BY line_item_id ORDER BY {SOURCE_ORDER}))
    LEFT JOIN ({CLAIM_MILESTONES}) giver ON giver.claim_id = from_claim_id
    LEFT JOIN ({CLAIM_MILESTONES}) taker ON taker.claim_id = to_claim_id
    WHERE n > 1 AND from_claim_id IS DISTINCT FROM to_claim_id"""

STATUS_HISTORY = f"""
    SELECT claim_id, changed_field, current_value, valid_from FROM ({AUDIT_LOG})
    WHERE entity_id = 'EC-000000000' AND changed_field = 'status'
    ORDER BY valid_from DESC NULLS LAST"""

STATUS_TIMELINES = f"""
    SELECT claim_id, row_number() OVER life AS spell_number, status, updated_at AS entered_at,
           lead(updated_at) OVER life AS left_at, lead(status) OVER life AS next_status,
           epoch(left_at - updated_at) / 3600 AS hours_in_status
    FROM (FROM raw_expense_claims WHERE updated_at IS NOT NULL
          QUALIFY [status] IS DISTINCT FROM
                  lag([status]) OVER (PARTITION BY claim_id ORDER BY {SOURCE_ORDER}))
    WINDOW life AS (PARTITION BY claim_id ORDER BY {SOURCE_ORDER})"""

STATUS_TRANSITIONS = f"""
    SELECT status AS from_status, next_status AS to_status, count(*) AS step_count,
           count(DISTINCT claim_id) AS claim_count, avg(hours_in_status) AS mean_hours,
           (status || '>' || next_status IN (
               'draft>submitted', 'submitted>approved', 'submitted>rejected', 'submitted>on_hold',
               'on_hold>submitted', 'on_hold>approved', 'on_hold>rejected', 'rejected>draft',
               'rejected>submitted', 'approved>paid')) IS TRUE AS is_expected
    FROM ({STATUS_TIMELINES}) WHERE left_at IS NOT NULL GROUP BY status, next_status"""

APPROVAL_CYCLES = f"""
    SELECT claim_id, row_number() OVER life AS cycle_number,
           count(*) OVER (PARTITION BY claim_id) AS cycle_count, updated_at AS approved_at,
           total_amount AS approved_amount, previous_status,
           (total_amount - lag(total_amount) OVER life)::DECIMAL(30,2) AS amount_change
    FROM (SELECT *, lag(status) OVER (PARTITION BY claim_id ORDER BY {SOURCE_ORDER})
                        AS previous_status
          FROM raw_expense_claims WHERE updated_at IS NOT NULL AND NOT {DELETED})
    WHERE status = 'approved' AND previous_status IS DISTINCT FROM 'approved'
    WINDOW life AS (PARTITION BY claim_id ORDER BY {SOURCE_ORDER}) QUALIFY cycle_count >= 2"""

# `reach` is the transitive closure: it pairs each employee with every direct or indirect manager
# that exists in the employee table.
_REPORTING_CLOSURE_CTE = f"""
    WITH RECURSIVE staff AS ({EMPLOYEES_CURRENT}),
    steps AS (SELECT employee_id AS member, manager_id AS boss FROM staff
              WHERE manager_id IN (SELECT employee_id FROM staff)),
    reach AS (FROM steps UNION
              SELECT reach.member, steps.boss FROM reach JOIN steps ON steps.member = reach.boss),
    teams AS (FROM reach UNION SELECT employee_id, employee_id FROM staff)"""

MANAGER_CHAINS = f"""{_REPORTING_CLOSURE_CTE},
    roots AS (
        SELECT member, boss AS root_id, if(manager_id IS NULL, 'top', 'missing') AS ending
        FROM teams JOIN staff ON employee_id = boss WHERE boss NOT IN (SELECT member FROM steps))
    SELECT employee_id, manager_id, coalesce(ending, 'cycle') AS outcome, root_id,
           if(root_id IS NULL, NULL,
              (SELECT count(*) FROM reach WHERE reach.member = employee_id))::INT AS depth,
           employee_id IN (SELECT member FROM reach WHERE member = boss) AS on_cycle
    FROM staff LEFT JOIN roots ON member = employee_id"""

TEAM_SPEND = f"""{_REPORTING_CLOSURE_CTE}
    SELECT boss AS employee_id, count(DISTINCT member) AS team_size,
           coalesce(sum(total_amount) FILTER (member = boss), 0)::DECIMAL(30,2) AS own_spend,
           count(claim_id) AS team_claims,
           coalesce(sum(total_amount), 0)::DECIMAL(30,2) AS team_spend
    FROM teams LEFT JOIN ({SPEND}) s ON s.employee_id = member GROUP BY boss"""


def _connected_components_cte(memberships_sql: str) -> str:
    """Build CTEs that find connected components from `(member, shared)` pairs.

    `grouped` labels each linked member with the smallest member ID in its component.
    """
    return f"""
        WITH RECURSIVE holdings AS (SELECT DISTINCT * FROM ({memberships_sql}) AS held(member, shared)),
        links AS (SELECT DISTINCT a.member, b.member AS other
                  FROM holdings a JOIN holdings b USING (shared) WHERE a.member <> b.member),
        reach AS (SELECT member, member AS origin FROM links GROUP BY member
                  HAVING member < min(other)
                  UNION SELECT other, origin FROM reach JOIN links USING (member)),
        grouped AS (SELECT member, min(origin) AS group_id FROM reach GROUP BY member)"""


LINKED_CLAIM_GROUPS = f"""
    {_connected_components_cte("SELECT claim_id, line_item_id FROM raw_expense_line_items")}
    SELECT member AS claim_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM grouped"""

_SUPPLIER_IDENTIFIERS = """
    SELECT supplier_id, kind || nullif(translate(replace(text, ' ', ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM (SELECT supplier_id, unnest(['name', 'vat']) AS kind,
                 unnest([supplier_name, vat_number]) AS text FROM raw_suppliers)"""

SUPPLIER_IDENTITY_GROUPS = f"""{_connected_components_cte(_SUPPLIER_IDENTIFIERS)},
    members AS (SELECT DISTINCT supplier_id, coalesce(group_id, supplier_id) AS group_id
                FROM raw_suppliers LEFT JOIN grouped ON member = supplier_id),
    paid AS (SELECT supplier_id, sum(total_amount) AS spend FROM ({SPEND}) GROUP BY supplier_id)
    SELECT supplier_id, group_id, count(*) OVER firm AS group_size,
           coalesce(sum(spend) OVER firm, 0)::DECIMAL(30,2) AS group_spend
    FROM members LEFT JOIN paid USING (supplier_id) WINDOW firm AS (PARTITION BY group_id)"""

FINANCE_SUMMARY = f"""
    WITH spend AS (FROM ({CLAIM_FACT}) WHERE latest_status IN ('approved', 'paid'))
    SELECT report, item, state, count(*) AS claim_count, sum(total_amount)::DECIMAL(30,2) AS amount,
           count(*) FILTER (NOT is_deleted) AS live_claim_count,
           (sum(total_amount) FILTER (NOT is_deleted))::DECIMAL(30,2) AS live_amount
    FROM (SELECT 'department_spend' AS report, employee_department AS item,
                 latest_status AS state, *
          FROM spend WHERE date_trunc('month', updated_at) = '2025-11-01'
          UNION ALL SELECT 'awaiting_payment', claim_id, 'awaiting', *
          FROM spend WHERE is_awaiting_payment
          UNION ALL SELECT 'supplier_spend', supplier_category,
                           if(is_awaiting_payment, 'awaiting', 'not_awaiting'), * FROM spend)
    GROUP BY report, item, state"""

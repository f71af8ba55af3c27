"""DuckDB reference queries over the input tables, used to test the exact data quality checks."""

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES
from changeledger.plans.sql import (
    ALL_VERSIONS,
    CLAIMS_CURRENT,
    EMPLOYEES_CURRENT,
    LAGGED_FIELD_VALUES,
    LAST_EXTRACTED_FIRST,
    LINES_CURRENT,
    union,
)

MISSING_VALUES = union(
    f"""SELECT '{feed.table}' AS feed, {feed.key} AS entity_id, '{column}' AS column_name,
               _sdc_extracted_at, _sdc_lsn FROM {feed.table} WHERE {column} IS NULL"""
    for feed, column in [
        (CLAIMS, "employee_id"),
        (CLAIMS, "supplier_id"),
        (CLAIMS, "updated_at"),
        (LINES, "claim_id"),
        (LINES, "updated_at"),
        (EMPLOYEES, "updated_at"),
    ]
)

UNACCEPTED_VALUES = union(
    f"""SELECT '{feed.table}' AS feed, {feed.key} AS entity_id, '{column}' AS column_name,
               {column} AS value,
               [x FOR x IN {accepted.split()} IF x = lower(replace({column}, ' ', ''))][1]
                   AS probably_meant,
               is_deleted
        FROM ({current_sql}) WHERE NOT list_contains({accepted.split()}, {column})"""
    for feed, current_sql, column, accepted in [
        (
            CLAIMS,
            CLAIMS_CURRENT,
            "status",
            "draft submitted on_hold rejected approved paid",
        ),
        (
            EMPLOYEES,
            EMPLOYEES_CURRENT,
            "employment_status",
            "active on_leave terminated",
        ),
    ]
)

DUPLICATE_TIMESTAMPS = f"""
    SELECT feed, entity_id, updated_at AS valid_from, count(*) AS row_count,
           count(DISTINCT _sdc_lsn) AS change_count
    FROM ({ALL_VERSIONS}) WHERE feed <> 'raw_suppliers' AND updated_at IS NOT NULL
    GROUP BY feed, entity_id, updated_at HAVING count(*) > 1"""

UNKNOWN_PARENTS = union(
    f"""SELECT claim_id, '{party}_id' AS column_name, {party}_id AS missing_id
        FROM ({CLAIMS_CURRENT}) ANTI JOIN raw_{party}s USING ({party}_id)
        WHERE {party}_id IS NOT NULL""" for party in ("employee", "supplier")
)

NULLED_VALUES = f"""
    SELECT feed, entity_id, changed_field AS field, previous_value, valid_from FROM ({LAGGED_FIELD_VALUES})
    WHERE previous_value IS NOT NULL AND current_value IS NULL AND NOT is_deleted"""

ORPHAN_LINES = (
    f"SELECT * FROM ({LINES_CURRENT}) ANTI JOIN raw_expense_claims USING (claim_id)"
)

CLAIMS_WITHOUT_LINES = f"""
    SELECT * FROM ({CLAIMS_CURRENT}) ANTI JOIN ({LINES_CURRENT}) USING (claim_id)"""

UNRECONCILED_TOTALS = f"""
    SELECT *, (total_amount - line_total)::DECIMAL(30,2) AS difference
    FROM (SELECT claim_id, total_amount,
                 (SELECT coalesce(sum(amount), 0) FROM ({LINES_CURRENT}) l
                  WHERE l.claim_id = c.claim_id AND NOT l.is_deleted)::DECIMAL(30,2) AS line_total
          FROM ({CLAIMS_CURRENT}) c WHERE NOT is_deleted)
    WHERE total_amount IS DISTINCT FROM line_total"""

STALE_RECORDS = f"""
    WITH versions AS ({ALL_VERSIONS})
    SELECT feed, entity_id, c.updated_at AS current_updated_at,
           c._sdc_extracted_at AS current_extracted_at, max(v.updated_at) AS newest_updated_at,
           count(DISTINCT v._sdc_lsn) AS newer_versions
    FROM (SELECT DISTINCT ON (feed, entity_id) * FROM versions
          ORDER BY feed, entity_id, {LAST_EXTRACTED_FIRST}) c
    JOIN versions v USING (feed, entity_id)
    WHERE v.updated_at > coalesce(c.updated_at, '-infinity') GROUP BY ALL"""

DAILY_DELIVERIES = f"""
    WITH deliveries AS (
        SELECT *, _sdc_extracted_at::DATE AS extracted_on, row_number() OVER (
                      PARTITION BY feed, entity_id, _sdc_lsn ORDER BY _sdc_extracted_at) AS attempt
        FROM ({ALL_VERSIONS})),
    days AS (
        SELECT feed, unnest(generate_series(min(extracted_on), max(extracted_on),
                                            INTERVAL 1 DAY))::DATE AS extracted_on
        FROM deliveries GROUP BY feed)
    SELECT feed, extracted_on, count(entity_id) AS row_count,
           count(DISTINCT entity_id) AS key_count, count(*) FILTER (is_deleted) AS tombstones,
           count(*) FILTER (_sdc_extracted_at > updated_at + INTERVAL 24 HOUR) AS late_rows,
           count(*) FILTER (attempt > 1) AS redelivered
    FROM days LEFT JOIN deliveries USING (feed, extracted_on) GROUP BY feed, extracted_on"""

"""DuckDB reference queries that give tests the expected results of the scheduled jobs.

The queries are stateless: each computes the final table from the complete input feeds.
"""

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, Feed
from changeledger.plans.sql import (
    EXTRACTION_ORDER,
    AUDIT_LOG,
    CHECKS,
    CLAIM_FACT,
    DELETED,
    DIM_EMPLOYEES,
    DIM_SUPPLIERS,
    LAST_EXTRACTED_FIRST,
    LINES_CURRENT,
    audit_log,
    claim_fact,
    with_extraction_cutoff,
    union,
)


def _run_number_sql(time_col: str = "_sdc_extracted_at") -> str:
    return f"""CASE WHEN {time_col} <= '2025-07-01' THEN 1 WHEN {time_col} <= '2025-11-01' THEN 2
                    WHEN {time_col} <= '2025-11-12' THEN 3 ELSE 4 END"""


def _captured_versions_sql(feed: Feed) -> str:
    """Build SQL for the latest version per key and run, if newer than all earlier captures."""
    return f"""
        SELECT *, lead(updated_at) OVER (PARTITION BY {feed.key} ORDER BY run_number) AS valid_to
        FROM (FROM (SELECT DISTINCT ON ({feed.key}, run_number) *, {_run_number_sql()} AS run_number,
                           coalesce(updated_at, '-infinity') AS written
                    FROM {feed.table} ORDER BY {feed.key}, run_number, {LAST_EXTRACTED_FIRST})
              QUALIFY (written > max(written) OVER (
                  PARTITION BY {feed.key} ORDER BY run_number
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE)"""


CLAIM_SNAPSHOT = f"""
    SELECT {", ".join(CLAIMS.record_columns)}, updated_at AS valid_from, valid_to,
           {DELETED} AS is_deleted, run_number
    FROM ({_captured_versions_sql(CLAIMS)})"""

MISSED_CLAIM_CHANGES = f"""
    SELECT DISTINCT ON (claim_id, _sdc_lsn) * EXCLUDE (_sdc_deleted_at), {DELETED} AS is_deleted
    FROM raw_expense_claims ANTI JOIN ({_captured_versions_sql(CLAIMS)}) USING (claim_id, _sdc_lsn)
    ORDER BY claim_id, _sdc_lsn, _sdc_extracted_at"""

EMPLOYEE_SNAPSHOT_HISTORY = f"""
    SELECT {", ".join(EMPLOYEES.record_columns)}, updated_at AS valid_from, valid_to,
           _sdc_extracted_at,
           row_number() OVER (PARTITION BY employee_id ORDER BY run_number) AS version_number,
           {DELETED} AS is_deleted
    FROM ({_captured_versions_sql(EMPLOYEES)})"""

SNAPSHOT_AUDIT_LOG = f"""
    WITH captured_{CLAIMS.table} AS ({_captured_versions_sql(CLAIMS)}),
         captured_{LINES.table} AS ({_captured_versions_sql(LINES)})
    {audit_log("captured_{}")}"""

APPENDED_CLAIM_HISTORY = f"""
    SELECT DISTINCT {", ".join(CLAIMS.record_columns)}, updated_at, _sdc_extracted_at AS valid_from,
           _sdc_lsn, {DELETED} AS is_deleted, {_run_number_sql()} AS run_number
    FROM raw_expense_claims"""

LINE_INTERVALS = f"""
    SELECT {", ".join(LINES.record_columns)}, updated_at, _sdc_extracted_at AS valid_from,
           lead(_sdc_extracted_at) OVER life AS valid_to, _sdc_lsn,
           row_number() OVER life AS version_number, {DELETED} AS is_deleted
    FROM (SELECT DISTINCT * FROM raw_expense_line_items)
    WINDOW life AS (PARTITION BY line_item_id ORDER BY {EXTRACTION_ORDER})"""

AUDIT_LOG_BY_EXTRACTION = audit_log("(SELECT DISTINCT * FROM {})", EXTRACTION_ORDER)

MERGED_LINES = f"""
    SELECT *, (SELECT min({_run_number_sql("v.updated_at")}) FROM raw_expense_line_items v
               WHERE v.line_item_id = c.line_item_id) AS inserted_load,
           {_run_number_sql("updated_at")} AS updated_load
    FROM ({LINES_CURRENT}) c"""

_FACT_AFTER_EACH_RUN = union(
    f"""SELECT f AS fact, {run} AS run
        FROM ({claim_fact(f"(FROM {{}} WHERE {_run_number_sql()} <= {run})")}) f"""
    for run in range(1, 5)
)

MAINTAINED_CLAIM_FACT = f"""
    SELECT unnest(arg_max(fact, run)), max(run) AS changed_run
    FROM (FROM ({_FACT_AFTER_EACH_RUN})
          QUALIFY fact IS DISTINCT FROM lag(fact) OVER (PARTITION BY fact.claim_id ORDER BY run))
    GROUP BY fact.claim_id"""


def _claim_overview_sql(
    version_queries: dict[Feed, str], log_sql: str, time_col: str
) -> str:
    """Build claim fact SQL with milestones from `version_queries`, plus version and audit counts."""
    ctes = ", ".join(
        f"kept_{feed.table} AS ({query})" for feed, query in version_queries.items()
    )

    def count_sql(table: str, key: str = "claim_id", where: str = "true") -> str:
        return f"(SELECT count(*) FROM {table} t WHERE t.{key} = f.{key} AND {where})"

    return f"""
        WITH {ctes}, log AS ({log_sql})
        SELECT *, {count_sql(f"kept_{CLAIMS.table}")} AS claim_versions,
               {count_sql(f"kept_{LINES.table}")} AS line_versions,
               {count_sql(f"kept_{EMPLOYEES.table}", "employee_id")} AS employee_versions,
               {count_sql("log")} AS audit_rows,
               {count_sql("log", where="changed_after_first_approval AND NOT is_approved_to_paid")}
                   AS post_approval_changes
        FROM ({claim_fact(milestones="kept_{}", time=time_col)}) f"""


LOG_WAREHOUSE = _claim_overview_sql(
    {
        feed: f"SELECT DISTINCT * FROM {feed.table}"
        for feed in (CLAIMS, LINES, EMPLOYEES)
    },
    AUDIT_LOG_BY_EXTRACTION,
    "_sdc_extracted_at",
)
SNAPSHOT_WAREHOUSE = _claim_overview_sql(
    {feed: _captured_versions_sql(feed) for feed in (CLAIMS, LINES, EMPLOYEES)},
    SNAPSHOT_AUDIT_LOG,
    "updated_at",
)

# Maps each mart to its query and the key columns that identify a failing row.
_MARTS = {
    "dim_employees": (DIM_EMPLOYEES, "[employee_id]"),
    "dim_suppliers": (DIM_SUPPLIERS, "[supplier_id]"),
    "fct_expense_claims": (CLAIM_FACT, "[claim_id]"),
    "fct_expense_claim_audit_log": (AUDIT_LOG, "[entity_type, entity_id]"),
}
_FAILURE_CONDITIONS = {
    "not_null": "{column} IS NULL",
    "unique": "{column} IN (SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1)",
    "relationships": "{column} NOT IN (SELECT {column} FROM dim_{parent}s) AND {column} NOT NULL",
}
_MART_FAILURES = (
    "WITH "
    + ", ".join(
        f"{name} AS MATERIALIZED ({query})" for name, (query, _) in _MARTS.items()
    )
    + union(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
                   count(*) AS failures,
                   coalesce(list(DISTINCT to_json({_MARTS[model][1]})::VARCHAR), []) AS offenders
            FROM {model}
            WHERE {_FAILURE_CONDITIONS[check].format(model=model, column=column, parent=column[:-3])}"""
        for model, column, check in CHECKS
        if model in _MARTS
    )
)
_FAILURES_BY_RUN = union(
    f"SELECT {run} AS run_number, * FROM ({with_extraction_cutoff(cutoff, _MART_FAILURES)})"
    for run, cutoff in enumerate(
        ["2025-07-01", "2025-11-01", "2025-11-12", "infinity"], start=1
    )
)

CHECKS_BY_RUN = f"""
    SELECT run_number, model, column_name, check_name, failures, failures = 0 AS passed,
           len(offenders) - len(list_intersect(offenders, earlier)) AS new_offenders,
           len(earlier) - len(list_intersect(offenders, earlier)) AS cleared_offenders
    FROM (SELECT *, lag(offenders, 1, []) OVER (
              PARTITION BY model, column_name, check_name ORDER BY run_number) AS earlier
          FROM ({_FAILURES_BY_RUN}))"""

"""Reference implementations of the warehouse models in DuckDB SQL over the input tables.

The tests compare each Spark job with its reference query. The queries run on a single machine and
favour easily verified correctness over performance.
"""

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    FEEDS,
    FEEDS_WITH_HISTORY,
    LINES,
    SUPPLIERS,
    TIME,
    Feed,
)

LAST_EXTRACTED_FIRST = (
    "_sdc_extracted_at DESC, updated_at DESC NULLS LAST, _sdc_lsn DESC"
)
LAST_WRITTEN_FIRST = "updated_at DESC, _sdc_extracted_at DESC, _sdc_lsn DESC"
EXTRACTION_ORDER = "_sdc_extracted_at, updated_at NULLS FIRST, _sdc_lsn"
SOURCE_ORDER = "updated_at NULLS LAST, _sdc_extracted_at, _sdc_lsn"
DELETED = "(_sdc_deleted_at IS NOT NULL)"


def union(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def as_text(feed: Feed, field: str) -> str:
    if feed.fields[field] == TIME:
        return f"strftime({field}, '%Y-%m-%d %H:%M:%S')"
    return f"{field}::VARCHAR"


def current(feed: Feed, source_template: str = "{}", tiebreak: str = "") -> str:
    return f"""
        SELECT DISTINCT ON ({feed.key}) {", ".join(feed.record_columns)},
               updated_at, _sdc_extracted_at, {DELETED} AS is_deleted
        FROM {source_template.format(feed.table)} ORDER BY {feed.key}, {LAST_EXTRACTED_FIRST} {tiebreak}"""


def history(feed: Feed) -> str:
    return f"""
        SELECT {", ".join(feed.record_columns)}, updated_at AS valid_from,
               lead(updated_at) OVER (PARTITION BY {feed.key} ORDER BY updated_at, n) AS valid_to,
               _sdc_extracted_at, n AS version_number, {DELETED} AS is_deleted
        FROM (SELECT *, row_number() OVER (PARTITION BY {feed.key} ORDER BY {EXTRACTION_ORDER}) AS n
              FROM {feed.table})"""


def first_reached_at(
    status: str, claims_table: str = CLAIMS.table, time: str = "updated_at"
) -> str:
    """Return a correlated subquery for when the claim in outer row `c` first reached `status`."""
    return f"""(SELECT min(v.{time}) FROM {claims_table} v WHERE v.claim_id = c.claim_id
                AND v.status = '{status}' AND v._sdc_deleted_at IS NULL)"""


def claim_fact(
    source_template: str = "{}",
    tiebreak: str = "",
    milestones: str = "",
    time: str = "updated_at",
) -> str:
    claims_table = (milestones or source_template).format(CLAIMS.table)
    return f"""
        SELECT claim_id, c.employee_id, full_name AS employee_name,
               department AS employee_department, c.supplier_id, supplier_name,
               category AS supplier_category, total_amount, currency, status AS latest_status,
               submitted_at, c.updated_at, {first_reached_at("approved", claims_table, time)} AS approved_at,
               {first_reached_at("paid", claims_table, time)} AS paid_at,
               if({first_reached_at("paid", claims_table, time)} IS NULL, status = 'approved', false)
                   AS is_awaiting_payment,
               c.is_deleted
        FROM ({current(CLAIMS, source_template, tiebreak)}) c
        LEFT JOIN ({current(EMPLOYEES, source_template, tiebreak)}) who ON who.employee_id = c.employee_id
        LEFT JOIN ({current(SUPPLIERS, source_template, tiebreak)}) firm ON firm.supplier_id = c.supplier_id
    """


def changes(
    feed: Feed, change_type: str, source_template: str = "{}", order: str = SOURCE_ORDER
) -> str:
    """Return a query for one change type: a field name, 'deleted', 'added' or 'added to claim'."""
    time = order.split()[0].rstrip(",")
    previous_value = current_value = "NULL::VARCHAR"
    if change_type in feed.fields:
        previous_value = f"lag({as_text(feed, change_type)}) OVER life"
        current_value = as_text(feed, change_type)
        predicate = f"lag({time}) OVER life IS NOT NULL AND {previous_value} IS DISTINCT FROM {current_value}"
    elif change_type == "deleted":
        predicate = f"{DELETED} AND lag(_sdc_deleted_at) OVER life IS NULL"
    else:
        predicate = f"lag({time}) OVER life IS NULL"
    return f"""
        SELECT claim_id, '{"claim" if feed == CLAIMS else "line_item"}' AS entity_type,
               {"claim_id" if change_type == "added to claim" else feed.key} AS entity_id,
               '{change_type.split()[0]}' AS changed_field, {previous_value} AS previous_value,
               {current_value} AS current_value, {time} AS valid_from
        FROM {source_template.format(feed.table)}
        WINDOW life AS (PARTITION BY {feed.key} ORDER BY {order}) QUALIFY {predicate}"""


def audit_log(source_template: str = "{}", order: str = SOURCE_ORDER) -> str:
    line_events = ["added", "added to claim", "deleted"]
    change_types = {
        CLAIMS: ["status", "total_amount", "deleted"],
        LINES: ["amount", "category", "description", "receipt_url", *line_events],
    }
    changes_sql = union(
        changes(feed, change_type, source_template, order)
        for feed in change_types
        for change_type in change_types[feed]
    )
    first_approval_sql = first_reached_at(
        "approved", source_template.format(CLAIMS.table), order.split()[0].rstrip(",")
    )
    return f"""
        SELECT *, if(first_approved_at IS NULL, false, first_approved_at < valid_from)
                      AS changed_after_first_approval,
               if(changed_field = 'status', previous_value = 'approved' AND current_value = 'paid',
                  false) AS is_approved_to_paid
        FROM (SELECT *, {first_approval_sql} AS first_approved_at FROM ({changes_sql}) c)"""


def _previous_values(feed: Feed, id_columns: str, fields: list[str]) -> str:
    lag_exprs = (
        f"lag({field}) OVER life AS prev_{field}"
        for field in [*fields, "is_deleted", "valid_from"]
    )
    return f"""
        SELECT {id_columns}, valid_from, {", ".join(fields)}, is_deleted, {", ".join(lag_exprs)}
        FROM (SELECT *, updated_at AS valid_from, {DELETED} AS is_deleted FROM {feed.table})
        WINDOW life AS (PARTITION BY {feed.key} ORDER BY {SOURCE_ORDER})"""


def valid_records(feed: Feed) -> str:
    """Return a query for a feed's valid landed records, typed, with `record_id` and `file_name`."""
    csv_field_pattern = r'("(?:[^"]|"")*"|[^",\r\n]*)'
    type_rules = {
        "string": ("VARCHAR", "(?s).*"),
        "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
        "decimal(20,2)": ("DECIMAL(20,2)", r"[+-]?(\d+\.?\d*|\.\d+)"),
        "bigint": ("BIGINT", r"[+-]?\d+"),
        "boolean": ("BOOLEAN", "true|false"),
    }
    select_exprs, predicates = [], []
    for i, column in enumerate(feed.schema, start=1):
        sql_type, value_pattern = type_rules[column.dataType.simpleString()]
        cast_expr = f"TRY_CAST(nullif(cells[{i}], '') AS {sql_type})"
        select_exprs.append(f"{cast_expr} AS {column.name}")
        predicates.append(
            f"if(cells[{i}] = '', {column.name not in feed.identity},"
            f" regexp_full_match(cells[{i}], '{value_pattern}') AND {cast_expr} IS NOT NULL)"
        )
    return f"""
        SELECT record_id, file_name, {", ".join(select_exprs)}
        FROM (SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
                         FOR x IN regexp_extract_all(record_text || ',', '{csv_field_pattern},', 1)] AS cells
              FROM landed_records
              WHERE feed = '{feed.table}' AND record_no > 1
                AND regexp_full_match(record_text, '{",".join([csv_field_pattern] * len(feed.columns))}')
                AND file_name IN (SELECT file_name FROM landed_records WHERE record_no = 1
                                  AND record_text = '{",".join(feed.columns)}'))
        WHERE {" AND ".join(predicates)}"""


STAGED_CLAIMS = "SELECT * FROM raw_expense_claims"
STAGED_LINES = "SELECT * FROM raw_expense_line_items"
STAGED_EMPLOYEES = "SELECT * FROM raw_employees"
STAGED_SUPPLIERS = "SELECT * FROM raw_suppliers"

LINES_CSV_ROUND_TRIP = """
    SELECT * REPLACE (nullif(line_item_id, '') AS line_item_id, nullif(claim_id, '') AS claim_id,
                      nullif(description, '') AS description, nullif(currency, '') AS currency,
                      nullif(category, '') AS category, nullif(receipt_url, '') AS receipt_url)
    FROM raw_expense_line_items"""

CLAIMS_CURRENT = current(CLAIMS)
LINES_CURRENT = current(LINES)
EMPLOYEES_CURRENT = current(EMPLOYEES)
SUPPLIERS_CURRENT = current(SUPPLIERS)

CLAIMS_HISTORY = history(CLAIMS)
LINES_HISTORY = history(LINES)
EMPLOYEES_HISTORY = history(EMPLOYEES)

HISTORY_WITH_DELETIONS = f"""
    SELECT h.*, c.is_deleted AS entity_is_deleted
    FROM ({CLAIMS_HISTORY}) h JOIN ({CLAIMS_CURRENT}) c ON c.claim_id = h.claim_id"""

COMPACT_SUPPLIER_HISTORY = f"""
    WITH instants AS (
        SELECT DISTINCT ON (supplier_id, updated_at) *, {DELETED} AS is_deleted,
               [supplier_name, category, country, is_active::VARCHAR, vat_number,
                {DELETED}::VARCHAR] AS state
        FROM raw_suppliers WHERE updated_at IS NOT NULL ORDER BY supplier_id, {LAST_WRITTEN_FIRST}),
    starts AS (
        FROM instants
        QUALIFY state IS DISTINCT FROM
                lag(state) OVER (PARTITION BY supplier_id ORDER BY updated_at))
    SELECT supplier_id, supplier_name, category, country, is_active, vat_number,
           updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
           row_number() OVER life AS version_number, is_deleted
    FROM starts WINDOW life AS (PARTITION BY supplier_id ORDER BY updated_at)"""

ALL_VERSIONS = union(
    f"""SELECT '{feed.table}' AS feed, {feed.key} AS entity_id, _sdc_extracted_at, updated_at,
               _sdc_lsn, {DELETED} AS is_deleted FROM {feed.table}"""
    for feed in FEEDS
)

TIEBREAKS = f"""
    SELECT feed, entity_id, _sdc_extracted_at, updated_at, max(_sdc_lsn) AS _sdc_lsn,
           arg_max(is_deleted, _sdc_lsn) AS is_deleted, count(DISTINCT _sdc_lsn) AS tied_versions
    FROM (FROM ({ALL_VERSIONS}) QUALIFY 1 = rank() OVER (
              PARTITION BY feed, entity_id ORDER BY _sdc_extracted_at DESC, updated_at DESC))
    GROUP BY ALL"""

CLAIMS_AS_OF = f"""
    WITH truth AS (
        SELECT DISTINCT ON (claim_id) claim_id, status AS true_status,
               total_amount AS true_total_amount, {DELETED} AS true_is_deleted
        FROM raw_expense_claims WHERE updated_at <= '2025-06-30 18:00:00'
        ORDER BY claim_id, {LAST_WRITTEN_FIRST}),
    knowledge AS (
        SELECT DISTINCT ON (claim_id) claim_id, status AS known_status,
               total_amount AS known_total_amount, {DELETED} AS known_is_deleted
        FROM raw_expense_claims WHERE _sdc_extracted_at <= '2025-06-30 18:00:00'
        ORDER BY claim_id, {LAST_EXTRACTED_FIRST})
    SELECT *, true_status IS DISTINCT FROM known_status
              OR true_total_amount IS DISTINCT FROM known_total_amount
              OR true_is_deleted IS DISTINCT FROM known_is_deleted AS was_out_of_date
    FROM truth FULL JOIN knowledge USING (claim_id)"""

CLAIM_EMPLOYEE_TIMELINE = f"""
    WITH c AS (
        SELECT *, lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at) AS ends
        FROM (SELECT DISTINCT ON (claim_id, updated_at) * FROM raw_expense_claims
              WHERE updated_at IS NOT NULL ORDER BY claim_id, {LAST_WRITTEN_FIRST})),
    e AS (
        SELECT DISTINCT ON (employee_id, updated_at) * FROM raw_employees
        WHERE updated_at IS NOT NULL ORDER BY employee_id, {LAST_WRITTEN_FIRST}),
    cuts AS (
        SELECT *, updated_at AS valid_from FROM c
        UNION ALL
        SELECT c.*, e.updated_at FROM c JOIN e ON e.employee_id = c.employee_id
        WHERE e.updated_at > c.updated_at AND (ends IS NULL OR e.updated_at < ends))
    SELECT claim_id, valid_from,
           lead(valid_from) OVER (PARTITION BY claim_id ORDER BY valid_from) AS valid_to,
           cuts.employee_id, status, total_amount, department, cost_centre, manager_id
    FROM cuts ASOF LEFT JOIN e ON cuts.employee_id = e.employee_id AND valid_from >= e.updated_at"""

CLAIM_MILESTONES = f"""
    SELECT claim_id, {first_reached_at("approved")} AS approved_at, {first_reached_at("paid")} AS paid_at
    FROM (SELECT DISTINCT claim_id FROM raw_expense_claims) c"""
FIRST_APPROVALS = (
    f"SELECT claim_id, approved_at AS first_approved_at FROM ({CLAIM_MILESTONES})"
)

CLAIM_PREVIOUS_VALUES = _previous_values(CLAIMS, "claim_id", ["status", "total_amount"])
LINE_PREVIOUS_VALUES = _previous_values(
    LINES,
    "line_item_id, claim_id",
    ["amount", "category", "description", "receipt_url"],
)
CLAIM_STATUS_CHANGES = changes(CLAIMS, "status")
CLAIM_AMOUNT_CHANGES = changes(CLAIMS, "total_amount")
CLAIM_DELETIONS = changes(CLAIMS, "deleted")
CLAIM_LINE_ADDITIONS = changes(LINES, "added to claim")
LINE_ADDITIONS = changes(LINES, "added")
LINE_AMOUNT_CHANGES = changes(LINES, "amount")
LINE_CATEGORY_CHANGES = changes(LINES, "category")
LINE_DESCRIPTION_CHANGES = changes(LINES, "description")
LINE_RECEIPT_CHANGES = changes(LINES, "receipt_url")
LINE_DELETIONS = changes(LINES, "deleted")

# One row per version and business field, with the field's current and previous values as strings.
LAGGED_FIELD_VALUES = union(
    f"""SELECT '{feed.table}' AS feed, {feed.key} AS entity_id, '{field}' AS changed_field,
               lag({as_text(feed, field)}) OVER life AS previous_value,
               {as_text(feed, field)} AS current_value, updated_at AS valid_from,
               _sdc_extracted_at, _sdc_lsn, row_number() OVER life AS n, {DELETED} AS is_deleted
        FROM {feed.table} WINDOW life AS (PARTITION BY {feed.key} ORDER BY {SOURCE_ORDER})"""
    for feed in FEEDS
    for field in feed.fields
)

ALL_FIELD_CHANGES = f"""
    SELECT * EXCLUDE (n, is_deleted) FROM ({LAGGED_FIELD_VALUES})
    WHERE n > 1 AND previous_value IS DISTINCT FROM current_value
    UNION ALL
    SELECT feed, entity_id, happening, NULL, NULL, updated_at, _sdc_extracted_at, _sdc_lsn
    FROM (SELECT *, unnest([if(was_deleted IS NULL, 'added', NULL),
                            if(is_deleted AND was_deleted IS NOT TRUE, 'deleted', NULL),
                            if(was_deleted AND NOT is_deleted, 'restored', NULL)]) AS happening
          FROM (SELECT *, lag(is_deleted) OVER (PARTITION BY feed, entity_id ORDER BY {SOURCE_ORDER})
                              AS was_deleted FROM ({ALL_VERSIONS})))
    WHERE happening IS NOT NULL"""

DIM_EMPLOYEES = f"""
    SELECT * EXCLUDE (_sdc_extracted_at) RENAME (employment_status AS is_terminated)
    FROM (SELECT * REPLACE (employment_status = 'terminated' AS employment_status)
          FROM ({EMPLOYEES_CURRENT}))"""
DIM_SUPPLIERS = f"""
    SELECT * EXCLUDE (_sdc_extracted_at) RENAME (category AS supplier_category)
    FROM ({SUPPLIERS_CURRENT})"""
CLAIM_FACT = claim_fact()
AUDIT_LOG = audit_log()

LINE_FACT = f"""
    SELECT line_item_id, l.claim_id, description, amount, l.currency, category,
           receipt_url IS NOT NULL AS has_receipt, l.is_deleted, latest_status AS claim_status,
           f.is_deleted AS claim_is_deleted, employee_id, employee_department, supplier_id,
           supplier_category, approved_at
    FROM ({LINES_CURRENT}) l LEFT JOIN ({CLAIM_FACT}) f ON f.claim_id = l.claim_id"""

DIM_DATE = """
    SELECT d::DATE AS date_day, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
           month(d)::INT AS calendar_month, day(d)::INT AS day_of_month,
           isodow(d)::INT AS day_of_week, date_trunc('month', d)::DATE AS month_start,
           last_day(d) AS month_end
    FROM (SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE,
                                        INTERVAL 1 DAY)) AS d FROM raw_expense_claims)"""

DIM_FX_RATE = """
    WITH quotes AS (FROM fx_rates WHERE rate_to_gbp > 0),
    days AS (
        SELECT currency, unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM quotes),
                                                INTERVAL 1 DAY))::DATE AS date_day
        FROM quotes GROUP BY currency)
    SELECT DISTINCT ON (currency, date_day) currency, date_day, rate_to_gbp, rate_date AS quoted_on
    FROM days JOIN quotes USING (currency) WHERE rate_date <= date_day
    ORDER BY currency, date_day, rate_date DESC, published_at DESC"""

CLAIMS_IN_GBP = f"""
    WITH dated AS (
        SELECT claim_id, latest_status, currency, total_amount,
               coalesce(approved_at, updated_at)::DATE AS conversion_date FROM ({CLAIM_FACT})),
    rated AS (
        SELECT *, if(currency = 'GBP', 1, (
                      SELECT q.rate_to_gbp FROM fx_rates q WHERE q.currency = dated.currency
                      AND q.rate_to_gbp > 0 AND rate_date <= conversion_date
                      ORDER BY rate_date DESC, published_at DESC LIMIT 1
                  ))::DECIMAL(16,8) AS rate_to_gbp
        FROM dated)
    SELECT *, round(total_amount * rate_to_gbp, 2)::DECIMAL(30,2) AS amount_gbp FROM rated"""

# Model definitions as (layer, name, query, key column, deletion predicate).
_MODELS = [
    *(("staging", f"stg_{f.entity}", f"FROM {f.table}", f.key, DELETED) for f in FEEDS),
    *(
        ("intermediate", f"int_{f.entity}_current", current(f), f.key, "is_deleted")
        for f in FEEDS
    ),
    *(
        ("intermediate", f"int_{f.entity}_history", history(f), f.key, "is_deleted")
        for f in FEEDS_WITH_HISTORY
    ),
    ("marts", "dim_employees", DIM_EMPLOYEES, "employee_id", "is_deleted"),
    ("marts", "dim_suppliers", DIM_SUPPLIERS, "supplier_id", "is_deleted"),
    ("marts", "fct_expense_claims", CLAIM_FACT, "claim_id", "is_deleted"),
    (
        "marts",
        "fct_expense_claim_audit_log",
        AUDIT_LOG,
        "claim_id",
        "changed_field = 'deleted'",
    ),
]
_WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({query})" for _, name, query, _, _ in _MODELS
)

_RAW_TABLES = [("raw", f.table, None, f.key, DELETED) for f in FEEDS]


def _describe_models(models: list[tuple]) -> str:
    return _WITH_MODELS + union(f"""SELECT '{layer}' AS layer, '{name}' AS model,
                   '{"table" if layer in ("raw", "marts") else "view"}' AS kind,
                   count(*) AS row_count, count(DISTINCT {key}) AS key_count,
                   count(*) FILTER ({deletion_predicate}) AS deleted_count
            FROM {name}""" for layer, name, _, key, deletion_predicate in models)


def with_extraction_cutoff(cutoff: str, query: str) -> str:
    """Wrap `query` so that it reads only rows extracted at or before `cutoff`."""
    cutoff_predicate = f"_sdc_extracted_at <= '{cutoff}'"
    feed_ctes = (
        f"{feed.table} AS (FROM main.{feed.table} WHERE {cutoff_predicate})"
        for feed in FEEDS
    )
    return f"WITH {', '.join(feed_ctes)} FROM ({query})"


PUBLISHED_MODELS = _describe_models(_MODELS)

_CATALOG = _describe_models([*_RAW_TABLES, *_MODELS])
CATALOG_BY_PHASE = f"""
    WITH built AS ({with_extraction_cutoff("2025-11-12", _CATALOG)})
    SELECT 'built' AS phase, * FROM built
    UNION ALL SELECT 'loaded', * FROM built WHERE layer = 'marts'
    UNION ALL SELECT 'loaded', * FROM ({_CATALOG}) WHERE layer <> 'marts'"""

SPEND_MOVEMENTS = f"""
    WITH booked AS (
        SELECT *, if(status IN ('approved', 'paid') AND total_amount IS NOT NULL AND NOT {DELETED},
                     struct_pack(employee_id, supplier_id, currency, status, total_amount),
                     NULL) AS booking
        FROM raw_expense_claims),
    changed AS (
        SELECT *, lag(booking) OVER (PARTITION BY claim_id ORDER BY {EXTRACTION_ORDER}) AS earlier
        FROM booked QUALIFY booking IS DISTINCT FROM earlier)
    SELECT claim_id, _sdc_extracted_at AS posted_at, _sdc_lsn, movement, moved.employee_id,
           moved.supplier_id, moved.currency, moved.status,
           (sign * moved.total_amount)::DECIMAL(20,2) AS amount
    FROM (SELECT *, 'posting' AS movement, booking AS moved, 1 AS sign FROM changed
          UNION ALL SELECT *, 'reversal', earlier, -1 FROM changed)
    WHERE moved IS NOT NULL"""

_FAILURES = {
    "not_null": "SELECT count(*) - count({column}) FROM {model}",
    "unique": """SELECT count(*)
                 FROM (SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1)""",
    "relationships": "SELECT count({column}) FROM {model} ANTI JOIN dim_{parent}s USING ({column})",
}
CHECKS = [
    *((name, key, "not_null") for _, name, _, key, _ in _MODELS),
    *((f"stg_{f.entity}", "_sdc_extracted_at", "not_null") for f in FEEDS),
    *(
        (f"int_{f.entity}_history", "valid_from", "not_null")
        for f in FEEDS_WITH_HISTORY
    ),
    ("fct_expense_claim_audit_log", "valid_from", "not_null"),
    *((f"int_{f.entity}_current", f.key, "unique") for f in FEEDS),
    ("dim_employees", "employee_id", "unique"),
    ("dim_suppliers", "supplier_id", "unique"),
    ("fct_expense_claims", "claim_id", "unique"),
    *(
        ("fct_expense_claims", column, check)
        for column in ("employee_id", "supplier_id")
        for check in ("not_null", "relationships")
    ),
]

CHECK_REPORT = _WITH_MODELS + union(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
               failures, failures = 0 AS passed
        FROM ({_FAILURES[check].format(model=model, column=column, parent=column[:-3])})
             AS counted(failures)""" for model, column, check in CHECKS
)

STAGED_CLAIM_FILES = f"SELECT * EXCLUDE (record_id) FROM ({valid_records(CLAIMS)})"

_LOADED_RECORDS = union(
    f"""SELECT record_id, _sdc_extracted_at, _sdc_deleted_at, {amount}::DECIMAL(20,2) AS amount
        FROM ({valid_records(feed)})"""
    for feed, amount in zip(FEEDS, ["total_amount", "amount", "NULL", "NULL"])
)

LOAD_REPORT = f"""
    SELECT feed, file_name, count(_sdc_extracted_at) AS loaded,
           count(*) FILTER (record_no > 1 AND _sdc_extracted_at IS NULL) AS rejected,
           count(_sdc_deleted_at) AS tombstones, sum(amount)::DECIMAL(30,2) AS amount_sum,
           max(_sdc_extracted_at) AS last_extracted_at
    FROM landed_records LEFT JOIN ({_LOADED_RECORDS}) USING (record_id) GROUP BY feed, file_name"""

REFRESHED_CLAIM_FACT = (
    "WITH "
    + ", ".join(
        f"all_{feed.table} AS (FROM {feed.table} UNION ALL BY NAME ({valid_records(feed)}))"
        for feed in (CLAIMS, EMPLOYEES, SUPPLIERS)
    )
    + claim_fact("all_{}", ", record_id DESC NULLS LAST")
)

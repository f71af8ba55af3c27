"""Mart models: dimensions and facts, materialized as fully refreshed tables.

Each `run_` function writes to the warehouse under `output`, or to a temporary one, then reads the
table back and returns it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    CREATED_AT,
    EMPLOYEES,
    EXTRACTED_AT,
    LINES,
    LSN,
    MONEY,
    SUPPLIERS,
    UPDATED_AT,
)
from changeledger.functions.clocks import EXTRACTION_ORDER, day_of, is_tombstone
from changeledger.functions.columns import is_distinct_from, alias_columns
from changeledger.operators.changes import explode_changes
from changeledger.operators.checks import run_checks
from changeledger.operators.joins import lookup_join
from changeledger.operators.sequences import with_window_columns, previous
from changeledger.operators.versions import current
from changeledger.plans.audit import audit_log
from changeledger.plans.claims import claim_states, is_spend, get_milestones
from changeledger.plans.currency import daily_rates
from changeledger.plans.declared_checks import (
    DECLARED_CHECKS,
    MART_KEY_CHECKS,
    report_failures,
)
from changeledger.runtime import run_in_parallel
from changeledger.sources.store import Tables
from changeledger.sources.tables import (
    RawFeeds,
    read_feed,
    read_feeds,
    read_fx_rates,
    read_raw,
)
from changeledger.sources.warehouse import MARTS, Warehouse

DIM_EMPLOYEES = "dim_employees"
DIM_SUPPLIERS = "dim_suppliers"
CLAIM_FACT = "fct_expense_claims"
AUDIT_LOG = "fct_expense_claim_audit_log"
CORE_MARTS = (DIM_EMPLOYEES, DIM_SUPPLIERS, CLAIM_FACT, AUDIT_LOG)

TERMINATED = "terminated"

FACT_FIELDS = (
    "employee_id",
    "supplier_id",
    "total_amount",
    "currency",
    "submitted_at",
    UPDATED_AT,
)
FACT_COLUMNS = [
    "claim_id",
    "employee_id",
    "employee_name",
    "employee_department",
    "supplier_id",
    "supplier_name",
    "supplier_category",
    "total_amount",
    "currency",
    "latest_status",
    "submitted_at",
    UPDATED_AT,
    "approved_at",
    "paid_at",
    "is_awaiting_payment",
    "is_deleted",
]


def build_employee_dimension(employees_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each employee's current attributes, flagging terminated and deleted employees."""
    return current(employees_df, "employee_id").select(
        "employee_id",
        "full_name",
        "email",
        "department",
        "cost_centre",
        (F.col("employment_status") == TERMINATED).alias("is_terminated"),
        "manager_id",
        CREATED_AT,
        UPDATED_AT,
        "is_deleted",
        *extra_columns,
    )


def build_supplier_dimension(suppliers_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each supplier's current attributes, flagging deleted suppliers."""
    return (
        current(suppliers_df, "supplier_id")
        .select(*SUPPLIERS.record_columns, UPDATED_AT, "is_deleted", *extra_columns)
        .withColumnRenamed("category", "supplier_category")
    )


def with_employee(df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the current `employee_name` and `employee_department`; null if the employee is unknown."""
    attribute_columns = alias_columns(
        employee_name="full_name", employee_department="department"
    )
    return lookup_join(
        df, dimension_df.select("employee_id", *attribute_columns), "employee_id"
    )


def with_supplier(df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the current `supplier_name` and `supplier_category`; null if the supplier is unknown."""
    lookup_df = dimension_df.select("supplier_id", "supplier_name", "supplier_category")
    return lookup_join(df, lookup_df, "supplier_id")


def claim_fact(
    states_df: DataFrame, dim_employees_df: DataFrame, dim_suppliers_df: DataFrame
) -> DataFrame:
    """Return one row per claim by joining `claim_states` (with `FACT_FIELDS`) to both dimensions."""
    return with_supplier(
        with_employee(states_df, dim_employees_df), dim_suppliers_df
    ).select(FACT_COLUMNS)


def build_line_fact(raw_feeds: RawFeeds) -> DataFrame:
    """Return each current line item with its claim, department and supplier category.

    Claims are enriched first so that line items, the largest table, are joined only once.
    """
    states_df = claim_states(raw_feeds[CLAIMS], "employee_id", "supplier_id")
    enriched_df = with_supplier(
        with_employee(states_df, build_employee_dimension(raw_feeds[EMPLOYEES])),
        build_supplier_dimension(raw_feeds[SUPPLIERS]),
    )
    claims_df = enriched_df.select(
        "claim_id",
        *alias_columns(claim_status="latest_status", claim_is_deleted="is_deleted"),
        "employee_id",
        "employee_department",
        "supplier_id",
        "supplier_category",
        "approved_at",
    )
    lines_df = current(raw_feeds[LINES], "line_item_id").select(
        "line_item_id",
        "claim_id",
        "description",
        "amount",
        "currency",
        "category",
        F.isnotnull("receipt_url").alias("has_receipt"),
        "is_deleted",
    )
    return lookup_join(lines_df, claims_df, "claim_id")


def spend_movements(claims_df: DataFrame) -> DataFrame:
    """Return signed postings and reversals, dated by extraction so no closed period is restated.

    A booking is a non-deleted, approved or paid version with a non-null total. When it changes, the
    old one is reversed and the new one posted, so a claim's movements sum to its booked amount.
    """
    fields = ["employee_id", "supplier_id", "currency", "status"]
    is_booked = is_spend("status") & F.isnotnull("total_amount") & ~is_tombstone()
    booking = F.when(is_booked, F.struct(*fields, "total_amount")).alias("booking")
    order_columns = EXTRACTION_ORDER.order(claims_df)
    bookings_df = claims_df.select("claim_id", *order_columns, booking)
    lagged_df = with_window_columns(
        bookings_df, "claim_id", order_columns, before=previous("booking")
    )

    def build_movement(movement_type: str, booking_column: str, sign: int) -> Column:
        amount = (F.col(f"{booking_column}.total_amount") * sign).cast(MONEY)
        field_paths = {field: f"{booking_column}.{field}" for field in fields}
        entry = F.struct(
            *alias_columns(movement=F.lit(movement_type), **field_paths, amount=amount)
        )
        return F.when(F.isnotnull(booking_column), entry)

    return explode_changes(
        lagged_df.filter(is_distinct_from("booking", "before.booking")),
        [
            build_movement("reversal", "before.booking", -1),
            build_movement("posting", "booking", 1),
        ],
        "claim_id",
        F.col(EXTRACTED_AT).alias("posted_at"),
        LSN,
    )


def build_date_dimension(claims_df: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last claim update. Monday is day 1 of the week."""
    date_range = F.sequence(day_of(F.min(UPDATED_AT)), day_of(F.max(UPDATED_AT)))
    calendar_df = claims_df.agg(date_range.alias("days")).select(
        F.explode("days").alias("date_day")
    )
    return calendar_df.withColumns(
        {
            "calendar_year": F.year("date_day"),
            "calendar_quarter": F.quarter("date_day"),
            "calendar_month": F.month("date_day"),
            "day_of_month": F.dayofmonth("date_day"),
            "day_of_week": F.weekday("date_day") + 1,
            "month_start": F.trunc("date_day", "month"),
            "month_end": F.last_day("date_day"),
        }
    )


def write_claim_marts(tables: Tables, raw_feeds: RawFeeds) -> None:
    """Write both dimensions, then build and write the claim fact from the stored dimensions."""
    dimension_dfs = run_in_parallel(
        tables.spark,
        lambda: tables.replace(
            DIM_EMPLOYEES, build_employee_dimension(raw_feeds[EMPLOYEES])
        ),
        lambda: tables.replace(
            DIM_SUPPLIERS, build_supplier_dimension(raw_feeds[SUPPLIERS])
        ),
    )
    tables.replace(
        CLAIM_FACT,
        claim_fact(claim_states(raw_feeds[CLAIMS], *FACT_FIELDS), *dimension_dfs),
    )


def publish_checked(
    warehouse: Warehouse, model: str, write_marts: Callable[[Tables], object]
) -> DataFrame:
    """Write marts and validate the files before exposing them to readers (write-audit-publish).

    Check results are stored alongside the mart as `<model>_checks`.
    """

    def write_and_validate(tables: Tables) -> None:
        write_marts(tables)
        written_tables = {name: tables.read(name) for name in tables.written}
        checks = [check for check in DECLARED_CHECKS if check.model in written_tables]
        if checks:
            report_df = tables.replace(
                f"{model}_checks", run_checks(written_tables, checks).coalesce(1)
            )
            report_failures(report_df, blocking=MART_KEY_CHECKS)

    store = warehouse.store(MARTS)
    store.apply(write_and_validate)
    return warehouse.publish_view(MARTS, model, store.read(model))


def run_dim_employees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, validate and publish the employee dimension."""
    dimension_df = build_employee_dimension(read_feed(spark, data_dir, EMPLOYEES))
    return _publish(dimension_df, DIM_EMPLOYEES, output)


def run_dim_suppliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, validate and publish the supplier dimension."""
    dimension_df = build_supplier_dimension(read_feed(spark, data_dir, SUPPLIERS))
    return _publish(dimension_df, DIM_SUPPLIERS, output)


def run_claim_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, validate and publish the claim fact and both of its dimensions."""
    raw_feeds = read_raw(spark, data_dir, (CLAIMS, EMPLOYEES, SUPPLIERS))
    warehouse = Warehouse.at(spark, output)
    return publish_checked(
        warehouse, CLAIM_FACT, lambda tables: write_claim_marts(tables, raw_feeds)
    )


def run_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, validate and publish the audit log of claims and their line items."""
    return _publish(
        audit_log(*read_feeds(spark, data_dir, CLAIMS, LINES)), AUDIT_LOG, output
    )


def run_line_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the line item fact."""
    return _publish(
        build_line_fact(read_raw(spark, data_dir)), "fct_expense_line_items", output
    )


def run_spend_movements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the accounting postings and reversals for claim spend."""
    movements_df = spend_movements(read_feed(spark, data_dir, CLAIMS))
    return _publish(movements_df, "fct_spend_movements", output)


def run_milestone_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each claim's first approval and first payment timestamps as a separate mart."""
    return _publish(
        get_milestones(read_feed(spark, data_dir, CLAIMS)),
        "fct_claim_milestones",
        output,
    )


def run_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the date dimension."""
    return _publish(
        build_date_dimension(read_feed(spark, data_dir, CLAIMS)), "dim_date", output
    )


def run_dim_fx_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the daily exchange-rate dimension."""
    return _publish(daily_rates(read_fx_rates(spark, data_dir)), "dim_fx_rate", output)


def _publish(df: DataFrame, model: str, output: str | None) -> DataFrame:
    warehouse = Warehouse.at(df.sparkSession, output)
    return publish_checked(warehouse, model, lambda tables: tables.replace(model, df))

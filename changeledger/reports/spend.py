"""Spend reports: approved and paid amounts by department, supplier category and month.

Functions that take `fact` use the stored claim fact table. Their `run_` counterparts derive only
the required columns from the feeds. Amounts are summed without currency conversion unless the
column name ends in `_gbp`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, EXTRACTED_AT, SUPPLIERS, UPDATED_AT
from changeledger.functions.clocks import EXTRACTION_ORDER, in_month, month_of
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import TOTAL_TYPE, coalesce_zero
from changeledger.operators.changes import explode_changes
from changeledger.operators.joins import find_heavy_join_keys, join_as_of, lookup_join
from changeledger.operators.versions import greatest_row, aggregate_by_key
from changeledger.plans.claims import APPROVED, PAID, claim_states, is_spend
from changeledger.plans.currency import convert_to_gbp
from changeledger.plans.marts import (
    build_employee_dimension,
    build_supplier_dimension,
    with_employee,
    with_supplier,
)
from changeledger.runtime import run_in_parallel
from changeledger.sources.tables import read_feeds, read_fx_rates

# Default report date. Reports never read the system clock, so reruns are deterministic.
REPORT_DATE = date(2025, 11, 19)


def amount_if(status: str) -> Column:
    return F.when(F.col("latest_status") == status, F.col("total_amount"))


def department_spend(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Sum approved and paid spend by department and last update timestamp, aliased as `date`.

    This yields roughly one row per claim; use `department_spend_in_month` for totals.
    """
    status = F.col("latest_status")
    return (
        _filter_spend(fact, include_deleted)
        .groupBy(F.col(UPDATED_AT).alias("date"), "employee_department")
        .agg(
            *alias_columns(
                approved_amount=F.sum(amount_if(APPROVED)),
                approved_at=F.max(F.when(status == APPROVED, F.col("approved_at"))),
                paid_amount=F.sum(amount_if(PAID)),
                paid_at=F.max(F.when(status == PAID, F.col("paid_at"))),
            )
        )
    )


def department_spend_in_month(
    fact: DataFrame, as_of: date, include_deleted: bool = True
) -> DataFrame:
    """Sum approved and paid spend by department for claims last updated in `as_of`'s month."""
    return (
        _filter_spend(fact, include_deleted)
        .filter(in_month(UPDATED_AT, as_of))
        .groupBy("employee_department")
        .agg(
            *alias_columns(
                approved_amount=F.sum(amount_if(APPROVED)),
                paid_amount=F.sum(amount_if(PAID)),
            )
        )
    )


def supplier_category_spend(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Sum approved and paid spend by supplier category and whether it is awaiting payment."""
    return (
        _filter_spend(fact, include_deleted)
        .groupBy("supplier_category", "is_awaiting_payment")
        .agg(F.sum("total_amount").alias("spend"))
        .select("supplier_category", "spend", "is_awaiting_payment")
        .orderBy(F.asc_nulls_last("supplier_category"), "is_awaiting_payment")
    )


def department_at_approval(claims: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each claim with its employee's department, both current and as of first approval."""
    states = claim_states(claims, "employee_id", "total_amount")
    current_claims = with_employee(states, build_employee_dimension(employees)).select(
        "claim_id", "employee_id", "total_amount", "approved_at", "employee_department"
    )
    heavy_keys = find_heavy_join_keys("employee_id", claims, employees)
    return join_as_of(
        current_claims,
        employees,
        "employee_id",
        "approved_at",
        heavy_keys,
        department_at_approval="department",
    )


def monthly_spend_rollup(
    claims: DataFrame, employees: DataFrame, suppliers: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Roll up GBP spend on non-deleted claims by month, department and supplier category.

    Dimensions and FX rates are taken as of approval, so later transfers, recategorisations and
    rates do not affect the result. `group_level` is the number of grouping columns, from 0 for
    the grand total to 3, and distinguishes subtotals from null dimension values.
    """
    heavy_employee_keys, heavy_supplier_keys = run_in_parallel(
        claims.sparkSession,
        lambda: find_heavy_join_keys("employee_id", claims, employees),
        lambda: find_heavy_join_keys("supplier_id", claims, suppliers),
    )
    fields = ["employee_id", "supplier_id", "total_amount", "currency"]
    spend = (
        _filter_spend(claim_states(claims, *fields), include_deleted=False)
        .filter(F.isnotnull("approved_at"))
        .select(*fields, "approved_at")
    )
    spend = join_as_of(
        spend,
        employees,
        "employee_id",
        "approved_at",
        heavy_employee_keys,
        department="department",
    )
    spend = join_as_of(
        spend,
        suppliers,
        "supplier_id",
        "approved_at",
        heavy_supplier_keys,
        supplier_category="category",
    )
    dated_spend = spend.withColumns(
        {
            "approved_on": F.to_date("approved_at"),
            "spend_month": month_of("approved_at"),
        }
    )

    # Pre-aggregate at the finest grain so the rollup does not expand each claim into four rows.
    group_columns = ["spend_month", "department", "supplier_category"]
    pre_aggregated = (
        convert_to_gbp(dated_spend, fx_rates, "total_amount", "approved_on")
        .groupBy(group_columns)
        .agg(
            *alias_columns(
                claims=F.count("*"),
                priced=F.count("amount_gbp"),
                gbp=F.sum("amount_gbp"),
            )
        )
    )
    totals = alias_columns(
        group_level=len(group_columns) - F.bit_count(F.grouping_id()),
        claim_count=F.sum("claims"),
        unconverted_claims=F.sum(F.col("claims") - F.col("priced")),
        spend_gbp=F.sum("gbp").cast(TOTAL_TYPE),
    )
    return (
        pre_aggregated.rollup(group_columns)
        .agg(*totals)
        .select(
            "group_level",
            *group_columns,
            "claim_count",
            "unconverted_claims",
            "spend_gbp"
        )
    )


def month_end_restatement(claims: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare monthly department spend as reported at month end with its restated value.

    Each version is assigned a validity interval in extraction months, which avoids rerunning the
    report for every month. A claim version counts as reported if that interval includes the
    month in which it was updated.
    """
    fields = ["employee_id", "status", "total_amount", UPDATED_AT]
    spend = (
        _month_end_versions(claims, "claim_id", *fields)
        .withColumn("report_month", month_of(UPDATED_AT))
        .filter(is_spend("status") & F.isnotnull("report_month"))
    )
    is_current = F.isnull("superseded_in")
    is_valid_at_month_end = (F.col("known_in") <= F.col("report_month")) & (
        is_current | (F.col("report_month") < F.col("superseded_in"))
    )
    report_rows = explode_changes(
        spend,
        [
            F.when(is_valid_at_month_end, F.struct(F.lit(False).alias("restated"))),
            F.when(is_current, F.struct(F.lit(True).alias("restated"))),
        ],
        "report_month",
        "employee_id",
        "total_amount",
    )
    is_restated = F.col("restated")
    department_history = _month_end_versions(employees, "employee_id", "department")
    join_condition = F.when(is_restated, is_current).otherwise(is_valid_at_month_end)
    return (
        lookup_join(
            report_rows, department_history, "employee_id", where=join_condition
        )
        .groupBy("report_month", F.col("department").alias("employee_department"))
        .agg(
            *alias_columns(
                reported_claims=F.count_if(~is_restated),
                reported_amount=coalesce_zero(
                    F.sum(F.when(~is_restated, F.col("total_amount")))
                ),
                restated_claims=F.count_if(is_restated),
                restated_amount=coalesce_zero(
                    F.sum(F.when(is_restated, F.col("total_amount")))
                ),
            )
        )
    )


def read_claims_by_department(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Build a partial claim fact with `total_amount` and `fields`, skipping the supplier join."""
    claims, employees = read_feeds(spark, data_dir, CLAIMS, EMPLOYEES)
    states = claim_states(claims, "employee_id", "total_amount", *fields)
    return with_employee(states, build_employee_dimension(employees))


def run_department_spend(
    spark: SparkSession, data_dir: str, include_deleted: bool = True
) -> DataFrame:
    """Report approved and paid spend by department and time of last update."""
    return department_spend(
        read_claims_by_department(spark, data_dir, UPDATED_AT), include_deleted
    )


def run_department_spend_in_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    include_deleted: bool = True,
) -> DataFrame:
    """Report one month's approved and paid spend by department."""
    fact = read_claims_by_department(spark, data_dir, UPDATED_AT)
    return department_spend_in_month(fact, as_of, include_deleted)


def run_supplier_category_spend(
    spark: SparkSession, data_dir: str, include_deleted: bool = True
) -> DataFrame:
    """Report spend by supplier category."""
    claims, suppliers = read_feeds(spark, data_dir, CLAIMS, SUPPLIERS)
    states = claim_states(claims, "supplier_id", "total_amount")
    fact = with_supplier(states, build_supplier_dimension(suppliers))
    return supplier_category_spend(fact, include_deleted)


def run_department_at_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each claim to its employee's department as of approval."""
    return department_at_approval(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES))


def run_monthly_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend in GBP by month, department and supplier category, with subtotals."""
    feeds = read_feeds(spark, data_dir, CLAIMS, EMPLOYEES, SUPPLIERS)
    return monthly_spend_rollup(*feeds, read_fx_rates(spark, data_dir))


def run_month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and restated department spend for each month."""
    return month_end_restatement(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES))


def _filter_spend(fact: DataFrame, include_deleted: bool) -> DataFrame:
    return fact.filter(
        is_spend() if include_deleted else is_spend() & ~F.col("is_deleted")
    )


def _month_end_versions(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest version per key and extraction month (`known_in`).

    `superseded_in` is the extraction month of the next version, or null if there is none.
    """
    monthly_versions = aggregate_by_key(
        df.withColumn("known_in", month_of(EXTRACTED_AT)),
        [key, "known_in"],
        last=greatest_row(columns, EXTRACTION_ORDER.order(df)),
    )
    # Each key now has at most one row per month, regardless of its version count.
    next_version_month = F.lead("known_in").over(
        Window.partitionBy(key).orderBy("known_in")
    )
    return monthly_versions.select(
        key, "last.*", "known_in", next_version_month.alias("superseded_in")
    )

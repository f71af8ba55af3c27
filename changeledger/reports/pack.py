"""Publish the three finance reports together from the incrementally maintained claim fact table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, SUPPLIERS, UPDATED_AT
from changeledger.functions.clocks import in_month
from changeledger.functions.columns import ColumnLike, alias_columns
from changeledger.incremental.runs import schedule_runs
from changeledger.incremental.state import apply_fact_batch
from changeledger.incremental.warehouses import publish_marts
from changeledger.operators.changes import explode_changes
from changeledger.plans.claims import is_spend
from changeledger.plans.marts import CLAIM_FACT
from changeledger.reports import payables, spend
from changeledger.runtime import run_in_parallel
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import read_feeds
from changeledger.sources.warehouse import MARTS, REPORTS, Warehouse

SUMMARY = "finance_summary"


def finance_summary(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute the metrics of all three reports in one pass, with and without deleted claims."""

    def build_entry(
        report: str, condition: Column, item: str, state: ColumnLike
    ) -> Column:
        return F.when(
            condition,
            F.struct(*alias_columns(report=F.lit(report), item=item, state=state)),
        )

    is_awaiting_payment = F.col("is_awaiting_payment")
    in_report_month = in_month(UPDATED_AT, as_of)
    payment_state = F.when(is_awaiting_payment, "awaiting").otherwise("not_awaiting")
    entries = [
        build_entry(
            "department_spend",
            is_spend() & in_report_month,
            "employee_department",
            "latest_status",
        ),
        build_entry("awaiting_payment", is_awaiting_payment, "claim_id", payment_state),
        build_entry("supplier_spend", is_spend(), "supplier_category", payment_state),
    ]
    is_not_deleted = ~F.col("is_deleted")
    metrics = alias_columns(
        claim_count=F.count("*"),
        amount=F.sum("total_amount"),
        live_claim_count=F.count_if(is_not_deleted),
        live_amount=F.sum(F.when(is_not_deleted, F.col("total_amount"))),
    )
    report_rows = explode_changes(fact, entries, "total_amount", "is_deleted")
    return report_rows.groupBy("report", "item", "state").agg(*metrics)


def write_report_pack(
    store: Store, fact_table: str, as_of: date, include_deleted: bool = True
) -> None:
    """Overwrite the three reports and their summary together, from the catalog table `fact_table`.

    The table is resolved once, so all four outputs reflect the same run despite concurrent updates.
    """
    fact = store.spark.table(fact_table)
    reports = {
        "department_spend": spend.department_spend_in_month(
            fact, as_of, include_deleted
        ),
        "awaiting_payment": payables.awaiting_payment(fact, include_deleted),
        "supplier_spend": spend.supplier_category_spend(fact, include_deleted),
        SUMMARY: finance_summary(fact, as_of),
    }

    def write_reports(tables: Tables) -> None:
        run_in_parallel(
            store.spark,
            *(partial(tables.replace, *report) for report in reports.items())
        )

    store.apply(write_reports)


def run_report_pack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = spend.REPORT_DATE,
    include_deleted: bool = True,
) -> DataFrame:
    """Load the claim fact table incrementally, then build the finance reports via the catalog."""
    warehouse = Warehouse.at(spark, output)
    fact_store = warehouse.store("claim_fact")
    for run in schedule_runs():
        apply_fact_batch(
            fact_store, run, *read_feeds(spark, data_dir, CLAIMS, EMPLOYEES, SUPPLIERS)
        )
        if run.number == 1:
            publish_marts(warehouse, fact_store)

    report_store = warehouse.store(REPORTS)
    fact_table = warehouse.lasting_name(MARTS, CLAIM_FACT)
    new_session_store = Store(warehouse.fresh_session(), report_store.root)
    write_report_pack(new_session_store, fact_table, as_of, include_deleted)
    return report_store.read(SUMMARY)

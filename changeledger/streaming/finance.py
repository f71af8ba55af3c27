"""Streaming finance tables: the payment queue and monthly spend by department."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, UPDATED_AT
from changeledger.functions.clocks import month_of
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import coalesce_zero
from changeledger.incremental.state import (
    find_affected_claims,
    compute_batch_states,
    current_table_name,
    merge_claim_states,
    upsert_latest,
)
from changeledger.operators.joins import lookup_join, union_by_name
from changeledger.operators.versions import current, select_with_cdc_metadata
from changeledger.plans.claims import APPROVED, PAID, is_awaiting_payment, is_spend
from changeledger.plans.staging import for_each_feed
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds
from changeledger.streaming.files import replay_feeds
from changeledger.streaming.sinks import process_stream, process_streams

PAYMENT_QUEUE = "payment_queue"
DEPARTMENT_SPEND = "department_spend"

_GROUP_COLUMNS = ["spend_month", "employee_department"]


def keep_payment_queue(store: Store, claims: DataFrame) -> DataFrame:
    """Maintain the payment queue: add claims on approval, remove them when paid or withdrawn."""
    columns = ["employee_id", "total_amount", "currency"]

    def process_batch(tables: Tables, batch: DataFrame) -> None:
        changed_claims = merge_claim_states(
            tables, compute_batch_states(batch, *columns)
        )
        payable_claims = changed_claims.filter(is_awaiting_payment())
        queue_df = payable_claims.select(
            "claim_id", *columns, "approved_at", "is_deleted"
        )
        tables.replace_keys(PAYMENT_QUEUE, queue_df, changed_claims.select("claim_id"))

    process_stream(
        store,
        select_with_cdc_metadata(claims, "claim_id", "status", *columns),
        process_batch,
    )
    return store.read(PAYMENT_QUEUE)


def keep_department_spend(
    store: Store, claims: DataFrame, employees: DataFrame
) -> DataFrame:
    """Maintain approved and paid spend by month of last update and current department.

    Totals are updated incrementally. For each claim a batch affects, directly or through its
    employee, the previous contribution is subtracted and the new one added. Other claims are not
    reprocessed.
    """

    def process_batch(tables: Tables, batch: RawFeeds) -> None:
        latest_by_feed = {feed: current(df, feed.key) for feed, df in batch.items()}
        tables_by_sign = (
            {1: tables, -1: tables.frozen()}
            if DEPARTMENT_SPEND in tables
            else {1: tables}
        )
        upserted_dfs = for_each_feed(
            latest_by_feed,
            lambda feed, df: upsert_latest(
                tables, current_table_name(feed), df, feed.key
            ),
        )
        affected = find_affected_claims(
            tables, current_table_name(CLAIMS), dict(zip(latest_by_feed, upserted_dfs))
        )
        delta_tasks = (
            partial(_contributions, state, affected, sign)
            for sign, state in tables_by_sign.items()
        )
        deltas = run_in_parallel(tables.spark, *delta_tasks)
        previous_totals = tables.read(DEPARTMENT_SPEND, or_empty_like=deltas[0])
        tables.replace(
            DEPARTMENT_SPEND,
            _sum_contributions(union_by_name([previous_totals, *deltas])),
        )

    streams = {
        CLAIMS: select_with_cdc_metadata(
            claims, "claim_id", "employee_id", "status", "total_amount"
        ),
        EMPLOYEES: select_with_cdc_metadata(employees, "employee_id", "department"),
    }
    process_streams(store, streams, process_batch)
    return store.read(DEPARTMENT_SPEND).select(
        *_GROUP_COLUMNS,
        "claim_count",
        *(
            F.when(F.col(f"{status}_values") > 0, F.col(status)).alias(
                f"{status}_amount"
            )
            for status in (APPROVED, PAID)
        ),
    )


def run_stream_payment_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed into a queue of claims that await payment."""
    return keep_payment_queue(Store.at(spark), *replay_feeds(spark, data_dir, CLAIMS))


def run_stream_department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and employees into monthly spend totals by department."""
    streams = replay_feeds(spark, data_dir, CLAIMS, EMPLOYEES)
    return keep_department_spend(Store.at(spark), *streams)


def _contributions(tables: Tables, affected: KeySet, sign: int) -> DataFrame:
    """Return the affected claims' signed contributions to the totals.

    Non-null amounts are counted to distinguish a zero sum from a null one.
    """
    claims = materialize(
        tables.read(current_table_name(CLAIMS), keys=affected).filter(
            is_spend("status")
        )
    )
    employees = tables.read(
        current_table_name(EMPLOYEES), keys=KeySet(claims, "employee_id")
    )
    departments = employees.select("employee_id", "department")
    measures = {"claim_count": F.lit(sign)}
    for status in (APPROVED, PAID):
        amount = F.when(F.col("status") == status, F.col("total_amount"))
        measures |= {
            status: amount * sign,
            f"{status}_values": F.when(amount.isNotNull(), sign),
        }
    return lookup_join(claims, departments, "employee_id").select(
        *alias_columns(
            spend_month=month_of(UPDATED_AT),
            employee_department="department",
            **measures,
        )
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = {"claim_count": F.sum("claim_count")}
    for status in (APPROVED, PAID):
        sums |= {
            status: coalesce_zero(F.sum(status)),
            f"{status}_values": F.sum(f"{status}_values"),
        }
    return (
        contributions.groupBy(_GROUP_COLUMNS)
        .agg(*alias_columns(**sums))
        .filter("claim_count > 0")
    )

"""Incremental upserts into the current-state tables and the claim fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    EXTRACTED_AT,
    LINES,
    LSN,
    SUPPLIERS,
    UPDATED_AT,
    Feed,
)
from changeledger.functions.clocks import EXTRACTION_ORDER, SOURCE_ORDER, VersionOrder
from changeledger.incremental.runs import Run, schedule_runs
from changeledger.operators.joins import union_by_name
from changeledger.operators.merges import get_changed_rows, merge_rows
from changeledger.operators.versions import current
from changeledger.plans import marts
from changeledger.plans.claims import claim_states, is_awaiting_payment
from changeledger.plans.intermediate import current_columns
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.keys import KeySet
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds, read_feed, read_feeds

CLAIM_STATES = "claim_states"

# Stored rows retain these columns so that later batches can be ranked against them.
_ORDER_COLUMNS = (EXTRACTED_AT, LSN)


def current_table_name(feed: Feed) -> str:
    return f"{feed.entity}_current"


def upsert_latest(
    tables: Tables, name: str, rows: DataFrame, key: str, earliest: tuple[str, ...] = ()
) -> DataFrame:
    """Upsert one row per key, never letting an older extraction overwrite a newer one."""
    return merge_rows(
        tables, name, rows, key, EXTRACTION_ORDER.order(rows), earliest=earliest
    )


def compute_batch_states(
    claims: DataFrame, *fields: str, clock: VersionOrder = SOURCE_ORDER
) -> DataFrame:
    """Compute each claim's state and milestones within a batch, using the stored schema."""
    columns = dict.fromkeys([*fields, *EXTRACTION_ORDER.order(claims)])
    return claim_states(claims, *columns, clock=clock).drop("is_awaiting_payment")


def merge_claim_states(tables: Tables, states: DataFrame) -> DataFrame:
    """Upsert states and milestones from `compute_batch_states` and return the changed claims."""
    return upsert_latest(
        tables, CLAIM_STATES, states, "claim_id", ("approved_at", "paid_at")
    )


def get_latest_versions(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest version of each key in a batch, using the current-state table schema."""
    return current(rows, feed.key).select(*current_columns(feed), LSN)


def merge_load(
    store: Store, run: Run, rows: DataFrame, feed: Feed, cut_by: str = EXTRACTED_AT
) -> None:
    """Merge new rows, up to the run's cutoff on the `cut_by` column, into a current-state table.

    `inserted_load` is the first load containing a key; `updated_load` supplied its current row.
    """
    load_columns = dict.fromkeys(["inserted_load", "updated_load"], F.lit(run.number))

    def transaction(tables: Tables) -> None:
        batch = run.take_in(tables, feed, rows, cut_by).batch
        latest_df = get_latest_versions(batch, feed).withColumns(load_columns)
        upsert_latest(
            tables,
            current_table_name(feed),
            latest_df,
            feed.key,
            earliest=("inserted_load",),
        )

    store.apply(transaction, run.number)


def read_current(store: Store, feed: Feed) -> DataFrame:
    return store.read(current_table_name(feed)).drop(LSN)


def update_fact(
    tables: Tables,
    run: Run,
    states: DataFrame,
    employees: DataFrame,
    suppliers: DataFrame,
) -> None:
    """Update the dimensions and fact from claim states and new employee and supplier versions.

    `states` comes from `compute_batch_states`. A fact row is recomputed only if its claim, employee
    or supplier changed, and written only if it differs, with `changed_run` set to the run number.
    """
    employee_dim = marts.build_employee_dimension(employees, *_ORDER_COLUMNS)
    supplier_dim = marts.build_supplier_dimension(suppliers, *_ORDER_COLUMNS)
    changes = run_in_parallel(
        tables.spark,
        lambda: merge_claim_states(tables, states),
        lambda: upsert_latest(tables, marts.DIM_EMPLOYEES, employee_dim, "employee_id"),
        lambda: upsert_latest(tables, marts.DIM_SUPPLIERS, supplier_dim, "supplier_id"),
    )

    def build_fact(claims: DataFrame, *dimensions: DataFrame) -> DataFrame:
        flagged_df = claims.withColumn("is_awaiting_payment", is_awaiting_payment())
        return marts.claim_fact(flagged_df, *dimensions)

    if marts.CLAIM_FACT in tables:
        changes_by_feed = dict(zip((CLAIMS, EMPLOYEES, SUPPLIERS), changes))
        affected_keys = find_affected_claims(tables, CLAIM_STATES, changes_by_feed)
        claims = materialize(tables.read(CLAIM_STATES, keys=affected_keys))
        dimensions = run_in_parallel(
            tables.spark,
            lambda: tables.read(
                marts.DIM_EMPLOYEES, keys=KeySet(claims, "employee_id")
            ),
            lambda: tables.read(
                marts.DIM_SUPPLIERS, keys=KeySet(claims, "supplier_id")
            ),
        )
        existing_df = tables.read(marts.CLAIM_FACT, keys=affected_keys).drop(
            "changed_run"
        )
        updates_df = get_changed_rows(
            build_fact(claims, *dimensions), existing_df, "claim_id"
        )
    else:
        updates_df = build_fact(*changes)
    upsert_df = updates_df.withColumn("changed_run", F.lit(run.number))
    tables.upsert(marts.CLAIM_FACT, upsert_df, "claim_id")


def apply_fact_batch(
    store: Store,
    run: Run,
    claims: DataFrame,
    employees: DataFrame,
    suppliers: DataFrame,
) -> None:
    """Apply new rows from the three feeds to both dimensions and the claim fact in one commit."""

    def transaction(tables: Tables) -> None:
        arrivals = run.take_in_all(
            tables, {CLAIMS: claims, EMPLOYEES: employees, SUPPLIERS: suppliers}
        )
        states = compute_batch_states(arrivals[CLAIMS].batch, *marts.FACT_FIELDS)
        update_fact(
            tables, run, states, arrivals[EMPLOYEES].batch, arrivals[SUPPLIERS].batch
        )

    store.apply(transaction, run.number)


def find_affected_claims(
    tables: Tables, claims: str, changes_by_feed: RawFeeds
) -> KeySet:
    """Return keys in table `claims` whose rows changed or reference a changed employee or supplier.

    `changes_by_feed` has one row per changed key of each feed. Only key columns are read.
    """
    referencing_claims = (
        tables.mentions(claims, KeySet(rows, feed.key, distinct=True))
        for feed, rows in changes_by_feed.items()
        if feed != CLAIMS
    )
    ids = union_by_name(
        rows.select("claim_id")
        for rows in (changes_by_feed[CLAIMS], *referencing_claims)
    )
    return KeySet(materialize(ids.distinct()), "claim_id", distinct=True)


def run_incremental_line_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert line versions into a current-state table in successive loads split by source time."""
    store = Store.at(spark, output)
    lines = read_feed(spark, data_dir, LINES)
    for run in schedule_runs():
        merge_load(store, run, lines, LINES, cut_by=UPDATED_AT)
    return read_current(store, LINES)


def run_incremental_claim_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update both dimensions and the claim fact over scheduled runs."""
    store = Store.at(spark, output)
    feeds = read_feeds(spark, data_dir, CLAIMS, EMPLOYEES, SUPPLIERS)
    for run in schedule_runs():
        apply_fact_batch(store, run, *feeds)
    return store.read(marts.CLAIM_FACT)

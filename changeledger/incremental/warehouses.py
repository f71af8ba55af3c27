"""Scheduled jobs that load and validate the whole warehouse and publish it as SQL views.

Each run updates the histories, audit log, dimensions, claim fact and check report in one commit.
The *log* design retains every version, timestamped by extraction time. The *snapshot* design
retains only the versions current at each run, timestamped by source time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    EMPLOYEES,
    EXTRACTED_AT,
    FEEDS,
    FEEDS_WITH_HISTORY,
    LINES,
    LSN,
    SUPPLIERS,
    Feed,
)
from changeledger.functions.clocks import EXTRACTION_ORDER
from changeledger.functions.columns import alias_columns
from changeledger.incremental import history, snapshots
from changeledger.incremental.checked import CHECK_REPORTS, validate_run
from changeledger.incremental.runs import Run, schedule_runs
from changeledger.incremental.state import compute_batch_states, update_fact
from changeledger.operators.joins import lookup_join
from changeledger.plans import marts
from changeledger.plans.audit import LOG_COLUMNS, needs_review
from changeledger.plans.claims import get_milestones
from changeledger.runtime import run_in_parallel
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import read_verified_raw
from changeledger.sources.warehouse import INTERMEDIATE, MARTS, QUALITY, Warehouse

# Published columns of each stored mart. The remaining columns are only needed by the next run.
_MART_COLUMNS = {
    marts.DIM_EMPLOYEES: f"* EXCEPT ({EXTRACTED_AT}, {LSN})",
    marts.DIM_SUPPLIERS: f"* EXCEPT ({EXTRACTED_AT}, {LSN})",
    marts.CLAIM_FACT: ", ".join(marts.FACT_COLUMNS),
    marts.AUDIT_LOG: ", ".join(LOG_COLUMNS),
}


def apply_log_run(
    store: Store, run: Run, *feeds: DataFrame, full_rebuild: bool = False
) -> None:
    """Apply one run of the log design to the four `FEEDS`. A full rebuild resets every table."""

    def transaction(tables: Tables) -> None:
        if full_rebuild:
            for name in list(tables):
                tables.forget(name)
            for feed in FEEDS:
                run.forget(tables, feed)
        arrivals = run.take_in_all(tables, dict(zip(FEEDS, feeds, strict=True)))
        batches = run_in_parallel(
            tables.spark, *(arrivals[feed].set_aside for feed in FEEDS_WITH_HISTORY)
        )
        history_arrivals = dict(zip(FEEDS_WITH_HISTORY, batches))
        arrivals |= history_arrivals
        states = compute_batch_states(
            arrivals[CLAIMS].batch, *marts.FACT_FIELDS, clock=EXTRACTION_ORDER
        )
        run_in_parallel(
            tables.spark,
            lambda: history.append_all_and_audit(tables, run, history_arrivals),
            lambda: update_fact(
                tables,
                run,
                states,
                arrivals[EMPLOYEES].batch,
                arrivals[SUPPLIERS].batch,
            ),
        )
        validate_run(tables, run, _history_tables_by_model(history.history_name))

    store.apply(transaction, run.number)


def apply_snapshot_run(store: Store, run: Run, *feeds: DataFrame) -> None:
    """Apply one run of the snapshot design to the four `FEEDS`.

    Claim state uses all versions, but approval and payment milestones use only captured versions.
    """

    def transaction(tables: Tables) -> None:
        arrivals = run.take_in_all(tables, dict(zip(FEEDS, feeds, strict=True)))
        history_arrivals = {feed: arrivals[feed] for feed in FEEDS_WITH_HISTORY}
        snapshot_results = snapshots.capture_all_snapshots(
            tables, run, history_arrivals
        )
        # With late-arriving data, the snapshot's candidate rows differ from the batch's rows.
        claims, employees = (
            (
                arrivals[feed].batch
                if arrivals[feed].reopened_days
                else snapshot_results[feed].latest
            )
            for feed in (CLAIMS, EMPLOYEES)
        )
        states = compute_batch_states(claims, *marts.FACT_FIELDS).drop(
            "approved_at", "paid_at"
        )
        states = states.join(
            get_milestones(snapshot_results[CLAIMS].opened), "claim_id", "left"
        )
        run_in_parallel(
            tables.spark,
            lambda: snapshots.audit_snapshot_changes(tables, snapshot_results),
            lambda: update_fact(
                tables, run, states, employees, arrivals[SUPPLIERS].batch
            ),
        )
        validate_run(tables, run, _history_tables_by_model(snapshots.snapshot_name))

    store.apply(transaction, run.number)


def publish_marts(warehouse: Warehouse, store: Store) -> None:
    """Publish the marts and check reports in `store` as persistent views that track new runs."""
    layers = dict.fromkeys(_MART_COLUMNS, MARTS) | {CHECK_REPORTS: QUALITY}
    table_names = [name for name in store.tables() if name in layers]
    for name, source_table in zip(table_names, warehouse.follow(store, *table_names)):
        query = f"SELECT {_MART_COLUMNS.get(name, '*')} FROM {source_table}"
        warehouse.define_view(layers[name], name, query)


def publish_models(warehouse: Warehouse, store: Store) -> None:
    """Publish the marts in `store` and a history view over each history or snapshot table."""
    publish_marts(warehouse, store)
    tables = store.tables()
    for feed in FEEDS:
        if history.history_name(feed) in tables:
            history.publish_scd2_view(warehouse, store, feed, _history_model_name(feed))
        elif snapshots.snapshot_name(feed) in tables:
            snapshots.publish_history(warehouse, store, feed, _history_model_name(feed))


def build_claim_overview(warehouse: Warehouse) -> DataFrame:
    """Return the published claim fact with version and audit row counts for each claim."""

    def read_model(layer: str, name: str) -> DataFrame:
        return warehouse.spark.table(warehouse.lasting_name(layer, name))

    def count_versions(feed: Feed, key: str, alias: str) -> DataFrame:
        return (
            read_model(INTERMEDIATE, _history_model_name(feed))
            .groupBy(key)
            .agg(F.count("*").alias(alias))
        )

    audit_aggs = alias_columns(
        audit_rows=F.count("*"), post_approval_changes=F.count_if(needs_review())
    )
    count_dfs = [
        count_versions(CLAIMS, "claim_id", "claim_versions"),
        count_versions(LINES, "claim_id", "line_versions"),
        count_versions(EMPLOYEES, "employee_id", "employee_versions"),
        read_model(MARTS, marts.AUDIT_LOG).groupBy("claim_id").agg(*audit_aggs),
    ]
    claim_counts, line_counts, employee_counts, audit_counts = count_dfs
    fact = read_model(MARTS, marts.CLAIM_FACT)
    for counts_df in (claim_counts, line_counts, audit_counts):
        fact = fact.join(counts_df, "claim_id", "left")
    count_columns = [name for df in count_dfs for name in df.columns[1:]]
    overview = lookup_join(fact, employee_counts, "employee_id").fillna(
        0, count_columns
    )
    return overview.select(*marts.FACT_COLUMNS, *count_columns)


def run_log_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the append-only histories, audit log, dimensions and claim fact."""
    return _backfill(Warehouse.at(spark, output), data_dir, "log_design", apply_log_run)


def run_snapshot_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the snapshots, audit log, dimensions and claim fact."""
    return _backfill(
        Warehouse.at(spark, output), data_dir, "snapshot_design", apply_snapshot_run
    )


def _backfill(
    warehouse: Warehouse, data_dir: str, folder: str, apply_run: Callable
) -> DataFrame:
    store = warehouse.store(folder)
    feeds = read_verified_raw(warehouse.spark, data_dir).values()
    first_run, *remaining_runs = schedule_runs()
    apply_run(store, first_run, *feeds)
    publish_models(warehouse, store)
    for run in remaining_runs:
        apply_run(store, run, *feeds)
    return build_claim_overview(warehouse)


def _history_model_name(feed: Feed) -> str:
    return f"int_{feed.entity}_history"


def _history_tables_by_model(table: Callable[[Feed], str]) -> dict[str, str]:
    return {_history_model_name(feed): table(feed) for feed in FEEDS_WITH_HISTORY}

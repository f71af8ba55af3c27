"""Tests for incremental jobs: arbitrary batching, idempotency, late data and minimal rewrites."""

import random

import pytest

from changeledger import cli
from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, SUPPLIERS
from changeledger.incremental import audit_repair, history, snapshots, state
from changeledger.incremental.runs import Run
from changeledger.plans import marts
from changeledger.plans import sql as model_sql
from changeledger.sources.store import Store
from changeledger.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import day, make_feed_df, make_feed_row, write_tables

pytestmark = pytest.mark.concurrent


def out_of_order_batches(spark, tables, base_dir, *feeds):
    """Split rows randomly over three runs; yield each run, its cumulative feeds and their path."""
    rng = random.Random(0)
    assignments = {
        f: [(rng.randrange(3) + 1, row) for row in tables[f.table]] for f in feeds
    }
    for run_number in (1, 2, 3):
        delivered = {
            f.table: [row for n, row in assignments[f] if n <= run_number]
            for f in feeds
        }
        feed_dfs = [make_feed_df(spark, f, delivered[f.table]) for f in feeds]
        yield Run(run_number), feed_dfs, write_tables(
            base_dir / f"seen{run_number}", delivered
        )


def read_latest_write(store, table):
    return store.spark.read.parquet(store.tables().locations(table)[-1])


def test_audit_log_matches_full_rebuild_after_every_batch(
    spark, store, hostile, tmp_path
):
    for run, feed_dfs, data_dir in out_of_order_batches(
        spark, hostile, tmp_path, CLAIMS, LINES
    ):
        for _ in range(2):
            audit_repair.apply_audit_batch(store, run, *feed_dfs)
        assert_matches_sql(
            audit_repair.read_audit_log(store), model_sql.AUDIT_LOG, data_dir
        )


def test_claim_fact_matches_full_rebuild_after_every_batch(
    spark, store, hostile, tmp_path
):
    feeds = CLAIMS, EMPLOYEES, SUPPLIERS
    for run, feed_dfs, data_dir in out_of_order_batches(
        spark, hostile, tmp_path, *feeds
    ):
        for _ in range(2):
            state.apply_fact_batch(store, run, *feed_dfs)
        fact_df = store.read(marts.CLAIM_FACT).drop("changed_run")
        assert_matches_sql(fact_df, model_sql.CLAIM_FACT, data_dir)


def test_late_first_version_reassigns_addition_and_rewrites_only_its_line(spark, store):
    empty_claims_df = make_feed_df(spark, CLAIMS, [])
    initial_rows = [
        make_feed_row(LINES, "moved", 2, claim_id="b"),
        make_feed_row(LINES, "still", 2, claim_id="b"),
    ]
    late_rows = [make_feed_row(LINES, "moved", 1, seen=9, claim_id="a")]
    for run_number, lines in enumerate(
        [initial_rows, initial_rows + late_rows], start=1
    ):
        lines_df = make_feed_df(spark, LINES, lines)
        audit_repair.apply_audit_batch(
            store, Run(run_number), empty_claims_df, lines_df
        )
    assert_same_rows(
        audit_repair.read_audit_log(store).select("claim_id", "entity_id"),
        [("a", "a"), ("a", "moved"), ("b", "b"), ("b", "still")],
    )
    rewritten_df = (
        read_latest_write(store, marts.AUDIT_LOG).select("source_id").distinct()
    )
    assert_same_rows(rewritten_df, [("moved",)])


def test_only_changed_fact_rows_are_rewritten(spark, store):
    claims = [
        make_feed_row(CLAIMS, f"of {name}", 0, employee_id=name)
        for name in ("mover", "stayer")
    ]
    employees = [
        make_feed_row(EMPLOYEES, "mover", 0, department="Sales"),
        make_feed_row(EMPLOYEES, "stayer", 0, department="Sales"),
        make_feed_row(EMPLOYEES, "mover", 5, department="Legal"),
        make_feed_row(EMPLOYEES, "stayer", 5, department="Sales", cost_centre="new"),
    ]
    rows_by_feed = {CLAIMS: claims, EMPLOYEES: employees, SUPPLIERS: []}
    feed_dfs = [make_feed_df(spark, feed, rows) for feed, rows in rows_by_feed.items()]
    state.apply_fact_batch(store, Run(1, until=day(1)), *feed_dfs)
    state.apply_fact_batch(store, Run(2), *feed_dfs)
    rewritten_df = read_latest_write(store, marts.CLAIM_FACT)
    assert_same_rows(rewritten_df.select("claim_id", "changed_run"), [("of mover", 2)])


def test_history_and_scd2_view_include_late_and_tied_rows(spark, store, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="late_")
    rows = [make_feed_row(LINES, "l", 5, lsn=2)]
    history.append_history(
        store, Run(1, day(5)), make_feed_df(spark, LINES, rows), LINES
    )
    view_name = history.publish_scd2_view(warehouse, store, LINES, "intervals")
    assert spark.table(view_name).count() == 1

    rows += [
        make_feed_row(LINES, "l", 5, lsn=3),
        make_feed_row(LINES, "l", 1, lsn=1),
    ] * 2
    history.append_history(
        store, Run(2, day(6)), make_feed_df(spark, LINES, rows), LINES
    )
    view_df = spark.table(view_name)
    assert_same_rows(
        view_df.select("_sdc_lsn", "valid_to"), [(1, day(5)), (2, day(5)), (3, None)]
    )


def test_full_rebuild_overwrites_history(spark, store):
    faulty_df = make_feed_df(spark, CLAIMS, [make_feed_row(CLAIMS, "x", 0)])
    history.append_history(store, Run(1), faulty_df, CLAIMS)
    corrected_df = make_feed_df(spark, CLAIMS, [make_feed_row(CLAIMS, "c", 0)])
    history.append_history(store, Run(2), corrected_df, CLAIMS, full_rebuild=True)
    history_df = store.read(history.history_name(CLAIMS))
    assert_same_rows(history_df.select("claim_id", "run_number"), [("c", 2)])


def test_snapshot_misses_versions_between_runs_and_ignores_stale_versions(spark, store):
    claims = [
        make_feed_row(CLAIMS, "c", 1, status="draft"),
        make_feed_row(CLAIMS, "c", 3, status="approved"),
        make_feed_row(CLAIMS, "c", 4, status="paid"),
        make_feed_row(CLAIMS, "c", 2, status="submitted", seen=7),
    ]
    for run in (Run(1, day(1)), Run(2, day(5)), Run(3, day(5)), Run(4)):
        snapshots.snapshot_feed(store, run, make_feed_df(spark, CLAIMS, claims), CLAIMS)
    assert_same_rows(
        snapshots.read_snapshot(store, CLAIMS).select(
            "status", "valid_to", "run_number"
        ),
        [("draft", day(4), 1), ("paid", None, 2)],
    )


def test_late_row_creates_snapshot_row_only_if_current_version(spark, store):
    claims = [
        make_feed_row(CLAIMS, "c", 2, status="draft"),
        make_feed_row(CLAIMS, "c", 1, seen=7),
    ]
    for run in (Run(1, day(2)), Run(2)):
        snapshots.snapshot_feed(store, run, make_feed_df(spark, CLAIMS, claims), CLAIMS)
    claims += [
        make_feed_row(CLAIMS, "c", 4, status="hidden"),
        make_feed_row(CLAIMS, "new", 4, status="found"),
    ]
    snapshots.snapshot_feed(store, Run(3), make_feed_df(spark, CLAIMS, claims), CLAIMS)
    snapshot_df = snapshots.read_snapshot(store, CLAIMS).select("status", "run_number")
    assert_same_rows(snapshot_df, [("draft", 1), ("found", 3)])


def test_only_changed_days_are_reprocessed(spark, store):
    claims = [make_feed_row(CLAIMS, f"c{n}", n) for n in range(10)]
    tables = store.tables()
    Run(1, day(8)).take_in(tables, CLAIMS, make_feed_df(spark, CLAIMS, claims))
    claims.append(make_feed_row(CLAIMS, "backfilled", 1.5))
    result = Run(2).take_in(tables, CLAIMS, make_feed_df(spark, CLAIMS, claims))
    assert_same_rows(
        result.batch.select("claim_id"), [("c1",), ("backfilled",), ("c9",)]
    )
    assert (
        Run(3)
        .take_in(tables, CLAIMS, make_feed_df(spark, CLAIMS, claims))
        .batch.isEmpty()
    )


@pytest.mark.parametrize("name", cli.STEPS)
def test_late_tied_and_duplicate_rows_are_applied_once(spark, tmp_path, name):
    step, feeds = cli.STEPS[name]

    def run_step(
        store: Store, run_number: int, days_by_key: dict[str, list[int]]
    ) -> None:
        def make_rows(feed):
            values = {"claim_id": "first"} if feed == LINES else {}
            return [
                make_feed_row(feed, key, n, **values)
                for key, days in days_by_key.items()
                for n in days
            ]

        feed_dfs = [
            make_feed_df(spark, feed, make_rows(feed)) for feed in feeds or [CLAIMS]
        ]
        step(store, Run(run_number), *feed_dfs, *([] if feeds else [CLAIMS]))

    all_days_by_key = {"first": [5, 5], "tied": [5], "late": [1, 1], "fresh": [9]}
    incremental_store = Store(spark, f"{tmp_path}/stepwise")
    full_store = Store(spark, f"{tmp_path}/at_once")
    for run_number, days_by_key in enumerate(
        [{"first": [5]}, all_days_by_key, all_days_by_key], start=1
    ):
        run_step(incremental_store, run_number, days_by_key)
    run_step(full_store, 1, all_days_by_key)

    run_columns = ["run_number", "changed_run", "inserted_load", "updated_load"]
    for table in (
        table for table in full_store.tables() if not table.startswith("check_")
    ):
        assert_same_rows(
            incremental_store.read(table).drop(*run_columns),
            full_store.read(table).drop(*run_columns),
        )

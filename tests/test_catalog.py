"""Models under lasting names: other sessions can query them, and they follow later runs."""

import pytest

from changeledger import cli
from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS, FEEDS_WITH_HISTORY, LINES
from changeledger.incremental import checked, warehouses
from changeledger.incremental.runs import Run
from changeledger.plans import catalog
from changeledger.plans import sql as model_sql
from changeledger.plans.marts import CLAIM_FACT
from changeledger.reports.pack import write_report_pack
from changeledger.runtime import build_session
from changeledger.sources.store import Store
from changeledger.sources.tables import read_raw
from changeledger.sources.warehouse import MARTS, Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import day, make_feed_df, make_feed_row

pytestmark = pytest.mark.concurrent


def stop(*_):
    raise InterruptedError


class StopsBeforeTheFact(Store):
    def apply(self, work, run=None):
        def until_the_fact(tables):
            upsert = tables.upsert
            tables.upsert = lambda *args: (
                stop() if args[0] == CLAIM_FACT else upsert(*args)
            )
            work(tables)

        return super().apply(until_the_fact, run)


class StopsBeforeTheCatalog(Store):
    _announce = stop


def make_two_day_feeds(spark):
    rows = {
        CLAIMS: [
            make_feed_row(CLAIMS, "c", 1, status="submitted", employee_id="e"),
            make_feed_row(CLAIMS, "c", 2, status="approved", employee_id="e"),
            make_feed_row(
                CLAIMS, "gone", 2, status="approved", employee_id="nobody", deleted=True
            ),
        ],
        LINES: [make_feed_row(LINES, "l", 2, claim_id="c")],
        EMPLOYEES: [make_feed_row(EMPLOYEES, "e", 2, department="Legal")],
    }
    return [make_feed_df(spark, feed, rows.get(feed, [])) for feed in FEEDS]


def test_views_show_loaded_rows_to_a_new_session(spark, hostile_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "lasting_")
    raw = read_raw(spark, hostile_dir)
    for _ in range(2):
        catalog.publish_layers(
            warehouse, {f: raw[f].filter("_sdc_lsn % 2 = 0") for f in raw}
        )
        catalog.load_rows(
            warehouse, {f: raw[f].filter("_sdc_lsn % 2 != 0") for f in raw}
        )

    statements = {"staging.stg_expense_claims": model_sql.STAGED_CLAIMS}
    for feed in FEEDS_WITH_HISTORY:
        statements[f"intermediate.int_{feed.entity}_current"] = model_sql.current(feed)
        statements[f"intermediate.int_{feed.entity}_history"] = model_sql.history(feed)
    for name, statement in statements.items():
        assert_matches_sql(
            spark.newSession().table(f"lasting_{name}"), statement, hostile_dir
        )


def test_a_table_of_several_parts_is_registered_without_its_superseded_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "parted_")
    store = warehouse.store(MARTS)
    batches = ["('a', 1), (NULL, 2)", "(NULL, 3), ('b', 0)", "('a', 4), ('b', 5)"]
    for run, rows in enumerate(batches, start=1):
        store.apply(
            lambda tables: tables.upsert("t", spark.sql(f"VALUES {rows}"), "col1"), run
        )
        if run == 2:
            warehouse.register(MARTS)
    assert_same_rows(
        spark.newSession().table("parted_marts.t"), [("a", 4), ("b", 5), (None, 3)]
    )


@pytest.mark.parametrize(
    "apply", [warehouses.apply_log_run, warehouses.apply_snapshot_run]
)
def test_a_stop_between_two_tables_shows_nothing_of_the_run(spark, tmp_path, apply):
    feeds = make_two_day_feeds(spark)
    warehouse = Warehouse(spark, str(tmp_path), f"{apply.__name__}_")
    reader = spark.newSession()
    store = warehouse.store("kept")
    models = [
        "intermediate.int_expense_claims_history",
        "marts.fct_expense_claim_audit_log",
        "marts.dim_employees",
        "marts.fct_expense_claims",
        "quality.check_reports",
    ]

    def sizes() -> list[int]:
        return [reader.table(warehouse.prefix + model).count() for model in models]

    apply(store, Run(1, day(1)), *feeds)
    warehouses.publish_models(warehouse, store)
    for stopping in (StopsBeforeTheFact, StopsBeforeTheCatalog):
        with pytest.raises(InterruptedError):
            apply(stopping(spark, store.root), Run(2), *feeds)
        assert store.unused_folders() and sizes() == [1, 0, 0, 1, 18]
    apply(store, Run(2), *feeds)
    assert sizes() == [3, 4, 1, 2, 36]


def test_offenders_are_tracked_and_reports_come_from_the_published_fact(
    spark, tmp_path
):
    feeds = make_two_day_feeds(spark)
    warehouse = Warehouse(spark, str(tmp_path), "checked_")
    store = warehouse.store("kept")
    reports = warehouse.store("reports")
    for run in (Run(1, day(1)), Run(2), Run(2), Run(3)):
        checked.apply_checked_batch(store, run, *feeds)
    report = store.read(checked.CHECK_REPORTS)
    unknown = report.filter(
        "check_name = 'relationships' AND column_name = 'employee_id'"
    )
    assert_same_rows(
        unknown.select("run_number", "failures", "new_offenders", "cleared_offenders"),
        [(1, 1, 1, 0), (2, 1, 1, 1), (3, 1, 0, 0)],
    )

    question = "SELECT claim_id FROM checked_marts.fct_expense_claims"
    answer = f"{tmp_path}/answer"
    cli.main(
        [
            "sql",
            question,
            "--input",
            store.root,
            "--prefix",
            "checked_",
            "--save",
            answer,
        ]
    )
    assert_same_rows(spark.read.parquet(answer), [("c",), ("gone",)])
    for include_deleted, waiting in ((True, [("c",), ("gone",)]), (False, [("c",)])):
        write_report_pack(
            reports, "checked_marts.fct_expense_claims", day(2), include_deleted
        )
        assert_same_rows(reports.read("awaiting_payment").select("claim_id"), waiting)


def test_a_fresh_session_takes_over_only_the_settings_that_can_change(spark, tmp_path):
    running = build_session(
        settings={"spark.buffer.pageSize": "2m", "spark.changeledger.x": "y"}
    )
    assert running.sparkContext is spark.sparkContext
    assert (
        Warehouse(running, str(tmp_path))
        .fresh_session()
        .conf.get("spark.changeledger.x")
        == "y"
    )

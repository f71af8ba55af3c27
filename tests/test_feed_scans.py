"""Tests for how much of a feed a run scans to find its batch, using synthetic feeds."""

import pytest

from changeledger.feeds import CLAIMS, FEEDS, LINES
from changeledger.incremental import checked, history, warehouses
from changeledger.incremental.audit_repair import read_audit_log
from changeledger.incremental.runs import Run
from changeledger.plans.audit import audit_log
from changeledger.plans.marts import CLAIM_FACT
from changeledger.sources.tables import read_feed, read_feeds
from tests.comparison import assert_same_rows
from tests.samples import day, make_feed_row, write_tables
from tests.test_batch_cost import append_feed_file, rows_read_and_shuffled

pytestmark = pytest.mark.concurrent


def test_batch_read_skips_files_from_other_days(spark, store, tmp_path):
    data_dir, tables = str(tmp_path), store.tables()
    for write_day, num_keys in ((1, 1_000), (2, 10), (3, 1_000)):
        append_feed_file(spark, data_dir, CLAIMS, num_keys, write_day)
    Run(1).take_in(tables, CLAIMS, read_feed(spark, data_dir, CLAIMS))
    for write_day, num_keys in ((2, 5), (4, 20), (5, 1_000)):
        append_feed_file(spark, data_dir, CLAIMS, num_keys, write_day)
    batch_df = (
        Run(2, day(4)).take_in(tables, CLAIMS, read_feed(spark, data_dir, CLAIMS)).batch
    )
    assert (
        rows_read_and_shuffled(spark, batch_df.collect)[0]
        == batch_df.count()
        == 10 + 5 + 20
    )


def test_log_run_scans_single_file_feed_once_for_batch(spark, store, tmp_path):
    old_rows = [make_feed_row(LINES, f"l{n}", 1) for n in range(5_000)]
    data_dir = write_tables(
        tmp_path / "feeds",
        {LINES.table: old_rows + [make_feed_row(LINES, "new", 2)] * 2},
    )
    lines_df = read_feed(spark, data_dir, LINES)
    store.apply(lambda tables: Run(1, day(1)).take_in(tables, LINES, lines_df), 1)

    def run_batch():
        warehouses.apply_log_run(store, Run(2), *read_feeds(spark, data_dir, *FEEDS))

    assert rows_read_and_shuffled(spark, run_batch)[0] < 2.1 * len(old_rows)
    assert_same_rows(
        store.read(history.history_name(LINES)).select("line_item_id"), [("new",)]
    )


def test_checked_run_scans_claims_once_for_audit_log_and_fact(spark, store, tmp_path):
    old_rows = [make_feed_row(CLAIMS, f"c{n}", 1) for n in range(5_000)]
    data_dir = write_tables(
        tmp_path / "feeds", {CLAIMS.table: [*old_rows, make_feed_row(CLAIMS, "new", 2)]}
    )
    claims_df = read_feed(spark, data_dir, CLAIMS)
    store.apply(lambda tables: Run(1, day(1)).take_in(tables, CLAIMS, claims_df), 1)

    def run_batch():
        checked.apply_checked_batch(store, Run(2), *read_feeds(spark, data_dir, *FEEDS))

    assert rows_read_and_shuffled(spark, run_batch)[0] < 2.1 * len(old_rows)
    assert_same_rows(store.read(CLAIM_FACT).select("claim_id"), [("new",)])


def test_small_checked_batch_keeps_late_duplicate_and_missing_key_rows(
    spark, store, tmp_path
):
    old_rows = [make_feed_row(CLAIMS, f"c{n}", 2, status="draft") for n in range(200)]
    new_rows = [
        make_feed_row(CLAIMS, "c0", 3, status="approved"),
        make_feed_row(CLAIMS, "c1", 1, status="approved"),
        make_feed_row(CLAIMS, "", 3, status="", _sdc_extracted_at=None),
        make_feed_row(CLAIMS, None, 3, status=None),
    ]
    for run_number, rows in enumerate([old_rows, old_rows + new_rows * 2], start=1):
        data_dir = write_tables(tmp_path / f"feeds{run_number}", {CLAIMS.table: rows})
        checked.apply_checked_batch(
            store, Run(run_number), *read_feeds(spark, data_dir, *FEEDS)
        )

    assert_same_rows(
        read_audit_log(store), audit_log(*read_feeds(spark, data_dir, CLAIMS, LINES))
    )
    assert_same_rows(
        store.read(CLAIM_FACT).select("claim_id", "latest_status"),
        [("c0", "approved"), ("", ""), *((f"c{n}", "draft") for n in range(1, 200))],
    )


@pytest.mark.parametrize(
    "positions", [[None, 0, -7, 1_000, 2**63 - 1], [None], [0], []]
)
def test_batch_is_complete_regardless_of_lsn_values(spark, store, tmp_path, positions):
    def ingest(run_number: int, rows: list[dict]):
        data_dir = write_tables(tmp_path / f"feeds{run_number}", {CLAIMS.table: rows})
        return Run(run_number).take_in(
            tables, CLAIMS, read_feed(spark, data_dir, CLAIMS)
        )

    tables = store.tables()
    old_rows = [make_feed_row(CLAIMS, f"c{n}", 1) for n in range(1_000)]
    new_rows = [
        make_feed_row(CLAIMS, key, 1, lsn=lsn, _sdc_extracted_at=extracted_at)
        for key in ("twice", "twice", None)
        for extracted_at in (day(0), day(2), None)
        for lsn in positions
    ]
    ingest(1, old_rows)
    result = ingest(2, old_rows + new_rows)
    for batch_df in (result.batch, result.set_aside().batch):
        assert_same_rows(batch_df, [tuple(row.values()) for row in new_rows])

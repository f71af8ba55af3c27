"""Marts in a snapshot run reuse the batch already read for the snapshots. All data is synthetic."""

import pytest

from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS
from changeledger.incremental.runs import Run
from changeledger.incremental.warehouses import apply_snapshot_run
from changeledger.plans.marts import CLAIM_FACT, DIM_EMPLOYEES
from changeledger.sources.tables import read_feeds, read_raw
from tests.comparison import assert_same_rows
from tests.samples import day, make_feed_row, write_tables
from tests.test_batch_cost import rows_read_and_shuffled

pytestmark = pytest.mark.concurrent


def test_snapshots_and_marts_share_one_batch_scan(spark, store, tmp_path):
    rows_by_table = {
        feed.table: [
            *(make_feed_row(feed, f"k{n}", 1) for n in range(5_000)),
            make_feed_row(feed, "new", 2),
        ]
        for feed in (CLAIMS, EMPLOYEES)
    }
    raw_feeds = read_raw(spark, write_tables(tmp_path / "feeds", rows_by_table))
    store.apply(lambda tables: Run(1, day(1)).take_in_all(tables, raw_feeds), 1)

    def run_snapshot():
        apply_snapshot_run(store, Run(2), *raw_feeds.values())

    assert rows_read_and_shuffled(spark, run_snapshot)[0] < 2.1 * sum(
        map(len, rows_by_table.values())
    )
    assert_same_rows(store.read(CLAIM_FACT).select("claim_id"), [("new",)])


@pytest.mark.parametrize("keyless_day", [3, 6], ids=["late", "fresh"])
def test_marts_handle_uncaptured_duplicate_and_null_key_versions(
    spark, store, tmp_path, keyless_day
):
    # Each record is (key, updated day, extracted day, value).
    first_batch = [("a", 4, 4, "old"), ("b", 4, 4, "old"), ("", 4, 4, "old")]
    second_batch = [
        ("a", 2, 6, "stale"),
        ("b", 4, 6, None),
        (None, 3, keyless_day, "keyless"),
    ]
    value_columns = {CLAIMS: "currency", EMPLOYEES: "department"}
    for run_number, records in enumerate(
        [first_batch, first_batch + second_batch * 2], start=1
    ):
        rows_by_table = {
            feed.table: [
                make_feed_row(
                    feed,
                    key,
                    updated_day,
                    lsn=extracted_day,
                    _sdc_extracted_at=day(extracted_day),
                    **{column: value},
                )
                for key, updated_day, extracted_day, value in records
            ]
            for feed, column in value_columns.items()
        }
        input_dir = write_tables(tmp_path / f"feeds{run_number}", rows_by_table)
        apply_snapshot_run(
            store, Run(run_number), *read_feeds(spark, input_dir, *FEEDS)
        )

    expected = [("a", "stale"), ("b", None), ("", "old")]
    # The fact table is upserted on claim_id, so a later version with a null key is never applied.
    assert_same_rows(store.read(CLAIM_FACT).select("claim_id", "currency"), expected)
    employees_df = store.read(DIM_EMPLOYEES).select("employee_id", "department")
    assert_same_rows(employees_df, [*expected, (None, "keyless")])

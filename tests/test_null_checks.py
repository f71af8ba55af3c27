"""Null checks on stored tables skip Parquet pages that contain no nulls. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, FEEDS, LINES
from changeledger.incremental import checked, history, snapshots, warehouses
from changeledger.incremental.runs import Run
from changeledger.sources.tables import read_feeds
from changeledger.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.samples import day, make_feed_row, write_tables
from tests.test_batch_cost import rows_read_and_shuffled

pytestmark = pytest.mark.concurrent

STORED_ROW_COUNT = 10_000


@pytest.mark.parametrize(
    ("apply", "table"),
    [
        (warehouses.apply_log_run, history.history_name(LINES)),
        (warehouses.apply_snapshot_run, snapshots.snapshot_name(LINES)),
    ],
)
def test_validation_avoids_full_scan_of_tables_without_nulls(
    spark, store, tmp_path, apply, table
):
    lines = [
        make_feed_row(LINES, f"l{n}", 1, claim_id="c") for n in range(STORED_ROW_COUNT)
    ]
    feeds = {CLAIMS.table: [make_feed_row(CLAIMS, "c", 1)], LINES.table: lines}
    apply(
        store,
        Run(1),
        *read_feeds(spark, write_tables(tmp_path / "feeds", feeds), *FEEDS),
    )

    def validate():
        checked.validate_run(
            store.tables(), Run(2), {"int_expense_line_items_history": table}
        )

    assert 0 < rows_read_and_shuffled(spark, validate)[0] < STORED_ROW_COUNT / 10


def test_null_timestamp_rows_are_clustered_on_write_and_after_compaction(spark, store):
    timestamp_col = F.when(F.col("id") % 100 > 0, F.expr("TIMESTAMP_NTZ '2025-03-01'"))
    tables = store.tables()
    df = spark.range(0, 10 * STORED_ROW_COUNT, 1, 1).withColumn("time", timestamp_col)
    for batch_df in (df, df.filter("id = 1")):
        tables.upsert("t", batch_df, "id", dated_by="time")
        tables.compact("t")
        null_time_df = tables.read("t", few=tables.is_null("t", "time"))
        assert null_time_df.count() == STORED_ROW_COUNT / 10
        assert (
            0
            < rows_read_and_shuffled(spark, null_time_df.collect)[0]
            < STORED_ROW_COUNT
        )


def test_null_filter_handles_marked_unmarked_and_empty_parts(spark, store, tmp_path):
    rows = [
        ("twice", None),
        ("twice", None),
        (None, None),
        (None, day(1)),
        ("", day(1)),
    ]
    for part_rows, dated_by in ((rows, None), ([], "time"), (rows, "time")):
        part_df = spark.createDataFrame(part_rows, "key string, time timestamp_ntz")
        store.apply(lambda tables: tables.append("t", part_df, "key", dated_by))
    tables = store.tables()
    assert_same_rows(tables.read("t", few=tables.is_null("t", "time")), rows[:3] * 2)
    assert_same_rows(tables.read("t", few=tables.is_null("t", "key")), rows[2:4] * 2)
    (view,) = Warehouse(spark, str(tmp_path), prefix="undated_").follow(store, "t")
    for full_df in (tables.read("t"), spark.table(view)):
        assert_same_rows(full_df, rows * 2)

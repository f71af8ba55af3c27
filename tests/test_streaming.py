"""Streams process records exactly once across restarts, even if files arrive while stopped."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changeledger.cli import STREAMS
from changeledger.feeds import CLAIMS, LINES
from changeledger.plans import sql as model_sql
from changeledger.plans.loading import QUARANTINE, load_files
from changeledger.sources.landing import write_files
from changeledger.sources.store import MAX_PARTS, Store
from changeledger.sources.tables import read_landed_records
from changeledger.streaming import files, finance, ingest
from changeledger.streaming import sql as stream_sql
from tests.comparison import assert_matches_sql, assert_same_rows, initial_plan
from tests.samples import (
    csv_record,
    make_landed_records,
    make_feed_row,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.concurrent

EXPECTED_OUTPUTS = {
    "history": (CLAIMS, stream_sql.DELIVERED_CLAIM_HISTORY),
    "current": (CLAIMS, model_sql.CLAIMS_CURRENT),
    "first_deliveries": (LINES, stream_sql.FIRST_DELIVERIES),
    "payment_queue": (None, stream_sql.PAYMENT_QUEUE),
    "department_spend": (None, stream_sql.MONTHLY_DEPARTMENT_SPEND),
    "post_approval_alerts": (None, stream_sql.POST_APPROVAL_ALERTS),
    "orphan_lines": (None, stream_sql.EARLY_ARRIVING_LINES),
    "status_activity": (None, stream_sql.STATUS_ACTIVITY),
}


class FailsAfterCommit(Store):
    """Store that fails after committing a batch but before Spark checkpoints its progress."""

    def apply(self, write_fn, run=None):
        super().apply(write_fn, run)
        raise InterruptedError


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_restarted_stream_matches_batch_result(
    spark, store, hostile, hostile_dir, tmp_path, name
):
    job, feeds = STREAMS[name]
    selected_feed, expected_sql = EXPECTED_OUTPUTS[name]
    feed_args = (selected_feed,) if selected_feed else ()

    def land_and_run(split_index: int, target_store: Store):
        streams = []
        for feed in feeds or feed_args:
            feed_dir = tmp_path / feed.table
            write_table(
                feed_dir / f"{split_index}.parquet",
                feed.table,
                hostile[feed.table][split_index::2],
            )
            streams.append(
                files.read_feed_stream(spark, str(feed_dir), feed, files_per_batch=1)
            )
        return job(target_store, *streams, *feed_args)

    if name == "history":
        land_and_run(0, store)
    else:
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            land_and_run(0, FailsAfterCommit(spark, store.root))
    assert_matches_sql(land_and_run(1, store), expected_sql, hostile_dir)


def test_landed_csv_files_are_ingested_exactly_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("first", "second", "second"):
        record = csv_record(
            make_feed_row(LINES, name, 0, description="two\nlines").values()
        )
        # The last record is intentionally truncated.
        (landing_dir / f"{name}.csv").write_text(
            f"{','.join(LINES.columns)}\n{record}\nL,C\n"
        )
        ingested_df = ingest.ingest_csv(
            store, files.read_csv_stream(spark, str(landing_dir)), LINES
        )
    assert_same_rows(
        ingested_df.select("file_name", "description"),
        [("first.csv", "two\nlines"), ("second.csv", "two\nlines")],
    )
    assert_same_rows(
        store.read(QUARANTINE).select("file_name", "record_no", "reason"),
        [("first.csv", 3, "wrong field count"), ("second.csv", 3, "wrong field count")],
    )


def test_history_stream_has_no_duplicates_after_mid_batch_failure(
    spark, store, hostile, hostile_dir, tmp_path
):
    rows = hostile[CLAIMS.table]
    feed_dir = tmp_path / CLAIMS.table
    for i in range(4):
        write_table(feed_dir / f"{i}.parquet", CLAIMS.table, rows[i::4])
        os.utime(feed_dir / f"{i}.parquet", (i, i))
    stream = files.read_feed_stream(spark, str(feed_dir), CLAIMS, files_per_batch=2)
    failure_expr = F.when(
        F.col("_metadata.file_name") == "3.parquet", F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest.keep_history(
            store,
            stream.withColumn("status", F.coalesce(failure_expr, "status")),
            CLAIMS,
        )
    assert spark.read.parquet(f"{store.root}/expense_claims_history").count() == len(
        rows[0::4] + rows[1::4]
    )
    recovered_df = ingest.keep_history(store, stream, CLAIMS)
    assert_matches_sql(recovered_df, stream_sql.DELIVERED_CLAIM_HISTORY, hostile_dir)


def test_stream_and_batch_quarantine_same_records_from_large_file(
    spark, store, tmp_path
):
    records = [
        csv_record(make_feed_row(LINES, f"l{n}", 0).values()) for n in range(25_000)
    ]
    records[0] = ",".join(LINES.columns)
    # These records are intentionally malformed.
    malformed_records = [
        'L,C,5" nail',
        'L,C,"cut\noff',
        "",
        "L,C",
        '"',
        "bare\r\nbreak",
    ]
    for index, record in zip(
        (1, 9_999, 10_000, 10_001, 10_012, 24_999), malformed_records
    ):
        records[index] = record
    deliveries = {
        (LINES.table, "big.csv"): records,
        (LINES.table, "headless.csv"): [None, "L"],
    }
    input_dir = write_tables(
        tmp_path, {"landed_records": make_landed_records(deliveries)}
    )
    landed_df = read_landed_records(spark, input_dir)
    load_files(store, landed_df, [LINES])
    assert store.read(QUARANTINE).count() == len(malformed_records) + 1

    single_file_store = Store(spark, f"{tmp_path}/whole")
    multipart_store = Store(spark, f"{tmp_path}/parted")
    ingest.run_stream_line_files(spark, str(tmp_path), single_file_store.root)
    write_files(landed_df, LINES, f"{tmp_path}/parts", "\x1e", records_per_part=10_000)
    ingest.ingest_csv(
        multipart_store,
        files.read_csv_stream(spark, f"{tmp_path}/parts", 2, "\x1e"),
        LINES,
        "\x1e",
    )
    for stream_store in (single_file_store, multipart_store):
        assert_same_rows(stream_store.read(QUARANTINE), store.read(QUARANTINE))
        assert stream_store.read(LINES.table).count() == 24_999 - len(malformed_records)


def test_replay_caps_files_per_batch():
    assert files._files_per_batch(10**6, files.REPLAY_BATCHES) == files.FILES_PER_BATCH


def test_replay_runs_in_multiple_micro_batches(spark, store, hostile_dir):
    ingest.keep_current(store, *files.replay_feeds(spark, hostile_dir, CLAIMS), CLAIMS)
    assert store.last_run == files.REPLAY_BATCHES


def test_multi_file_feed_is_replayed_in_place(
    spark, store, hostile, hostile_dir, tmp_path
):
    feed_dir = tmp_path / f"{CLAIMS.table}.parquet"
    for i in range(6):
        write_table(
            feed_dir / f"{i}.parquet", CLAIMS.table, hostile[CLAIMS.table][i::6]
        )
    (stream,) = files.replay_feeds(spark, str(tmp_path), CLAIMS)
    assert str(feed_dir) in initial_plan(stream)
    current_df = ingest.keep_current(store, stream, CLAIMS)
    assert store.last_run == files.REPLAY_BATCHES
    assert_matches_sql(current_df, model_sql.CLAIMS_CURRENT, hostile_dir)


def test_long_running_stream_is_correct_after_compaction(spark, store, hostile_dir):
    (claims_stream,) = files.replay_feeds(
        spark, hostile_dir, CLAIMS, batches=MAX_PARTS + 3
    )
    queue_df = finance.keep_payment_queue(store, claims_stream)
    assert (
        len(store.tables().locations(finance.PAYMENT_QUEUE))
        < MAX_PARTS
        < store.last_run
    )
    assert_matches_sql(queue_df, stream_sql.PAYMENT_QUEUE, hostile_dir)

"""Tests for shuffle and sort costs on tables too large to broadcast, using synthetic data."""

import random
import threading

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, FEEDS, LINES
from changeledger.incremental import history, snapshots, warehouses
from changeledger.incremental.runs import Run
from changeledger.operators.checks import Relationship, find_violations
from changeledger.operators.skew import HEAVY_KEY_ROWS
from changeledger.sources.keys import KeySet
from changeledger.sources.store import LARGE_TABLE_BYTES, Store
from changeledger.sources.warehouse import Warehouse
from changeledger.streaming import alerts
from changeledger.streaming.files import replay_feeds
from tests.comparison import assert_same_rows
from tests.samples import make_feed_df, make_feed_row, write_tables
from tests.test_batch_cost import rows_read_and_shuffled, collect_stage_metrics

STORED, CHANGED = 40_000, 1_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that disables auto-broadcast and treats every table as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(LARGE_TABLE_BYTES, "0")
    return session


def make_range_df(spark: SparkSession, start: int, end: int, value: str) -> DataFrame:
    """Return one key-value row per ID in [start, end), with a null key for ID 0."""
    key = F.when(F.col("id") > 0, F.format_string("%09d", "id"))
    return spark.range(start, end, 1, 2).select(
        key.alias("key"), F.lit(value).alias("value")
    )


def count_shuffled_rows(df: DataFrame) -> int:
    return rows_read_and_shuffled(df.sparkSession, df.collect)[1]


@pytest.fixture(scope="module")
def updated(session, tmp_path_factory) -> Store:
    store = Store(session, str(tmp_path_factory.mktemp("updated")))
    store.apply(
        lambda tables: tables.upsert(
            "t", make_range_df(session, 0, STORED, "old"), "key"
        )
    )
    store.apply(
        lambda tables: tables.upsert(
            "t", make_range_df(session, 0, CHANGED, "new"), "key"
        )
    )
    return store


def test_bulk_key_lookup_does_not_shuffle_unmatched_rows(session, updated):
    df = updated.tables().read(
        "t", keys=KeySet(make_range_df(session, 500, 1_500, ""), "key")
    )
    assert 0 < count_shuffled_rows(df) < STORED / 4
    new_df = make_range_df(session, 500, CHANGED, "new")
    old_df = make_range_df(session, CHANGED, 1_500, "old")
    assert_same_rows(df, new_df.union(old_df))


@pytest.mark.parametrize("by_name", [False, True])
def test_table_read_shuffles_only_changed_keys(session, updated, tmp_path, by_name):
    warehouse = Warehouse(session, str(tmp_path), prefix="large_")
    df = (
        session.table(*warehouse.follow(updated, "t")) if by_name else updated.read("t")
    )
    assert 0 < count_shuffled_rows(df) < STORED / 4
    new_df = make_range_df(session, 0, CHANGED, "new")
    old_df = make_range_df(session, CHANGED, STORED, "old")
    assert_same_rows(df, new_df.union(old_df))


def test_view_opens_table_directory_once(session, updated, tmp_path):
    (view_name,) = Warehouse(session, str(tmp_path), prefix="once_").follow(
        updated, "t"
    )
    assert (
        len(collect_stage_metrics(session, lambda: session.table(view_name).schema))
        == 1
    )


def test_view_handles_empty_parts_null_keys_and_duplicate_rows(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path), prefix="odd_")
    store = warehouse.store("kept")

    def replace_with_duplicates(df: DataFrame, num_keys: int) -> None:
        keys_df = make_range_df(session, 0, num_keys, "").select("key")
        store.apply(lambda tables: tables.replace_keys("t", df.union(df), keys_df))

    replace_with_duplicates(make_range_df(session, 0, 0, ""), num_keys=0)
    (view_name,) = warehouse.follow(store, "t")
    assert_same_rows(session.table(view_name), [])
    replace_with_duplicates(make_range_df(session, 0, 3, "old"), num_keys=3)
    replace_with_duplicates(make_range_df(session, 0, 1, "new"), num_keys=2)
    assert_same_rows(
        session.table(view_name), [(None, "new"), ("000000002", "old")] * 2
    )


def test_alerts_for_skewed_claim_are_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HEAVY_KEY_ROWS, "30")
    claims = [
        make_feed_row(CLAIMS, key, 1, status="approved") for key in ("card", "small")
    ]
    lines = [
        make_feed_row(LINES, f"l{n}", 2, claim_id="card" if n else "small")
        for n in range(400)
    ]
    data_dir = write_tables(
        tmp_path / "feeds", {CLAIMS.table: claims, LINES.table: lines}
    )
    store = Store(session, str(tmp_path / "store"))
    streams = replay_feeds(session, data_dir, CLAIMS, LINES, batches=1)
    alerts_df = alerts.keep_post_approval_alerts(store, *streams).select(
        "claim_id", "entity_id"
    )
    assert_same_rows(
        alerts_df, [(line["claim_id"], line["line_item_id"]) for line in lines]
    )
    written_df = session.read.parquet(*store.tables().locations(alerts.ALERTS))
    rows_per_task_df = written_df.groupBy("_metadata.file_path").count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] < len(lines) / 2


def test_history_deduplicates_without_shuffling_full_rows(session, tmp_path):
    rng = random.Random(0)
    store = Store(session, str(tmp_path))
    lines = [
        make_feed_row(LINES, f"l{n}", 1, description=rng.randbytes(500).hex())
        for n in range(2_000)
    ]
    feed_df = make_feed_df(session, LINES, lines + lines[:20] + lines[:5])
    stages = collect_stage_metrics(
        session, lambda: history.append_history(store, Run(1), feed_df, LINES)
    )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 200 * len(lines)
    assert_same_rows(
        store.read(history.history_name(LINES)).select("line_item_id", "description"),
        [(line["line_item_id"], line["description"]) for line in lines],
    )


def test_snapshot_run_updates_audit_log_and_fact_concurrently(
    spark, store, monkeypatch
):
    start_barrier = threading.Barrier(2, timeout=120)

    def patch_with_barrier(module, name):
        step = getattr(module, name)

        def wrapper(tables, *args):
            if "watched" in tables.notes:
                start_barrier.wait()
            return step(tables, *args)

        monkeypatch.setattr(module, name, wrapper)

    store.apply(lambda tables: tables.notes.update(watched=True))
    patch_with_barrier(snapshots, "repair_log")
    patch_with_barrier(warehouses, "update_fact")
    feed_dfs = [
        make_feed_df(spark, feed, [make_feed_row(feed, "only", 1)]) for feed in FEEDS
    ]
    warehouses.apply_snapshot_run(store, Run(1), *feed_dfs)
    assert store.last_run == 1


def test_daily_checksum_is_exact_sum_of_row_hashes(spark, store):
    claims_df = make_feed_df(
        spark, CLAIMS, [make_feed_row(CLAIMS, f"c{n}", 1) for n in range(200)]
    )
    tables = store.tables()
    Run(1).take_in(tables, CLAIMS, claims_df)
    hashes = [
        value for (value,) in claims_df.select(F.xxhash64(*CLAIMS.identity)).collect()
    ]
    assert list(tables.notes[CLAIMS.table]["days"].values()) == [[200, sum(hashes)]]


def test_referential_integrity_check_does_not_shuffle_child_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    parent_id = F.when(F.col("id") == 7, -1).when(F.col("id") != 8, F.col("id") % 2_000)
    models = {
        "child": session.range(0, STORED, 1, 1).withColumn("parent_id", parent_id),
        "parent": session.range(0, 4_000, 1, 2).select(
            F.expr("id DIV 2").alias("parent_id")
        ),
    }
    check = Relationship("child", "parent_id", "parent")
    violations = []

    def collect_violations():
        violations_df = find_violations(models, [check], lambda _: [F.col("id")])
        violations.extend(violations_df.select("id", "failures").collect())

    assert rows_read_and_shuffled(session, collect_violations)[1] < STORED / 4
    assert violations == [(7, 1)]


def test_replace_keys_does_not_buffer_new_rows_in_memory(session, tmp_path):
    store = Store(session, str(tmp_path))
    df = make_range_df(session, 0, STORED, "x" * 200)

    def replace_rows():
        store.apply(lambda tables: tables.replace_keys("t", df, df.select("key")))

    assert (
        max(
            stage.peakExecutionMemory()
            for stage in collect_stage_metrics(session, replace_rows)
        )
        < 20 * STORED
    )
    assert store.read("t").count() == STORED

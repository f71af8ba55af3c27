"""Store commits are atomic across tables and idempotent per run."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from changeledger import cli, runtime
from changeledger.operators.skew import find_heavy_keys
from changeledger.sources.store import MAX_PARTS, Store
from tests.comparison import assert_same_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_upsert_replaces_rows_by_key_including_null_keys(store, frame):
    for df in (
        frame(("a", 1), ("b", 2), (None, 3)),
        frame(("a", 4), (None, 5)),
        frame(("a", 6)),
    ):
        store.apply(lambda tables: tables.upsert("t", df, "key"))
    assert_same_rows(store.read("t"), [("a", 6), ("b", 2), (None, 5)])


def test_replace_keys_allows_zero_or_many_rows_per_key(store, frame):
    def replace_keys(keys, *rows):
        keys_df = frame(*((key, 0) for key in keys)).select("key")
        store.apply(lambda tables: tables.replace_keys("t", frame(*rows), keys_df))

    replace_keys(
        ["a", "b", "c", None], ("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)
    )
    replace_keys(["a", "b", None], ("a", 5), (None, 6))
    assert_same_rows(store.read("t"), [("a", 5), (None, 6), ("c", 4)])
    replace_keys(["b"], ("b", 7), ("b", 7))
    assert_same_rows(
        store.read("t"), [("a", 5), (None, 6), ("c", 4), ("b", 7), ("b", 7)]
    )


def test_failed_run_commits_nothing_and_can_be_retried(spark, store, frame):
    def write_batch(tables, fail):
        tables.append("log", frame(("b", 2)))
        if fail:
            raise InterruptedError
        tables.replace("total", frame(("all", 3)))

    store.apply(lambda tables: tables.append("log", frame(("a", 1))), run=1)
    with pytest.raises(InterruptedError):
        store.apply(lambda tables: write_batch(tables, fail=True), run=2)

    reopened = Store(spark, store.root)
    assert (reopened.last_run, list(reopened.tables())) == (1, ["log"])
    assert_same_rows(reopened.read("log"), [("a", 1)])

    assert reopened.apply(lambda tables: write_batch(tables, fail=False), run=2)
    assert not reopened.apply(lambda tables: write_batch(tables, fail=False), run=2)
    assert_same_rows(reopened.read("log"), [("a", 1), ("b", 2)])


def test_reader_keeps_its_snapshot_when_table_is_replaced(store, frame):
    store.apply(lambda tables: tables.replace("t", frame(("old", 1))))
    snapshot_df = store.read("t")
    store.apply(lambda tables: tables.replace("t", frame(("new", 2))))
    assert_same_rows(snapshot_df, [("old", 1)])


def test_concurrent_write_conflict_fails_the_later_commit(store, frame):
    def write_with_conflict(tables):
        store.apply(lambda other_tables: other_tables.replace("t", frame(("fast", 1))))
        tables.replace("t", frame(("slow", 2)))

    with pytest.raises(FileExistsError):
        store.apply(write_with_conflict)
    assert_same_rows(store.read("t"), [("fast", 1)])


def test_parts_are_compacted_without_changing_rows(spark, store):
    for i in range(MAX_PARTS + 2):
        updates_df = spark.sql(
            f"VALUES ('k{i}', {i}), ('always', {i}) AS t(key, value)"
        )
        keys_df = spark.sql(f"VALUES 'k{i}', 'always', 'k{i - 2}' AS t(key)")
        store.apply(lambda tables: tables.replace_keys("t", updates_df, keys_df))
        assert len(store.tables().locations("t")) <= MAX_PARTS
    assert_same_rows(
        store.read("t"), [(f"k{i - 1}", i - 1), (f"k{i}", i), ("always", i)]
    )


def test_compact_command_lists_old_directories_without_deleting_them(
    store, frame, capsys
):
    for run in (1, 2):
        store.apply(lambda tables: tables.append("t", frame(("a", run))), run)
    old_paths = store.tables().locations("t")
    cli.main(["compact", "--input", store.root])
    assert capsys.readouterr().out.split() == old_paths
    assert store.last_run == 2
    assert_same_rows(store.read("t"), store.spark.read.parquet(*old_paths))


@pytest.mark.parametrize("run", [0, 3])
def test_runs_cannot_be_skipped(store, run):
    store.apply(lambda tables: None, 1)
    with pytest.raises(ValueError, match="next run .* is 2"):
        store.apply(lambda tables: None, run)


def test_last_run_tracks_the_latest_commit(store):
    for run in range(1, 40):
        store.apply(lambda tables: None, run)
        assert store.last_run == run


def test_append_rejects_schema_mismatch(store, frame):
    store.apply(lambda tables: tables.append("t", frame(("a", 1))))
    with pytest.raises(ValueError, match="schema"):
        store.apply(lambda tables: tables.append("t", frame(("a", 1)).drop("value")))


def test_run_cleans_up_only_its_own_scratch_directories(spark, store):
    def make_scratch_dir() -> Path:
        return Path(runtime.create_scratch_folder(spark, "test").removeprefix("file:"))

    unrelated_dir, run_dirs = make_scratch_dir(), []
    store.apply(
        lambda tables: run_dirs.extend(
            [make_scratch_dir(), *runtime.run_in_parallel(spark, make_scratch_dir)]
        )
    )
    assert unrelated_dir.exists()
    assert [path.exists() for path in run_dirs] == [False, False]


def test_cluster_without_checkpoint_dir_fails_before_sampling():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(conf={}, sparkContext=stub_context)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        find_heavy_keys(stub_df, "key")
    stub_context.master = "local[2]"
    assert runtime.get_checkpoint_root(stub_df.sparkSession).startswith("file:")

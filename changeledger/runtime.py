"""Spark session setup, shared scratch space and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from changeledger.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Small row groups let the next step read an intermediate table with more tasks than wrote it.
_ROW_GROUP_BYTES = 16 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session for command-line use. The library works with any other session too."""
    defaults = {
        "spark.app.name": "changeledger",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Recording the Python call site of every expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Plans repeat across runs, batches and iterations. These two settings enable codegen reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # AQE renders the full plan description after every stage, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
        # Each sort and hash table allocates a full page (up to 64 MB by default) for its first row.
        "spark.buffer.pageSize": "4m",
    }
    builder = SparkSession.builder.config(map=defaults | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder accessible to all executors.

    It is removed when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), f"changeledger-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this scope's scratch folders on exit so they do not build up in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage.

    The result survives executor loss, gives the optimizer an accurate size and supports column
    pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist `frames` until the context exits. Lost blocks are recomputed from lineage."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    spark_context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark_context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="changeledger-")).as_uri()

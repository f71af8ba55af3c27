"""Test that incremental cost scales with batch size, not store size, using synthetic feeds."""

import uuid
from collections.abc import Callable
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changeledger import cli
from changeledger.feeds import CLAIMS, FEEDS, Feed
from changeledger.incremental.runs import Run
from changeledger.plans.audit import audit_log
from changeledger.sources.store import Store
from changeledger.sources.tables import feed_path, read_feeds
from tests.samples import day

SIZES = (3_000, 30_000)
BATCH_KEYS = 20


def append_feed_file(
    spark: SparkSession, data_dir: str, feed: Feed, num_keys: int, updated_day: int
) -> None:
    """Append a file to the feed with one version of each of the first `num_keys` keys."""
    key = F.format_string("%09d", "id")
    timestamp = F.lit(day(updated_day).isoformat())
    values = dict.fromkeys([other.key for other in FEEDS], key) | {
        **dict.fromkeys(["updated_at", "_sdc_extracted_at"], timestamp),
        **dict.fromkeys(
            ["_sdc_lsn", "amount", "total_amount", "department"], F.lit(updated_day)
        ),
        "status": F.when((F.col("id") > 5) | F.lit(updated_day == 3), "approved"),
    }
    columns = (
        values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
        for c in feed.schema
    )
    spark.range(0, num_keys, 1, 1).select(*columns).write.parquet(
        feed_path(data_dir, feed), "append"
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = []
    for stage_id in stage_ids:
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    return stages


def rows_read_and_shuffled(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    stages = collect_stage_metrics(spark, action)
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def folders(session, tmp_path_factory):
    data_dirs = {size: str(tmp_path_factory.mktemp("feeds")) for size in SIZES}
    for size, data_dir in data_dirs.items():
        for feed in FEEDS:
            for updated_day, num_keys in enumerate(
                [size, size // 2, BATCH_KEYS], start=1
            ):
                append_feed_file(session, data_dir, feed, num_keys, updated_day)
    return data_dirs


@pytest.mark.parametrize(
    "name", ["snapshot", "history", "current", "claim_fact", "audit_log"]
)
def test_shuffled_rows_stay_flat_as_the_store_grows_tenfold(
    session, folders, tmp_path, name
):
    step, feeds = cli.STEPS[name]
    costs = []
    for size, data_dir in folders.items():
        store = Store(session, f"{tmp_path}/{size}")
        feed_dfs = read_feeds(session, data_dir, *(feeds or [CLAIMS]))
        args = feed_dfs if feeds else [*feed_dfs, CLAIMS]
        for run_number in (1, 2):
            step(store, Run(run_number, day(run_number)), *args)
        costs.append(
            rows_read_and_shuffled(session, lambda: step(store, Run(3), *args))
        )

    (_, shuffled_small), (read_large, shuffled_large) = costs
    assert 0 < shuffled_large <= min(1.1 * shuffled_small, 50 * BATCH_KEYS)
    if name == "audit_log":
        rebuild_cost = rows_read_and_shuffled(
            session, lambda: audit_log(*feed_dfs).toArrow()
        )
        assert read_large < rebuild_cost[0]

"""Tests for equi-joins, as-of joins and interval joins."""

import random

import pytest
from pyspark.sql import functions as F

from changeledger.feeds import EMPLOYEES
from changeledger.operators.joins import (
    join_as_of,
    lookup_join,
    join_intervals,
    semi_join,
    anti_join,
)
from changeledger.sources.store import Store
from tests.comparison import assert_same_rows, executed_plan
from tests.samples import day, make_feed_df, make_feed_row


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(df, lookup_df, "key"), [("a", 1), (None, None), ("", None)]
    )
    assert_same_rows(semi_join(df, lookup_df, "key"), [("a",)])
    assert_same_rows(anti_join(df, lookup_df, "key"), [(None,), ("",)])


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="one type on both sides"):
        lookup_join(spark.range(3), spark.sql("SELECT 1 AS id"), "id")


@pytest.mark.parametrize("source", ["aggregate", "store"])
def test_non_broadcast_lookups_use_aqe_skew_join(spark, tmp_path, source):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "CAST(IF(id % 3 = 0, 0, id) AS STRING) AS key",
        "sha2(CAST(id AS STRING), 256) AS payload",
    )
    lookup_df = df.groupBy("key").count()
    if source == "store":
        store = Store(session, str(tmp_path))
        for _ in range(2):
            store.apply(lambda tables: tables.upsert("t", lookup_df, "key"))
        lookup_df = store.read("t")

    joined_df = lookup_join(
        lookup_join(df, lookup_df, "key"),
        lookup_df.withColumnRenamed("count", "again"),
        "key",
    )
    plan = executed_plan(joined_df.agg(*map(F.max, joined_df.columns)))
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_as_of_join_uses_latest_version_at_or_before_timestamp(spark):
    employees = [
        make_feed_row(EMPLOYEES, "e", 1, department="first"),
        make_feed_row(EMPLOYEES, "e", 5, department="overruled"),
        make_feed_row(EMPLOYEES, "e", 5, seen=6, department="second", deleted=True),
        make_feed_row(EMPLOYEES, "e", 8, department=None),
        make_feed_row(EMPLOYEES, "e", None, seen=2, department="undated"),
    ]
    expected = [
        ("e", day(0), None),
        ("e", day(4), "first"),
        ("e", day(5), "second"),
        ("e", day(9), None),
        ("e", None, None),
        ("stranger", day(5), None),
        (None, day(5), None),
    ]
    df = spark.createDataFrame(
        [r[:2] for r in expected], "employee_id string, at timestamp_ntz"
    )
    versions_df = make_feed_df(spark, EMPLOYEES, employees)
    assert_same_rows(
        join_as_of(df, versions_df, "employee_id", "at", d="department"), expected
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_interval_join_matches_python_reference_across_multiple_pages(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    starts_by_key = {"busy": list(range(10, 1_410, 2)), "calm": [700]}
    intervals = [
        (key, start, end, f"{key}{start}")
        for key, starts in starts_by_key.items()
        for start, end in zip(starts, [*starts[1:], None])
    ]
    bounds = [(0, None), (0, 10), (518, 520), (520, 1_032), (1_500, None)]
    bounds += [tuple(sorted(rng.sample(range(1_500), 2))) for _ in range(15)]
    rows = [
        (key, *bound) for key in ("busy", "calm", "unknown", None) for bound in bounds
    ]

    def split_interval(key, start, end):
        starts = starts_by_key.get(key, [])
        boundaries = [
            start,
            *(t for t in starts if start < t and (end is None or t < end)),
        ]
        for valid_from, valid_to in zip(boundaries, [*boundaries[1:], end]):
            prior_starts = [t for t in starts if t <= valid_from]
            yield key, valid_from, valid_to, (
                f"{key}{prior_starts[-1]}" if prior_starts else None
            )

    schema = "key string, valid_from int, valid_to int"
    joined_df = join_intervals(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame(intervals, f"{schema}, label string"),
        "key",
    )
    assert_same_rows(
        joined_df, [segment for row in rows for segment in split_interval(*row)]
    )

"""Ordered window functions return the same rows whether or not skewed keys are sliced."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from changeledger.operators import sequences
from changeledger.operators.quantiles import compute_exact_stats
from changeledger.operators.sequences import with_window_columns
from changeledger.operators.skew import (
    HEAVY_KEY_ROWS,
    SLICE,
    assign_slices,
    find_heavy_keys,
    is_heavy,
)
from tests.comparison import assert_same_rows, collect_rows


def reference_sequence_results(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda r: r[0]
    ):
        group = list(group)
        values = [value for _, _, value in group]
        non_null_values = [value for value in values if value is not None]
        for i, row in enumerate(group):
            running_values = [value for value in values[: i + 1] if value is not None]
            yield (
                *row,
                i + 1,
                i > 0,
                values[i - 1] if i else None,
                values[i + 1] if i + 1 < len(values) else None,
                sum(running_values) if running_values else None,
                running_values[-1] if running_values else None,
                sum(non_null_values) if non_null_values else None,
                values[-1],
            )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_window_functions_match_python_reference(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 200 + [f"k{i % 40}" for i in range(200)]
    rows = [
        (key, i, rng.choice([None] * 6 + [rng.randrange(99)]))
        for i, key in enumerate(keys)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, t int, value bigint"
    )
    assert len(find_heavy_keys(df, "key")) == (2 if session == "slicing_spark" else 0)

    result_df = with_window_columns(
        df,
        "key",
        ["t"],
        n=sequences.position(),
        before=sequences.previous("value"),
        after=sequences.lead_struct("value"),
        so_far=sequences.running_sum("value"),
        known=sequences.last_non_null("value"),
        total=sequences.key_total("value"),
        last=sequences.last_row_value("value"),
    )
    exprs = [
        "before IS NOT NULL",
        "before.value a",
        "after.value b",
        "so_far",
        "known",
        "total",
    ]
    assert_same_rows(
        result_df.selectExpr(*df.columns, "n", *exprs, "last"),
        reference_sequence_results(rows),
    )


def test_default_threshold_detects_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    heavy_keys_df = df.filter(is_heavy("key", find_heavy_keys(df, "key"))).distinct()
    assert collect_rows(heavy_keys_df) == [(-1,)]


def test_skewed_duplicates_are_sliced_and_numbered_without_gaps(spark):
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, "1000")
    duplicates_df = session.range(20_000).selectExpr("'hot' AS key", "7 AS t")

    sliced_df = assign_slices(duplicates_df, "key", ["t"])
    slice_sizes = [size for _, size in collect_rows(sliced_df.groupBy(SLICE).count())]
    assert sum(slice_sizes) == 20_000
    assert max(slice_sizes) < 20_000 / 4

    numbered_df = with_window_columns(
        duplicates_df, "key", ["t"], n=sequences.position()
    )
    assert sorted(n for (n,) in collect_rows(numbered_df.select("n"))) == list(
        range(1, 20_001)
    )


def test_stale_heavy_key_list_does_not_affect_results(slicing_spark):
    df = slicing_spark.createDataFrame([("a", 1), ("a", 2)], "key string, t int")
    result_df = with_window_columns(
        df, "key", ["t"], heavy=[12345], n=sequences.position()
    )
    assert_same_rows(result_df, [("a", 1, 1), ("a", 2, 2)])


def test_exact_quantiles_of_sliced_groups_match_builtin_percentile(slicing_spark):
    df = slicing_spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id = 1 THEN 'alone' ELSE id % 5 || '' END AS key",
        "IF(id % 17 = 0, NULL, CAST(hash(id) % 400 AS DOUBLE)) AS value",
    )
    expected_df = df.groupBy("key").agg(
        F.count("value"),
        F.avg("value"),
        *(F.percentile("value", p) for p in (0.0, 0.5, 0.9, 1.0)),
    )
    result_df = compute_exact_stats(
        df, "key", "value", low=0.0, median=0.5, p90=0.9, high=1.0
    )
    assert_same_rows(result_df, expected_df)

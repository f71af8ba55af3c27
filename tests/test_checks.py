"""Tests for finding violations of multiple data quality checks in one query."""

import pytest
from pyspark.sql import functions as F

from changeledger.operators.checks import (
    NotNull,
    Relationship,
    find_violations,
    primary_key,
)
from tests.comparison import assert_same_rows, initial_plan
from tests.test_batch_cost import rows_read_and_shuffled

pytestmark = pytest.mark.concurrent


def test_counts_violations_with_one_row_scan_and_one_key_scan(spark):
    claims = [("a", "x", 1), ("a", None, None), ("b", "y", None), *[(None, "y", 1)] * 2]
    models = {
        "claims": spark.createDataFrame(claims, "id string, owner string, amount int"),
        "owners": spark.createDataFrame([("x",), ("x",), (None,)], "owner string"),
    }
    checks = [
        *primary_key("claims", "id"),
        NotNull("claims", "owner"),
        NotNull("claims", "amount"),
        Relationship("claims", "owner", parent="owners"),
    ]
    violations_df = find_violations(models, checks, lambda _: [F.col("id")])
    assert initial_plan(violations_df).count("Scan ExistingRDD") == 2
    assert_same_rows(
        violations_df.drop("model"),
        [
            ("id", "unique", "a", 1),
            ("id", "not_null", None, 2),
            ("owner", "not_null", "a", 1),
            ("amount", "not_null", "a", 1),
            ("amount", "not_null", "b", 1),
            ("owner", "relationships", "b", 1),
            ("owner", "relationships", None, 2),
        ],
    )


def test_scans_parent_once_for_primary_and_foreign_key_checks(spark, tmp_path):
    spark.range(10_000).write.parquet(f"{tmp_path}/owners")
    models = {
        "claims": spark.range(-1, 5),
        "owners": spark.read.parquet(f"{tmp_path}/owners"),
    }
    checks = [*primary_key("owners", "id"), Relationship("claims", "id", "owners")]
    violations = []

    def collect_violations():
        violations.extend(
            find_violations(models, checks, lambda _: [F.col("id")]).collect()
        )

    assert rows_read_and_shuffled(spark, collect_violations)[0] < 10_100
    assert violations == [("claims", "id", "relationships", -1, 1)]


@pytest.mark.parametrize(
    ("claims", "owners", "offences"),
    [
        (
            ["once", "twice", "unknown", "unknown", "", None],
            ["once", "twice", "twice", "unused", None],
            [
                ("unique", "twice", 1),
                ("not_null", None, 1),
                ("relationships", "unknown", 2),
                ("relationships", "", 1),
            ],
        ),
        ([], ["", "", None, None], [("unique", "", 1), ("not_null", None, 2)]),
        (["unknown", None], [], [("relationships", "unknown", 1)]),
        ([], [], []),
    ],
)
def test_distinguishes_primary_key_and_foreign_key_violations(
    spark, claims, owners, offences
):
    models = {
        name: spark.createDataFrame([(value,) for value in values], "id string")
        for name, values in (("claims", claims), ("owners", owners))
    }
    checks = [*primary_key("owners", "id"), Relationship("claims", "id", "owners")]
    violations_df = find_violations(models, checks, lambda _: [F.col("id")])
    assert_same_rows(violations_df.select("check_name", "id", "failures"), offences)

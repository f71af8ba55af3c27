"""Helpers for comparing Spark results with each other and with DuckDB SQL over the same tables."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from changeledger.feeds import FEEDS

TABLES = [*(feed.table for feed in FEEDS), "landed_records", "fx_rates"]

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Doubles are compared to nine significant digits.
    """
    actual_counts = _count_normalized_rows(collect_rows(actual))
    expected_counts = _count_normalized_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        schema = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert actual.dtypes == schema, f"{actual.dtypes} != {schema}"
        assert_same_rows(actual, expected.fetchall())


def initial_plan(df: DataFrame) -> str:
    """Return the `explain` output without redirecting stdout, which all threads share."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "simple")


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution."""
    df.collect()
    return initial_plan(df)


def _count_normalized_rows(rows) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )

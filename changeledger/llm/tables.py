"""Corpus table reader and column helpers shared by all operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from changeledger.functions.columns import ColumnLike

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: ColumnLike = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def wrap_rows_in_struct(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns`, avoiding temporary column name clashes."""
    return df.select(F.struct("*").alias("row"), *columns)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating `value` per element in nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: list, element_type: DataType) -> Column:
    """Build an array literal from one JSON string, avoiding the per-element JVM calls of `lit`."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def uniform(*columns: ColumnLike) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)

"""Small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row identity keeper node label bucket id hash owner candidates masked size draw stratum "
    "copies target rank range key start length offset ids score predicted marks kept _cell a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(full_rows, SCHEMA).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, empty and long texts, unusual characters, duplicate rows/IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "web"),
        (9004, "one", None),
        (9005, random_text(rng, 60_000), "books"),
        (9006, "x" * 70_000, "books"),
        (
            9007,
            "Ünïcode ΣΑΣ 世界你好 😀 é no break \x00 \x1c it's 1,234.5\n\nend ",
            "web",
        ),
        (9008, duplicate_text, "web"),
        (9008, duplicate_text, "web"),
        (9009, random_text(rng, 20), "web"),
        (9009, random_text(rng, 25), "books"),
        (None, random_text(rng, 15), "web"),
        (None, None, None),
        (-(2**62), random_text(rng, 10), "web"),
        (2**63 - 1, random_text(rng, 10), "web"),
    ]


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())

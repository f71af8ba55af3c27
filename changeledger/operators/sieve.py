"""Bloom filter pre-filtering, so that rows that cannot match a join skip its shuffle.

The filter is stored as a table in which each key sets three bits in one row. Its size is bounded,
so it can be broadcast regardless of the number of keys. It has no false negatives but does have
false positives, so an exact match must follow. The false positive rate is about 5% at ten million
keys and grows with the key count, which affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.text import sql_name

_ROW_BITS = 20


def hash_sql(columns: Sequence[str]) -> str:
    """Return the SQL hash expression used to build and probe the Bloom filter."""
    return f"xxhash64({', '.join(map(sql_name, columns))})"


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on the columns of `keys_df`.

    Matching is null-safe. Each output scans `df` separately, without shuffling it.
    """
    hash_expr = hash_sql(keys_df.columns)
    return _split_by_bloom_filter(df, hash_expr, keys_df, hash_expr)


def split_by_bloom_filter_sql(
    source_sql: str, keys_sql: str, columns: Sequence[str]
) -> tuple[str, str]:
    """SQL version of `split_by_bloom_filter` for persistent views; takes and returns subqueries."""
    hash_expr = hash_sql(columns)
    probe_sql = f"""
        SELECT /*+ BROADCAST(sieve) */ sifted.* FROM {source_sql} sifted LEFT JOIN (
            SELECT {_row(hash_expr)} AS _sieve_row, bit_or({_bloom_mask_sql(hash_expr)}) AS _sieve_bits
            FROM {keys_sql} GROUP BY ALL
        ) sieve ON _sieve_row = {_row(hash_expr)}"""
    return (
        f"({probe_sql} WHERE {_might_contain_sql(hash_expr)})",
        f"({probe_sql} WHERE NOT {_might_contain_sql(hash_expr)})",
    )


def deduplicate_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Equivalent to `df.distinct()`, for wide, cheap-to-rescan rows with mostly unique keys.

    Shuffles only each row's hash of `key_columns`, then the rows whose hash may be duplicated.
    """
    hash_expr = hash_sql(key_columns)
    duplicate_hashes = (
        df.groupBy(F.expr(hash_expr).alias("hash")).count().filter("count > 1")
    )
    candidates_df, unique_df = _split_by_bloom_filter(
        df, hash_expr, duplicate_hashes, "`hash`"
    )
    return unique_df.unionByName(candidates_df.distinct())


def _split_by_bloom_filter(
    df: DataFrame, row_hash: str, keys_df: DataFrame, key_hash: str
) -> tuple[DataFrame, DataFrame]:
    bloom_filter = keys_df.groupBy(F.expr(_row(key_hash)).alias("_sieve_row")).agg(
        F.bit_or(F.expr(_bloom_mask_sql(key_hash))).alias("_sieve_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_filter), F.expr(f"_sieve_row = {_row(row_hash)}"), "left"
    )
    might_contain = F.expr(_might_contain_sql(row_hash))
    temp_columns = ("_sieve_row", "_sieve_bits")
    return probed_df.filter(might_contain).drop(*temp_columns), probed_df.filter(
        ~might_contain
    ).drop(*temp_columns)


def _row(hash_expr: str) -> str:
    return f"shiftrightunsigned({hash_expr}, {64 - _ROW_BITS})"


def _bloom_mask_sql(hash_expr: str) -> str:
    bit_positions = (
        f"CAST(shiftright({hash_expr}, {shift}) & 63 AS INT)" for shift in (0, 6, 12)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"


def _might_contain_sql(hash_expr: str) -> str:
    return f"(({_bloom_mask_sql(hash_expr)} & ~coalesce(_sieve_bits, 0L)) = 0)"

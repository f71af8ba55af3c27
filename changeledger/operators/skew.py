"""Data skew handling: detect keys too large for one task and range-partition them into slices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.columns import ColumnLike, Key, as_struct, key_names
from changeledger.runtime import materialize, get_checkpoint_root, shuffle_partitions

HEAVY_KEY_ROWS = "spark.changeledger.heavyKeyRows"
TIE_BREAKER = "_tie_breaker"
SLICE = "_slice"

# Hashes of heavy (skewed) keys. They affect only how a row is processed, never the result,
# so estimation errors, hash collisions and stale lists are all safe.
HeavyKeys = Sequence[int]

_DEFAULT_HEAVY_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HEAVY_KEY = 50
_SLICES_PER_SMALLEST_HEAVY_KEY = 10
_SLICES_PER_TASK = 12
_MAX_SLICES = 50_000


def find_heavy_keys(df: DataFrame, key: Key) -> HeavyKeys:
    """Estimate which keys would fill more than half of an average shuffle partition.

    Runs one job over a sample of the key column only. Keys with fewer rows than
    `spark.changeledger.heavyKeyRows` are never heavy. At most two keys per shuffle partition
    are returned, so the result size is bounded regardless of the input size.
    """
    spark = df.sparkSession
    # Slicing requires the shared checkpoint directory. Fail fast without it, even on small inputs.
    get_checkpoint_root(spark)
    min_rows = _heavy_key_rows(spark)
    max_keys = 2 * shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / min_rows)
    counts = dict(
        df.select(_key_hash(key).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = counts.pop(None, 0)
    return [key_hash for key_hash, count in counts.items() if count * max_keys > total]


def is_heavy(key: Key, heavy_keys: HeavyKeys) -> Column:
    return _key_hash(key).isin(*heavy_keys)


def assign_slices(df: DataFrame, key: Key, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Add a random `TIE_BREAKER` for `order_by` and a `SLICE` index that follows the sort order.

    The tie-breaker lets even identical rows be split across slices. It is materialized first,
    so downstream reads and task retries all see the same order.
    """
    materialized_df = materialize(df.withColumn(TIE_BREAKER, F.rand()))
    row_count = max(materialized_df.count(), 1)
    num_slices = _slice_count(df.sparkSession, row_count)
    steps = [
        2**bit for bit in reversed(range(math.ceil(1.25 * num_slices).bit_length()))
    ]
    ranked_df = materialized_df.withColumns(
        {"_hash": _key_hash(key), "_rank": as_struct(*order_by, TIE_BREAKER)}
    )

    # Any set of boundaries gives the same result, so it is safe to cap them to bound the broadcast.
    boundaries_df = materialize(
        ranked_df.select("_hash", "_rank")
        .sample(num_slices / row_count, seed=0)
        .limit(sum(steps))
        .groupBy("_hash")
        .agg(F.sort_array(F.collect_list("_rank")).alias("_cuts"))
    )

    # Binary search for the number of boundaries at or below each rank, unrolled to stay in codegen.
    sliced_df = ranked_df.join(F.broadcast(boundaries_df), "_hash", "left").withColumn(
        SLICE, F.lit(0)
    )
    for step in steps:
        next_slice_sql = (
            f"IF(get(_cuts, {SLICE} | {step - 1}) <= _rank, {SLICE} | {step}, {SLICE})"
        )
        sliced_df = sliced_df.withColumn(SLICE, F.expr(next_slice_sql))
    return sliced_df.drop("_hash", "_rank", "_cuts")


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose the slice count, allowing many per task because sampled boundaries are uneven."""
    target_slices = math.ceil(
        row_count * _SLICES_PER_SMALLEST_HEAVY_KEY / _heavy_key_rows(spark)
    )
    return min(
        target_slices,
        _SLICES_PER_TASK * shuffle_partitions(spark),
        _MAX_SLICES,
        row_count,
    )


def _key_hash(key: Key) -> Column:
    return F.xxhash64(*key_names(key))


def _heavy_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_KEY_ROWS, str(_DEFAULT_HEAVY_KEY_ROWS)))

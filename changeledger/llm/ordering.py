"""Global ordering and ranking without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from changeledger.functions.columns import ColumnLike, alias_columns
from changeledger.llm.tables import evaluate_once, constant_array
from changeledger.operators.joins import lookup_join
from changeledger.runtime import materialize, shuffle_partitions

MAX_RANGES = 50_000

_SAMPLES_PER_RANGE = 60
_BUCKETS_PER_TASK = 2


@dataclass(frozen=True)
class Ranges:
    """Consecutive key ranges. Range i has inclusive upper bound `cuts[i]`; the last is unbounded."""

    cuts: list
    key_type: DataType

    @classmethod
    def of(cls, df: DataFrame, key: ColumnLike) -> "Ranges":
        """Build one range per shuffle partition, up to `MAX_RANGES`, with similar row counts.

        The boundaries are keys sampled from `df`, and the sample size depends only on the number of
        ranges. They only partition the work and never affect results.
        """
        num_ranges = min(shuffle_partitions(df.sparkSession), MAX_RANGES)
        keys = df.select(*alias_columns(key=key))
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
        sample = sorted(
            row.key for row in keys.sample(fraction, seed=0).dropna().collect()
        )
        boundaries = {
            sample[len(sample) * i // num_ranges]
            for i in range(1, num_ranges)
            if sample
        }
        return cls(sorted(boundaries), keys.schema["key"].dataType)

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, key: Column) -> Column:
        """Find the index of the range containing `key` by binary search. Null maps to range 0."""
        steps = F.lit([1 << bit for bit in reversed(range(len(self).bit_length()))])

        def binary_search(value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                exceeds_bound = self.last_key(index + step - 1) < value
                return F.when(exceeds_bound, index + step).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return evaluate_once(key, binary_search)

    def last_key(self, range_index: Column) -> Column:
        """Return a range's inclusive upper bound, or null for the last range."""
        return F.get(constant_array(self.cuts, self.key_type), range_index)


def with_rank(
    df: DataFrame,
    group_key: str,
    group_fraction: Column,
    quantile: Column,
    tiebreakers: Sequence[ColumnLike],
) -> DataFrame:
    """Add a zero-based `rank` within each group, ordered by `quantile` and then `tiebreakers`.

    `quantile` lies in [0, 1) and should be roughly uniform, because it splits each group into
    buckets that are sorted independently. The bucket count grows with `group_fraction`, the group's
    fraction of all rows. The group key must not be null. `df` is scanned twice.
    """
    bucketed = _assign_range_buckets(df, group_key, group_fraction, quantile)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_cell").orderBy("_quantile", *tiebreakers)
    )
    return (
        bucketed.join(_compute_bucket_sizes(bucketed), "_cell")
        .withColumn("rank", F.col("_before") + rank_in_bucket - 1)
        .select(*df.columns, "rank")
    )


def nth_smallest(
    df: DataFrame, group_key: str, group_fraction: Column, quantile: Column, n: str
) -> DataFrame:
    """Return each group's n-th smallest `quantile` as `nth`. Column `n` must be constant per group.

    Uses the same bucketing as `with_rank`, but sorts only the bucket containing the n-th value.
    """
    bucketed = _assign_range_buckets(df, group_key, group_fraction, quantile)
    bucket_sizes = _compute_bucket_sizes(bucketed, _wanted=F.max(n))
    target_rank = F.col("_wanted") - F.col("_before")
    target_buckets = bucket_sizes.filter(target_rank.between(1, F.col("_size"))).select(
        "_cell", target_rank.alias("_place")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_cell").orderBy("_quantile")
    )
    return (
        lookup_join(
            bucketed.select(group_key, "_cell", "_quantile"),
            materialize(target_buckets),
            "_cell",
            "inner",
        )
        .withColumn("_in_cell", rank_in_bucket)
        .filter("_in_cell = _place")
        .select(group_key, F.col("_quantile").alias("nth"))
    )


def _assign_range_buckets(
    df: DataFrame, group_key: str, group_fraction: Column, quantile: Column
) -> DataFrame:
    num_buckets = F.ceil(
        group_fraction * _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    bucket = F.struct(
        *alias_columns(
            owner=group_key, number=F.floor(F.col("_quantile") * num_buckets)
        )
    )
    return df.withColumn("_quantile", quantile).withColumn("_cell", bucket)


def _compute_bucket_sizes(bucketed: DataFrame, **extra_aggs: Column) -> DataFrame:
    cumulative_window = Window.partitionBy("_cell.owner").orderBy("_cell.number")
    sizes = bucketed.groupBy("_cell").agg(
        *alias_columns(_size=F.count("*"), **extra_aggs)
    )
    return sizes.withColumn(
        "_before", F.sum("_size").over(cumulative_window) - F.col("_size")
    )

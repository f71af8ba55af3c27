"""Exact quantiles for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import Key, key_names, alias_columns
from changeledger.operators.sequences import with_window_columns, key_total, running_sum
from changeledger.runtime import materialize


def compute_exact_stats(
    df: DataFrame, key: Key, value_col: str, **quantiles: float
) -> DataFrame:
    """Compute the `count`, `mean` and named quantiles of the non-null values for each key.

    Quantile p is interpolated at position p * (n - 1) of the sorted values. Spark's built-in
    `percentile` holds a whole group in one task's memory. This instead derives each distinct
    value's positions from a cumulative count, which can be distributed across tasks.
    """
    key = key_names(key)
    value_counts = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*key, value_col).count()
    )
    cumulative_counts = with_window_columns(
        value_counts,
        key,
        [value_col],
        _through=running_sum("count"),
        _size=key_total("count"),
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_through") > index, F.col(value_col)))

    def interpolate_quantile(p: float) -> Column:
        index = (F.col("_size") - 1) * p
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return cumulative_counts.groupBy(*key).agg(
        *alias_columns(
            count=F.sum("count"),
            mean=F.sum(F.col(value_col) * F.col("count")) / F.sum("count"),
            **{name: interpolate_quantile(p) for name, p in quantiles.items()},
        )
    )

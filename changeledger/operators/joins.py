"""Skew-tolerant equi-joins and temporal joins that avoid per-key Cartesian products."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.feeds import UPDATED_AT
from changeledger.functions.clocks import SOURCE_ORDER, has_updated_at
from changeledger.functions.columns import ColumnLike, alias_columns
from changeledger.operators.sequences import (
    with_window_columns,
    last_non_null,
    running_sum,
)
from changeledger.operators.skew import HeavyKeys, find_heavy_keys, is_heavy
from changeledger.runtime import materialize, shuffle_partitions

_SPANS_PER_PAGE = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. Null keys never match.

    Spark broadcasts `lookup_df` if its measured size is small, and otherwise splits the skewed
    partitions of `df`. Skew join handling only applies when both sides are shuffled for the join
    itself, not when one reuses the partitioning of an earlier aggregation or join. Adding the key's
    hash to the join keys forces that shuffle, and makes the join's sort cheaper.
    """
    key_types = {side.schema[key].dataType.simpleString() for side in (df, lookup_df)}
    if len(key_types) > 1:
        raise TypeError(
            f"{key} needs one type on both sides to hash alike, not {sorted(key_types)}"
        )
    hashed_lookup = lookup_df.withColumn(
        "_table_hash", F.xxhash64(key)
    ).withColumnRenamed(key, "_table_key")
    join_condition = F.expr(f"_row_hash = _table_hash AND `{key}` = _table_key")
    return (
        df.withColumn("_row_hash", F.xxhash64(key))
        .join(
            hashed_lookup,
            join_condition if where is None else join_condition & where,
            how,
        )
        .drop("_row_hash", "_table_hash", "_table_key")
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, heavy: HeavyKeys, by: str
) -> DataFrame:
    """Run a left `lookup_join`, salting `heavy` keys on column `by` to spread them across tasks.

    Spark only splits a partition once it reaches hundreds of megabytes compressed, which means
    gigabytes to sort. Lookup rows for heavy keys are replicated once per salt bucket.
    """
    if not heavy:
        return lookup_join(df, lookup_df, key)
    salt_buckets = F.when(
        is_heavy(key, heavy), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    replicated = lookup_df.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    salted_lookup = replicated.withColumn(
        "_table_hash", F.xxhash64(key).bitwiseXOR(F.col("_share"))
    )
    join_condition = F.expr(f"_row_hash = _table_hash AND `{key}` = _table_key")
    return (
        df.withColumn(
            "_row_hash",
            F.xxhash64(key).bitwiseXOR(F.pmod(F.xxhash64(by), salt_buckets)),
        )
        .join(
            salted_lookup.withColumnRenamed(key, "_table_key"), join_condition, "left"
        )
        .drop("_row_hash", "_table_hash", "_table_key", "_share")
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key exists in `lookup_df`, which has one row per key."""
    return lookup_join(df, lookup_df.select(key), key, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is null or missing from `lookup_df`, which has one row per key."""
    return lookup_join(df, lookup_df.select(key), key, "left_anti")


def find_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Run `anti_join` against `parents`, which may contain any number of duplicate keys."""
    return anti_join(df, parents.select(key).distinct(), key)


def find_heavy_join_keys(key: str, *dfs: DataFrame) -> HeavyKeys:
    """Find the heavy join keys in the union of `dfs`.

    Raw feeds are cheap proxies for DataFrames derived from them: sampling them needs no shuffle.
    """
    return find_heavy_keys(union_by_name(df.select(key) for df in dfs), key)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_time: ColumnLike,
    heavy: HeavyKeys | None = None,
    **values: ColumnLike,
) -> DataFrame:
    """Add `values` from the key's latest version with a source time at or before `as_of_time`.

    Unmatched rows get nulls. Both sides are unioned and sorted per key, then the latest version is
    forward-filled, so the cost scales with the sum of their sizes rather than their product.
    """
    version_rows = versions.filter(has_updated_at() & F.isnotnull(key)).select(
        key,
        *alias_columns(
            _at=UPDATED_AT,
            _asks=F.lit(False),
            _tie=F.struct(*SOURCE_ORDER.order(versions)[1:]),
            _state=F.struct(*alias_columns(**values)),
        ),
    )
    probe_rows = df.select("*", *alias_columns(_at=as_of_time, _asks=F.lit(True)))
    combined = union_by_name([probe_rows, version_rows])
    heavy = find_heavy_keys(combined, key) if heavy is None else heavy
    order = ["_at", "_asks", "_tie"]
    forward_filled = with_window_columns(
        _materialize_if_skewed(heavy, combined),
        key,
        order,
        heavy,
        _answer=last_non_null("_state"),
    )
    return forward_filled.filter("_asks").select(*df.columns, "_answer.*")


def join_intervals(
    df: DataFrame, spans: DataFrame, key: str, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Split each interval in `df` at its key's span boundaries and add each span's columns.

    Both sides have `valid_from` and an exclusive `valid_to`, which is null if open-ended. A key's
    spans must be contiguous and the last one open-ended, as produced by `versions.intervals`. A
    segment before the first span gets nulls.

    Spans are numbered and grouped into fixed-size pages. Each interval is assigned the indexes of
    the first and last spans it overlaps and joins only the pages in that range. This avoids
    comparisons with non-overlapping spans, and segments are only exploded after the last shuffle.
    """
    heavy = find_heavy_join_keys(key, df, spans) if heavy is None else heavy
    value_cols = [
        name for name in spans.columns if name not in (key, "valid_from", "valid_to")
    ]
    combined = union_by_name(
        [
            df.withColumn("_is_span", F.lit(0)),
            spans.filter(F.isnotnull(key)).select(
                key,
                "valid_from",
                "valid_to",
                *alias_columns(_is_span=F.lit(1), _added=F.struct(*value_cols)),
            ),
        ]
    )

    # A span starting at an interval's start overlaps it; one starting at its end does not.
    is_span = F.col("_is_span") == 1
    running_span_count = running_sum("_is_span")
    end = F.when(is_span, F.col("valid_from")).otherwise(F.col("valid_to"))
    with_first_index = with_window_columns(
        _materialize_if_skewed(heavy, combined),
        key,
        ["valid_from", ~is_span],
        heavy,
        _first=running_span_count,
    )
    with_first_index = _materialize_if_skewed(heavy, with_first_index)
    with_last_index = with_window_columns(
        with_first_index.drop("_added"),
        key,
        [end.isNull(), end, is_span],
        heavy,
        _last=running_span_count,
    )

    interval_pages = (
        with_last_index.filter(~is_span)
        .withColumn(
            "_page", F.explode(F.sequence(_page_index("_first"), _page_index("_last")))
        )
        .withColumn("_address", F.struct(key, "_page"))
    )
    page_start = F.col("_page") * _SPANS_PER_PAGE
    first_index = F.greatest("_first", page_start)
    slice_length = F.least(F.col("_last") - first_index + 1, F.lit(_SPANS_PER_PAGE))
    overlapping_spans = F.slice(
        "_spans", (first_index - page_start + 1).cast("int"), slice_length.cast("int")
    )
    return (
        lookup_join(
            interval_pages,
            _paginate_spans(with_first_index.filter(is_span), key),
            "_address",
        )
        .withColumn("_span", F.explode_outer(overlapping_spans))
        .withColumn("valid_from", F.greatest("valid_from", "_span.valid_from"))
        .withColumn("valid_to", F.least("valid_to", "_span.valid_to"))
        .select(*df.columns, "_span._added.*")
    )


def _materialize_if_skewed(heavy: HeavyKeys, df: DataFrame) -> DataFrame:
    """Materialize a skewed `df` so the heavy-key and light-key branches do not both compute it."""
    return materialize(df) if heavy else df


def _paginate_spans(spans: DataFrame, key: str) -> DataFrame:
    """Page spans by their 1-based `_first` index, adding a sentinel span 0 for earlier times."""
    is_source_span = F.col("_number") > 0
    span_indexes = F.sequence(
        F.when(F.col("_first") > 1, F.col("_first")).otherwise(0), "_first"
    )
    span_cols = alias_columns(
        _number="_number",
        valid_from=F.when(is_source_span, F.col("valid_from")),
        valid_to=F.when(is_source_span, F.col("valid_to")).otherwise(
            F.col("valid_from")
        ),
        _added=F.when(is_source_span, F.col("_added")),
    )
    return (
        spans.withColumn("_number", F.explode(span_indexes))
        .groupBy(key, _page_index("_number").alias("_page"))
        .agg(F.sort_array(F.collect_list(F.struct(*span_cols))).alias("_spans"))
        .select(F.struct(key, "_page").alias("_address"), "_spans")
    )


def _page_index(span_index_col: str) -> Column:
    return F.expr(f"{span_index_col} DIV {_SPANS_PER_PAGE}")

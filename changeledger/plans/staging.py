"""Staging models: every version of every feed, typed, without filtering or deduplication."""

from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, SUPPLIERS, Feed
from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import union_by_name
from changeledger.operators.skew import HeavyKeys
from changeledger.operators.versions import select_with_cdc_metadata
from changeledger.runtime import run_in_parallel, create_scratch_folder
from changeledger.sources.tables import (
    RawFeeds,
    read_csv_feed,
    read_feed,
    write_csv_feed,
)
from changeledger.sources.warehouse import STAGING, publish_temp_view

# Heavy (skewed) keys for feeds that have already been sampled. Other feeds are sampled on demand.
HeavyByFeed = Mapping[Feed, HeavyKeys]
UNSAMPLED: HeavyByFeed = MappingProxyType({})


def cast_to_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns to their declared types, so amounts have exactly two decimal places."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field for field in feed.schema if actual_types.get(field.name) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


def stage(df: DataFrame, feed: Feed) -> DataFrame:
    """Select only the feed's columns, with their declared order and types."""
    return cast_to_schema(df, feed).select(feed.columns)


def label_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the key column with `feed` and `entity_id`, so that feeds can be unioned."""
    non_key_columns = [name for name in df.columns if name != feed.key]
    return df.select(
        *alias_columns(feed=F.lit(feed.table), entity_id=feed.key), *non_key_columns
    )


def for_each_feed[T](
    raw_feeds: RawFeeds, build: Callable[[Feed, DataFrame], T]
) -> list[T]:
    """Call `build` for each feed in parallel, since each call may sample its feed for heavy keys."""
    spark = next(iter(raw_feeds.values())).sparkSession
    return run_in_parallel(
        spark, *(partial(build, feed, df) for feed, df in raw_feeds.items())
    )


def union_version_metadata(raw_feeds: RawFeeds) -> DataFrame:
    """Union the keys and CDC metadata columns of the given feeds."""
    return union_by_name(
        label_feed(select_with_cdc_metadata(df, feed.key), feed)
        for feed, df in raw_feeds.items()
    )


def run_staged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every claim version as a staging view."""
    return _publish(spark, data_dir, CLAIMS)


def run_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line item version as a staging view."""
    return _publish(spark, data_dir, LINES)


def run_staged_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every employee version as a staging view."""
    return _publish(spark, data_dir, EMPLOYEES)


def run_staged_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every supplier version as a staging view."""
    return _publish(spark, data_dir, SUPPLIERS)


def run_line_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the line item feed as CSV with a header, then read it back and return the rows."""
    path = f"{output or create_scratch_folder(spark, 'export')}/{LINES.table}.csv"
    write_csv_feed(read_feed(spark, data_dir, LINES), path)
    return read_csv_feed(spark, path, LINES)


def _publish(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    staged_df = stage(read_feed(spark, data_dir, feed), feed)
    return publish_temp_view(STAGING, f"stg_{feed.entity}", staged_df)

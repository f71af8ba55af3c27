"""Split landed CSV files into records, then validate them and cast them to the feed's schema.

Records have the columns `feed`, `file_name`, `record_no` (1 is the header) and `record_text`.
Spark's CSV reader is unsuitable for untrusted files: it repairs broken quoting, skips empty
records and fails the whole job on one wrong header. Here each record is either parsed strictly or
tagged with a rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import FEEDS, RECORD_ID, TEXT, Feed
from changeledger.functions.columns import alias_columns
from changeledger.functions.text import (
    CSV_RECORD,
    parse_csv_fields,
    from_text,
    is_full_match,
)
from changeledger.operators.joins import lookup_join, union_by_name
from changeledger.runtime import materialize
from changeledger.sources.csv_records import LINE_END, read_lines, split_records
from changeledger.sources.folders import Folder

QUARANTINE_COLUMNS = ["feed", "file_name", "record_no", "record_text", "reason"]
RECORDS_PER_PART = 500_000


def with_headers(records: DataFrame) -> DataFrame:
    """Add each file's `header` to its records (null if missing), unless the column exists."""
    if "header" in records.columns:
        return records
    file_key = F.struct("feed", "file_name").alias("_file")
    headers = records.filter("record_no = 1").select(
        file_key, F.col("record_text").alias("header")
    )
    # Materialize the headers so Spark sees they are small and avoids shuffling the records.
    return lookup_join(
        records.select("*", file_key), materialize(headers), "_file"
    ).drop("_file")


def data_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's non-header records, each with its file's `header`."""
    return with_headers(records.filter(F.col("feed") == feed.table)).filter(
        "record_no > 1"
    )


def unknown_feed_records(records: DataFrame) -> DataFrame:
    """Return the data records of unknown feeds in the quarantine schema."""
    is_known_feed = F.col("feed").isin(*(feed.table for feed in FEEDS))
    unknown_df = records.filter(~is_known_feed & (F.col("record_no") > 1))
    return unknown_df.withColumn("reason", F.lit("unknown feed")).select(
        QUARANTINE_COLUMNS
    )


def split_files(
    lines: DataFrame, feed: Feed, record_delimiter: str = LINE_END
) -> DataFrame:
    """Convert a batch from `csv_records.read_lines` into records with a `header` column.

    A delivery is one file, or a folder `delivery=<URL-encoded name>` of files that each repeat the
    header. In its subfolder `first=<n>`, the records after the header are numbered from n.
    """
    records = split_records(lines, record_delimiter).withColumn(
        "feed", F.lit(feed.table)
    )
    with_header_df = with_headers(records.withColumn("file_name", F.col("path")))
    first_record_no = F.regexp_extract("path", r"/first=(\d+)/[^/]+$", 1).try_cast(
        "int"
    )
    offset = F.when(F.col("record_no") > 1, first_record_no - 2)
    record_no = (F.col("record_no") + F.coalesce(offset, F.lit(0))).cast("int")
    return with_header_df.select(
        "feed",
        *alias_columns(file_name=_delivery_name(), record_no=record_no),
        "record_text",
        "header",
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in `folder`, which has one subfolder per landed table.

    `record_id` is ordered by file name, then by position in the file.
    """
    subfolders = Folder(spark, folder).names()
    feed_dfs = [
        split_files(read_lines(spark.read, f"{folder}/{feed.table}"), feed)
        for feed in FEEDS
        if feed.table in subfolders
    ]
    if not feed_dfs:
        raise FileNotFoundError(f"{folder} has no subfolder for any feed")
    return union_by_name(feed_dfs).withColumn(
        RECORD_ID, F.struct("file_name", "record_no")
    )


def write_files(
    records: DataFrame,
    feed: Feed,
    path: str,
    record_delimiter: str = LINE_END,
    records_per_part: int = RECORDS_PER_PART,
) -> None:
    """Write a feed's records, unchanged, to a new folder of deliveries that `split_files` reads.

    Large files are split into parts that are written in parallel. Record numbers are preserved.
    """
    part_index = F.floor((F.col("record_no") - 2) / records_per_part)
    data_df = data_records(records, feed).withColumns(
        {
            "delivery": F.url_encode("file_name"),
            "first": part_index * records_per_part + 2,
        }
    )
    headers = (
        data_df.select(
            "delivery", "first", F.coalesce("header", F.lit("")).alias("record_text")
        )
        .distinct()
        .withColumn("record_no", F.lit(1))
    )
    (
        headers.unionByName(data_df.select(headers.columns))
        .repartition("delivery", "first")
        .sortWithinPartitions("delivery", "first", "record_no")
        .drop("record_no")
        .write.partitionBy("delivery", "first")
        .text(path, lineSep=record_delimiter)
    )


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and a rejection `reason` (null if valid) to data records.

    `record_text` is retained only for invalid records.
    """
    # The explode blocks predicate pushdown, which would repeat the split for every field that a
    # downstream filter references.
    split_df = records.withColumn(
        "_fields", F.explode(F.array(parse_csv_fields("record_text")))
    )
    typed_df = split_df.withColumns(
        {
            field.name: from_text(_raw_field(feed, field.name), field.dataType)
            for field in feed.schema
        }
    )
    validated_df = typed_df.withColumn("reason", _first_validation_error(feed)).drop(
        "_fields", "header"
    )
    return validated_df.withColumn(
        "record_text", F.when(F.isnotnull("reason"), F.col("record_text"))
    )


def select_valid_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records, with their lineage columns followed by the feed's columns."""
    lineage_columns = [
        name for name in ("file_name", RECORD_ID) if name in parsed.columns
    ]
    return parsed.filter(F.isnull("reason")).select(*lineage_columns, *feed.columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason")).select(QUARANTINE_COLUMNS)


def _first_validation_error(feed: Feed) -> Column:
    error = (
        F.when(F.isnull("header") | (F.col("header") == ""), "missing header")
        .when(F.col("header") != ",".join(feed.columns), "unexpected header")
        .when(~is_full_match("record_text", CSV_RECORD), "broken quoting")
        .when(F.size("_fields") != len(feed.columns), "wrong field count")
    )
    for name in feed.identity:
        error = error.when(F.isnull(_raw_field(feed, name)), f"missing {name}")
    for name in (column.name for column in feed.schema if column.dataType != TEXT):
        error = error.when(
            F.isnotnull(_raw_field(feed, name)) & F.isnull(name), f"invalid {name}"
        )
    return error


def _raw_field(feed: Feed, name: str) -> Column:
    return F.get("_fields", feed.columns.index(name))


def _delivery_name() -> Column:
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    encoded_name = F.regexp_extract(path, r"/delivery=([^/]+)(/first=\d+)?/[^/]+$", 1)
    # Decode twice: the delivery name is URL-encoded, and Spark escapes partition values again.
    name = F.url_decode(F.url_decode(encoded_name))
    return F.when(encoded_name != "", name).otherwise(F.substring_index(path, "/", -1))

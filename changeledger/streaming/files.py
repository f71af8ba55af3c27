"""File streams that read landing folders or replay stored tables.

A replay streams a table's files in several micro-batches. A table with too few files is first
rewritten as smaller files in a scratch folder. Replays are used to backfill a streaming job from
the raw layer or to test it before deployment.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from changeledger.feeds import Feed
from changeledger.plans.staging import for_each_feed
from changeledger.runtime import create_scratch_folder
from changeledger.sources import landing
from changeledger.sources.csv_records import LINE_END, read_lines
from changeledger.sources.tables import feed_path, read_raw

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, with the feed's declared schema."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    record_delimiter: str = LINE_END,
) -> DataFrame:
    """Stream the lines of the CSV files that land in `folder`, for `ingest.ingest_csv`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return read_lines(reader, folder, record_delimiter)


def replay_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Return one stream per feed that replays all its rows, unchanged, in `batches` or more."""

    def replay_feed(feed: Feed, df: DataFrame) -> DataFrame:
        folder = feed_path(data_dir, feed)
        files = df.inputFiles()
        if len(files) < max(batches, 2):
            folder = f"{create_scratch_folder(spark, 'replay')}/{feed.table}"
            df.write.option("maxRecordsPerFile", _share(df.count(), batches)).parquet(
                folder
            )
            files = spark.read.schema(feed.schema).parquet(folder).inputFiles()
        return read_feed_stream(
            spark, folder, feed, _files_per_batch(len(files), batches)
        )

    return for_each_feed(read_raw(spark, data_dir, feeds), replay_feed)


def replay_csv(
    records: DataFrame, feed: Feed, batches: int = REPLAY_BATCHES
) -> tuple[DataFrame, str]:
    """Replay a feed's landed records as CSV files; return the stream and its record delimiter.

    A newline is not a safe delimiter, as a record truncated inside quotes may contain newlines.
    """
    spark = records.sparkSession
    record_delimiter = f"\x1e{uuid.uuid4().hex[:12]}\n"
    folder = f"{create_scratch_folder(spark, 'replay')}/{feed.table}"
    landing.write_files(records, feed, folder, record_delimiter)
    files = read_lines(spark.read, folder).inputFiles()
    return (
        read_csv_stream(
            spark, folder, _files_per_batch(len(files), batches), record_delimiter
        ),
        record_delimiter,
    )


def _files_per_batch(file_count: int, batches: int) -> int:
    return min(_share(file_count, batches), FILES_PER_BATCH)


def _share(total: int, batches: int) -> int:
    return max(1, math.ceil(total / batches))

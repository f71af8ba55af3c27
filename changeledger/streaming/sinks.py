"""Exactly-once sinks that write streams to tables.

A query processes all available files and then stops; restarting it resumes from its checkpoint.
No job sets a watermark, because a version must be processed no matter how late it arrives.
Per-record state is kept in the store's tables rather than in executor memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changeledger.operators.joins import union_by_name
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import RawFeeds

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def append_stream(store: Store, stream: DataFrame, table_name: str) -> DataFrame:
    """Append a stream to the plain Parquet table `table_name` in the store root and read it back.

    Spark's file sink has its own commit log, which is sufficient for append-only writes.
    """
    table_path = f"{store.root}/{table_name}"
    _run_query(
        stream.writeStream.format("parquet").option("path", table_path), store.root
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def process_stream(
    store: Store,
    stream: DataFrame,
    process_batch: Callable[[Tables, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Apply `process_batch` to the store for each micro-batch of `stream`.

    The store must be dedicated to this stream, because its run number is derived from the batch ID.
    If the job stops after a commit but before Spark has checkpointed it, Spark replays that batch
    and the store skips it.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark may disable adaptive query execution (AQE) in a streaming session, but
        # `process_batch` runs regular batch queries and relies on AQE to handle skewed joins.
        batch_df.sparkSession.conf.set(
            _AQE_ENABLED_KEY, store.spark.conf.get(_AQE_ENABLED_KEY)
        )
        if not store.apply(
            lambda tables: process_batch(tables, batch_df), run=batch_id + 1
        ):
            # An upstream streaming aggregation only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    _run_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        store.root,
    )
    if not store.last_run:
        # No files have arrived yet. Process an empty batch so that the tables exist for readers.
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream.schema
        )
        empty_df = store.spark.range(0).select(*columns)
        store.apply(lambda tables: process_batch(tables, empty_df))


def process_streams(
    store: Store, streams: RawFeeds, process_batch: Callable[[Tables, RawFeeds], object]
) -> None:
    """Like `process_stream`, for multiple feeds sharing one query and therefore one checkpoint."""
    columns = {feed: stream.columns for feed, stream in streams.items()}
    tagged_df = union_by_name(
        df.withColumn("_feed", F.lit(feed.table)) for feed, df in streams.items()
    )

    def split_by_feed(batch_df: DataFrame) -> RawFeeds:
        return {
            f: batch_df.filter(F.col("_feed") == f.table).select(columns[f])
            for f in streams
        }

    process_stream(
        store, tagged_df, lambda tables, df: process_batch(tables, split_by_feed(df))
    )


def _run_query(writer: DataStreamWriter, root: str) -> None:
    writer = writer.option("checkpointLocation", f"{root}/_progress").trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

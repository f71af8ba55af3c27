"""Publish all four layers to the catalog, with persistent views that reflect newly loaded rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import DELETED_AT, EXTRACTED_AT, FEEDS, FEEDS_WITH_HISTORY, Feed
from changeledger.functions.clocks import timestamp_ntz_literal
from changeledger.operators.joins import union_by_name
from changeledger.plans import views
from changeledger.plans.build import MODELS, Model, count_models, write_marts
from changeledger.plans.staging import for_each_feed
from changeledger.runtime import materialize
from changeledger.sources.tables import RawFeeds, read_verified_raw
from changeledger.sources.warehouse import INTERMEDIATE, MARTS, RAW, STAGING, Warehouse

FIRST_LOAD_UNTIL = datetime(2025, 11, 12)
RAW_TABLES = tuple(
    Model(RAW, feed.table, feed.key, f"{DELETED_AT} IS NOT NULL") for feed in FEEDS
)


def publish_layers(warehouse: Warehouse, raw_feeds: RawFeeds) -> None:
    """Write the raw and mart catalog tables, and define the eleven staging and intermediate views.

    Replaces anything the warehouse previously published under these names.
    """
    warehouse.store(RAW).apply(
        lambda tables: for_each_feed(
            raw_feeds, lambda feed, df: tables.replace(feed.table, df)
        )
    )
    warehouse.register(RAW)
    table_names = {feed: warehouse.lasting_name(RAW, feed.table) for feed in raw_feeds}
    for feed, table in table_names.items():
        staging_view = warehouse.define_view(
            STAGING, f"stg_{feed.entity}", views.staging_sql(table, feed)
        )
        current_sql = views.current_state_sql(staging_view, feed)
        warehouse.define_view(INTERMEDIATE, f"int_{feed.entity}_current", current_sql)
        if feed in FEEDS_WITH_HISTORY:
            history_sql = views.version_history_sql(staging_view, feed)
            warehouse.define_view(
                INTERMEDIATE, f"int_{feed.entity}_history", history_sql
            )

    stored_feeds = {
        feed: warehouse.spark.table(table) for feed, table in table_names.items()
    }
    warehouse.store(MARTS).apply(lambda tables: write_marts(tables, stored_feeds))
    warehouse.register(MARTS)


def load_rows(warehouse: Warehouse, raw_feeds: RawFeeds) -> None:
    """Append to the raw tables. Views reflect the rows immediately, marts after the next build."""

    def append_feed(feed: Feed, df: DataFrame) -> None:
        table = warehouse.lasting_name(RAW, feed.table)
        df.select(warehouse.spark.table(table).columns).write.insertInto(table)

    for_each_feed(raw_feeds, append_feed)


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Snapshot the relation type and counts of every raw table and model from a new session."""
    session = warehouse.fresh_session()

    def resolve_model(model: Model) -> tuple[Model, str, DataFrame]:
        name = warehouse.lasting_name(model.layer, model.name)
        kind = "view" if session.catalog.getTable(name).tableType == "VIEW" else "table"
        return model, kind, session.table(name)

    counts_df = materialize(count_models(map(resolve_model, [*RAW_TABLES, *MODELS])))
    return warehouse.spark.read.schema(counts_df.schema).parquet(
        *counts_df.inputFiles()
    )


def run_publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Publish all layers from rows up to a cutoff, append the rest, and report counts per phase."""
    warehouse = Warehouse.at(spark, output)
    raw_feeds = read_verified_raw(spark, data_dir)
    is_initial_load = F.col(EXTRACTED_AT) <= timestamp_ntz_literal(until)
    publish_layers(
        warehouse, {feed: df.filter(is_initial_load) for feed, df in raw_feeds.items()}
    )
    initial_counts = describe_catalog(warehouse)
    load_rows(
        warehouse, {feed: df.filter(~is_initial_load) for feed, df in raw_feeds.items()}
    )
    counts_by_phase = {"built": initial_counts, "loaded": describe_catalog(warehouse)}
    return union_by_name(
        df.select(F.lit(phase).alias("phase"), "*")
        for phase, df in counts_by_phase.items()
    )

"""Load landed CSV files into the raw layer and refresh the warehouse from them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EXTRACTED_AT, FEEDS, LINES, MONEY, Feed
from changeledger.functions.clocks import is_tombstone
from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import union_by_name, anti_join
from changeledger.plans.build import build_models, check_models
from changeledger.plans.marts import CLAIM_FACT
from changeledger.runtime import cached, run_in_parallel
from changeledger.sources import landing
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import (
    RawFeeds,
    read_feed,
    read_landed_records,
    read_verified_raw,
)
from changeledger.sources.warehouse import (
    MARTS,
    RAW,
    STAGING,
    Warehouse,
    publish_temp_view,
)

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"

_AMOUNT_COLUMNS = {CLAIMS: "total_amount", LINES: "amount"}


def load_files(
    store: Store, records_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite the raw tables of `feeds` with the valid records, and quarantine the rest."""
    store.apply(lambda tables: _load(records_df, feeds, tables.replace))


def load_new_files(store: Store, records_df: DataFrame) -> None:
    """Append the files that the store has not loaded yet.

    A file's rows and its entry in `LOADED_FILES` are committed atomically, so a restart
    neither skips a file nor loads one twice.
    """

    def append_new_files(tables: Tables) -> None:
        file_key = F.struct("feed", "file_name").alias("file")
        loaded_files_df = tables.read(LOADED_FILES, or_empty_like=records_df).select(
            file_key
        )
        new_records_df = anti_join(
            records_df.select("*", file_key), loaded_files_df, "file"
        ).drop("file")
        _load(new_records_df, FEEDS, tables.append)

    store.apply(append_new_files)


def load_report(store: Store) -> DataFrame:
    """Return loaded and rejected record counts per file, with control totals for loaded records."""
    tables = store.tables()

    def read_loaded_records(feed: Feed) -> DataFrame:
        amount = _AMOUNT_COLUMNS.get(feed, F.lit(None).cast(MONEY))
        return tables.read(feed.table).select(
            "file_name",
            EXTRACTED_AT,
            *alias_columns(
                feed=F.lit(feed.table), tombstone=is_tombstone(), amount=amount
            ),
        )

    rejected_df = tables.read(QUARANTINE).select("feed", "file_name", "reason")
    loaded_dfs = [read_loaded_records(feed) for feed in FEEDS if feed.table in tables]
    return (
        union_by_name([*loaded_dfs, rejected_df, tables.read(LOADED_FILES)])
        .groupBy("feed", "file_name")
        .agg(
            *alias_columns(
                loaded=F.count(EXTRACTED_AT),
                rejected=F.count("reason"),
                tombstones=F.count_if("tombstone"),
                amount_sum=F.sum("amount"),
                last_extracted_at=F.max(EXTRACTED_AT),
            )
        )
    )


def refresh(
    warehouse: Warehouse, base_feeds: RawFeeds, records_df: DataFrame
) -> DataFrame:
    """Load new files, rebuild all models from the base and loaded rows, and return check results.

    `base_feeds` is not modified. Loaded rows are stored in the warehouse's own raw tables and take
    precedence over base rows in a tie.
    """
    store = warehouse.store(RAW)
    load_new_files(store, records_df)
    raw_tables = store.tables()
    build_models(
        warehouse,
        {
            feed: union_by_name([base_feeds[feed], raw_tables.read(feed.table)])
            for feed in FEEDS
        },
    )
    return check_models(warehouse)


def run_load_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed files of all four feeds into typed raw tables, and report on each file."""
    store = Warehouse.at(spark, output).store(RAW)
    load_files(store, read_landed_records(spark, data_dir))
    return load_report(store)


def run_stage_claim_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid records of the landed claim files as a staging view."""
    warehouse = Warehouse.at(spark, output)
    store = warehouse.store("landed_claims")
    records_df = read_landed_records(spark, data_dir).filter(
        F.col("feed") == CLAIMS.table
    )
    load_files(store, records_df, [CLAIMS])
    claims_df = store.read(CLAIMS.table).select("file_name", *CLAIMS.columns)
    return warehouse.publish_view(STAGING, "stg_claim_files", claims_df)


def run_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load newly landed files, rebuild and validate the marts, and return the claim fact."""
    warehouse = Warehouse.at(spark, output)
    refresh(
        warehouse,
        read_verified_raw(spark, data_dir),
        read_landed_records(spark, data_dir),
    )
    return warehouse.read(MARTS, CLAIM_FACT)


def run_raw_claims_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the claim feed as a raw-layer view without copying it, and read it by name."""
    claims_df = read_feed(spark, data_dir, CLAIMS)
    return publish_temp_view(RAW, CLAIMS.table, claims_df)


def _load(
    records_df: DataFrame,
    feeds: Sequence[Feed],
    write_table: Callable[[str, DataFrame], object],
) -> None:
    with_headers_df = landing.with_headers(records_df)
    parsed_by_feed = {
        feed: landing.parse_records(landing.data_records(with_headers_df, feed), feed)
        for feed in feeds
    }
    with cached(*parsed_by_feed.values()):
        outputs = {
            **{
                feed.table: landing.select_valid_records(df, feed)
                for feed, df in parsed_by_feed.items()
            },
            QUARANTINE: union_by_name(
                [
                    landing.unknown_feed_records(records_df),
                    *map(landing.rejected, parsed_by_feed.values()),
                ]
            ),
            LOADED_FILES: records_df.select("feed", "file_name").distinct(),
        }
        run_in_parallel(
            records_df.sparkSession,
            *(partial(write_table, *output) for output in outputs.items()),
        )

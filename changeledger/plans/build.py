"""Full warehouse build: eleven views and four marts from the four raw feeds."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import (
    CLAIMS,
    DELETED_AT,
    FEEDS,
    FEEDS_WITH_HISTORY,
    LINES,
    Feed,
)
from changeledger.functions.columns import alias_columns
from changeledger.operators.checks import Check, run_checks
from changeledger.operators.joins import union_by_name
from changeledger.operators.skew import find_heavy_keys
from changeledger.plans import marts
from changeledger.plans.audit import DELETED, audit_log
from changeledger.plans.declared_checks import DECLARED_CHECKS, report_failures
from changeledger.plans.intermediate import current_state, version_history
from changeledger.plans.staging import (
    UNSAMPLED,
    HeavyByFeed,
    cast_to_schema,
    for_each_feed,
    stage,
)
from changeledger.runtime import run_in_parallel
from changeledger.sources.store import Tables
from changeledger.sources.tables import RawFeeds, read_verified_raw
from changeledger.sources.warehouse import (
    INTERMEDIATE,
    MARTS,
    QUALITY,
    STAGING,
    Warehouse,
)

CHECK_REPORT = "check_report"

_KINDS = {STAGING: "view", INTERMEDIATE: "view", MARTS: "table"}


@dataclass(frozen=True)
class Model:
    """A published table or view; `deleted` is the SQL predicate that identifies deletions."""

    layer: str
    name: str
    key: str
    deleted: str = "is_deleted"


MODELS = (
    *(
        Model(STAGING, f"stg_{feed.entity}", feed.key, f"{DELETED_AT} IS NOT NULL")
        for feed in FEEDS
    ),
    *(Model(INTERMEDIATE, f"int_{feed.entity}_current", feed.key) for feed in FEEDS),
    *(
        Model(INTERMEDIATE, f"int_{feed.entity}_history", feed.key)
        for feed in FEEDS_WITH_HISTORY
    ),
    Model(MARTS, marts.DIM_EMPLOYEES, "employee_id"),
    Model(MARTS, marts.DIM_SUPPLIERS, "supplier_id"),
    Model(MARTS, marts.CLAIM_FACT, "claim_id"),
    Model(MARTS, marts.AUDIT_LOG, "claim_id", f"changed_field = '{DELETED}'"),
)


def publish_views(
    warehouse: Warehouse, raw_feeds: RawFeeds, heavy_by_feed: HeavyByFeed = UNSAMPLED
) -> None:
    """Publish the staging and intermediate models as views, which are recomputed on each read."""

    def publish_feed_views(feed: Feed, df: DataFrame) -> DataFrame:
        df = cast_to_schema(df, feed)
        current_df = current_state(df, feed)
        warehouse.publish_view(INTERMEDIATE, f"int_{feed.entity}_current", current_df)
        if feed in FEEDS_WITH_HISTORY:
            history_df = version_history(df, feed, heavy_by_feed.get(feed))
            warehouse.publish_view(
                INTERMEDIATE, f"int_{feed.entity}_history", history_df
            )
        return warehouse.publish_view(STAGING, f"stg_{feed.entity}", stage(df, feed))

    for_each_feed(raw_feeds, publish_feed_views)


def write_marts(
    tables: Tables, raw_feeds: RawFeeds, heavy_by_feed: HeavyByFeed = UNSAMPLED
) -> None:
    """Overwrite the four marts."""
    run_in_parallel(
        tables.spark,
        lambda: marts.write_claim_marts(tables, raw_feeds),
        lambda: tables.replace(
            marts.AUDIT_LOG,
            audit_log(raw_feeds[CLAIMS], raw_feeds[LINES], heavy=heavy_by_feed),
        ),
    )


def build_models(warehouse: Warehouse, raw_feeds: RawFeeds) -> None:
    """Publish all `MODELS`. The four marts are replaced in a single commit."""
    raw_feeds = {feed: cast_to_schema(df, feed) for feed, df in raw_feeds.items()}
    history_feeds = {feed: raw_feeds[feed] for feed in FEEDS_WITH_HISTORY}
    heavy_key_lists = for_each_feed(
        history_feeds, lambda feed, df: find_heavy_keys(df, feed.key)
    )
    store = warehouse.store(MARTS)
    heavy_by_feed = dict(zip(history_feeds, heavy_key_lists))
    run_in_parallel(
        warehouse.spark,
        lambda: publish_views(warehouse, raw_feeds, heavy_by_feed),
        lambda: store.apply(
            lambda tables: write_marts(tables, raw_feeds, heavy_by_feed)
        ),
    )
    committed_tables = store.tables()
    for name in marts.CORE_MARTS:
        warehouse.publish_view(MARTS, name, committed_tables.read(name))


def count_models(relations: Iterable[tuple[Model, str, DataFrame]]) -> DataFrame:
    """Count rows, distinct keys and deletions for each (model, kind, df) in one aggregation."""
    model_dfs, labels = [], []
    for index, (model, kind, df) in enumerate(relations):
        columns = alias_columns(
            number=F.lit(index), key=model.key, deleted=F.expr(model.deleted)
        )
        model_dfs.append(df.select(*columns, F.lit(True).alias("is_row")))
        label = alias_columns(
            layer=F.lit(model.layer), model=F.lit(model.name), kind=F.lit(kind)
        )
        labels.append(F.struct(*label))
    indices_df = model_dfs[0].sparkSession.range(0, len(model_dfs), 1, 1).toDF("number")
    count_exprs = alias_columns(
        row_count=F.count("is_row"),
        key_count=F.count_distinct("key"),
        deleted_count=F.count_if("deleted"),
    )
    label = F.array(*labels)[F.col("number")]
    summary_df = (
        union_by_name([*model_dfs, indices_df])
        .groupBy("number")
        .agg(*count_exprs)
        .withColumn("label", label)
    )
    return summary_df.select("label.*", "row_count", "key_count", "deleted_count")


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return row, key and deletion counts for every model published in this session."""
    return count_models(
        (m, _KINDS[m.layer], warehouse.read(m.layer, m.name)) for m in MODELS
    )


def check_models(
    warehouse: Warehouse, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Run `checks` on the published models; store the report, log its failures and return it."""
    models = {model.name: warehouse.read(model.layer, model.name) for model in MODELS}
    report = warehouse.publish_table(
        QUALITY, CHECK_REPORT, run_checks(models, checks).coalesce(1)
    )
    report_failures(report)
    return report


def run_build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all fifteen models and report what was published."""
    warehouse = Warehouse.at(spark, output)
    build_models(warehouse, read_verified_raw(spark, data_dir))
    return describe_models(warehouse)


def run_check_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all models and report the failures of every declared check."""
    warehouse = Warehouse.at(spark, output)
    build_models(warehouse, read_verified_raw(spark, data_dir))
    return check_models(warehouse)

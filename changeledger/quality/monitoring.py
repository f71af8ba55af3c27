"""Feed monitoring: volumes, extraction lag, activity and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EXTRACTED_AT, LINES, LSN, UPDATED_AT
from changeledger.functions.clocks import (
    day_of,
    date_range,
    has_updated_at,
    is_late,
    is_tombstone,
    month_of,
    seconds_between,
)
from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import union_by_name
from changeledger.plans.staging import union_version_metadata
from changeledger.sources.tables import RawFeeds, read_feed, read_raw

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog buckets give distinct counts a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with this many counters has an error below 0.03% of the row count, so a
# threshold of 0.75% reports every key above 1% and none below 0.5%.
MAX_TRACKED_KEYS = 10_000
HOT_KEY_MIN_SHARE = 0.0075
MONITORED_KEY_COLUMNS = {LINES: ["claim_id"], CLAIMS: ["employee_id", "supplier_id"]}


def daily_deliveries(raw_feeds: RawFeeds) -> DataFrame:
    """Count rows, keys, tombstones, late rows and redeliveries per feed and extraction day.

    Days on which a feed delivered no rows are filled with zeros.
    """
    versions = union_version_metadata(raw_feeds).withColumn("day", day_of(EXTRACTED_AT))
    counts = {
        "row_count": F.count("*"),
        "key_count": F.count_distinct("entity_id"),
        "tombstones": F.count_if(is_tombstone()),
        "late_rows": F.count_if(is_late()),
    }
    first_deliveries = (
        versions.groupBy("feed", "entity_id", LSN)
        .agg(F.min("day").alias("day"))
        .groupBy("feed", "day")
        .agg(F.count("*").alias("first_deliveries"))
    )
    # The window runs over one row per feed and day, so its partitions stay small.
    daily_counts = (
        versions.groupBy("feed", "day")
        .agg(*alias_columns(**counts))
        .join(first_deliveries, ["feed", "day"], "left")
        .withColumn(
            "redelivered", F.col("row_count") - F.coalesce("first_deliveries", F.lit(0))
        )
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
        )
    )
    has_deliveries = F.col("extracted_on") == F.col("day")
    return daily_counts.withColumn(
        "extracted_on", F.explode(date_range("day", "next_day", "day"))
    ).select(
        "feed",
        "extracted_on",
        *(
            F.when(has_deliveries, F.col(c)).otherwise(0).alias(c)
            for c in [*counts, "redelivered"]
        ),
    )


def estimate_extraction_lag(raw_feeds: RawFeeds) -> DataFrame:
    """Estimate percentiles of the update-to-extraction lag in seconds, per feed and month."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = F.percentile_approx("lag", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        union_version_metadata(raw_feeds)
        .filter(has_updated_at())
        .withColumn("lag", seconds_between(UPDATED_AT, EXTRACTED_AT))
        .groupBy("feed", month_of(EXTRACTED_AT).alias("extracted_month"))
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("lag").alias("max_seconds"),
        )
    )


def estimate_active_parties(claims: DataFrame) -> DataFrame:
    """Estimate distinct counts of claims, employees and suppliers per month, year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    id_columns = {
        "approx_claims": "claim_id",
        "approx_employees": "employee_id",
        "approx_suppliers": "supplier_id",
    }

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(column)

    monthly_sketches = (
        claims.filter(has_updated_at())
        .groupBy(month_of(UPDATED_AT).alias("month"))
        .agg(F.count("*").alias("versions"), *map(build_sketch, id_columns.values()))
        .withColumn("year", F.trunc("month", "year"))
    )
    period_counts = monthly_sketches.rollup("year", "month").agg(
        F.sum("versions").alias("version_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(id_columns[name])).alias(name)
            for name in id_columns
        ),
    )
    grain = (
        F.when(F.isnotnull("month"), "month")
        .when(F.isnotnull("year"), "year")
        .otherwise("all")
    )
    period_columns = alias_columns(
        grain=grain, period_start=F.coalesce("month", "year")
    )
    return period_counts.select(*period_columns, "version_count", *id_columns)


def find_hot_keys(raw_feeds: RawFeeds) -> DataFrame:
    """Find the claims, employees and suppliers that account for about 1% or more of a feed's rows.

    Each task builds a fixed-size sketch, which avoids shuffling rows by key.
    """
    key_values = union_by_name(
        raw_feeds[feed].unpivot(
            F.lit(feed.table).alias("feed"), columns, "column_name", "value"
        )
        for feed, columns in MONITORED_KEY_COLUMNS.items()
    )
    max_hot_keys = int(1 / HOT_KEY_MIN_SHARE) + 1
    top_keys = F.expr(f"approx_top_k(value, {max_hot_keys}, {MAX_TRACKED_KEYS})")
    return (
        key_values.filter(F.isnotnull("value"))
        .groupBy("feed", "column_name")
        .agg(*alias_columns(leaders=top_keys, total_rows=F.count("*")))
        .select(
            "feed",
            "column_name",
            F.inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * HOT_KEY_MIN_SHARE)
    )


def run_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's daily volume, deletions, late rows and redeliveries."""
    return daily_deliveries(read_raw(spark, data_dir))


def run_extraction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between source updates and their extraction."""
    return estimate_extraction_lag(read_raw(spark, data_dir))


def run_active_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many claims, employees and suppliers were active in each period."""
    return estimate_active_parties(read_feed(spark, data_dir, CLAIMS))


def run_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for a disproportionate share of all versions."""
    return find_hot_keys(read_raw(spark, data_dir, tuple(MONITORED_KEY_COLUMNS)))

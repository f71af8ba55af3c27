"""Daily exchange rates and conversion of claims to GBP."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, UPDATED_AT
from changeledger.functions.clocks import day_of, date_range
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import RATE_TYPE, convert_currency
from changeledger.operators.joins import lookup_join
from changeledger.plans.claims import claim_states
from changeledger.sources.tables import read_feed, read_fx_rates

HOME_CURRENCY = "GBP"


def daily_rates(quotes: DataFrame) -> DataFrame:
    """Return one rate per currency and day, from its first quote to the latest quote date overall.

    The most recently published quote is used for each day, and missing days are forward-filled.
    """
    latest_quotes = (
        _filter_valid_quotes(quotes)
        .groupBy("currency", F.col("rate_date").alias("quoted_on"))
        .agg(F.max_by("rate_to_gbp", "published_at").alias("rate_to_gbp"))
    )
    # The aggregation leaves one row per currency and day, so the window partitions stay small.
    next_quote_date = F.lead("quoted_on").over(
        Window.partitionBy("currency").orderBy("quoted_on")
    )
    intervals_df = latest_quotes.withColumns(
        {"next_quote": next_quote_date, "last_day": _latest_rate_date(quotes)}
    )
    days = F.explode(date_range("quoted_on", "next_quote", "last_day"))
    return intervals_df.select(
        "currency", days.alias("date_day"), "rate_to_gbp", "quoted_on"
    )


def convert_to_gbp(
    df: DataFrame, quotes: DataFrame, amount_column: str, date_column: str
) -> DataFrame:
    """Add `amount_gbp` and `rate_to_gbp`, the latest `currency` rate on or before `date_column`.

    Both are null when no rate is available. Expanding to daily rates makes the lookup an equi-join.
    """
    rates = daily_rates(quotes).select(
        F.struct("currency", "date_day").alias("_rate_key"), "rate_to_gbp"
    )
    lookup_date = F.when(
        F.isnotnull(date_column), F.least(date_column, _latest_rate_date(quotes))
    )
    keyed_df = df.withColumn(
        "_rate_key", F.struct("currency", lookup_date.alias("date_day"))
    )
    rate = F.when(F.col("currency") == HOME_CURRENCY, 1).otherwise(F.col("rate_to_gbp"))
    return (
        lookup_join(keyed_df, rates, "_rate_key")
        .select(*df.columns, *alias_columns(rate_to_gbp=rate.cast(RATE_TYPE)))
        .withColumn("amount_gbp", convert_currency(amount_column, "rate_to_gbp"))
    )


def convert_claims_to_gbp(claims: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each claim's total to GBP as of first approval, falling back to its last update."""
    states_df = claim_states(claims, "currency", "total_amount", UPDATED_AT).select(
        "claim_id",
        "latest_status",
        "currency",
        "total_amount",
        day_of(F.coalesce("approved_at", UPDATED_AT)).alias("conversion_date"),
    )
    return convert_to_gbp(states_df, quotes, "total_amount", "conversion_date")


def run_claims_in_pounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every claim's total to GBP."""
    return convert_claims_to_gbp(
        read_feed(spark, data_dir, CLAIMS), read_fx_rates(spark, data_dir)
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter("rate_to_gbp > 0")


def _latest_rate_date(quotes: DataFrame) -> Column:
    return _filter_valid_quotes(quotes).agg(F.max("rate_date")).scalar()

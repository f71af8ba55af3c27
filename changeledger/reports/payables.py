"""Payables reports: claims awaiting payment, aging, daily balances and cycle times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, UPDATED_AT
from changeledger.functions.clocks import (
    EXTRACTION_ORDER,
    SECONDS_PER_HOUR,
    SOURCE_ORDER,
    day_of,
    date_range,
    seconds_between,
)
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import TOTAL_TYPE
from changeledger.operators.changes import explode_changes
from changeledger.operators.quantiles import compute_exact_stats
from changeledger.operators.versions import greatest_row, aggregate_by_key
from changeledger.plans.claims import (
    APPROVED,
    PAID,
    SUBMITTED,
    claim_states,
    first_reached_at,
    reaches_status,
)
from changeledger.plans.marts import build_employee_dimension, with_employee
from changeledger.reports.spend import REPORT_DATE, read_claims_by_department
from changeledger.sources.tables import read_feed, read_feeds

FIRST_BALANCE_DATE = date(2024, 1, 1)

# Start and end status of each stage, measured from the first time a claim reached each status.
STAGES = {"review": (SUBMITTED, APPROVED), "payment": (APPROVED, PAID)}


def awaiting_payment(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Return the claims that are approved and have never been paid."""
    claims = fact if include_deleted else fact.filter("NOT is_deleted")
    return claims.filter("is_awaiting_payment").select(
        "claim_id", "latest_status", "total_amount", "is_awaiting_payment"
    )


def payment_aging(fact: DataFrame, as_of: date) -> DataFrame:
    """Aggregate unpaid claims by department, currency and days since first approval."""
    age_days = F.datediff(F.lit(as_of), day_of("approved_at"))
    age_band = (
        F.when(age_days.isNull(), "unknown")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        fact.filter("is_awaiting_payment")
        .groupBy("employee_department", "currency", age_band.alias("age_band"))
        .agg(
            *alias_columns(
                claim_count=F.count("*"),
                amount=F.sum("total_amount"),
                oldest_approved_at=F.min("approved_at"),
            )
        )
    )


def daily_payable_balance(
    claims: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day count and amount of approved, unpaid claims per currency.

    Each payable period adds to the balance on its start date and subtracts on its end date.
    These deltas are aggregated by currency and day before expanding to daily rows, so individual
    claims are never exploded by date. Days on which a currency has no payable claims are omitted.
    """

    def build_delta(day_col: str, sign: int) -> Column:
        return F.when(
            F.isnotnull(day_col),
            F.struct(*alias_columns(day=day_col, sign=F.lit(sign))),
        )

    periods = _payable_periods(claims, first_day, last_day)
    sign = F.col("sign")
    daily_deltas = (
        explode_changes(
            periods,
            [build_delta("day", 1), build_delta("next_day", -1)],
            "currency",
            "total_amount",
        )
        .groupBy("currency", "day")
        .agg(
            *alias_columns(
                claims=F.sum(sign),
                amounts=F.sum(F.when(F.isnotnull("total_amount"), sign)),
                amount=F.sum(sign * F.col("total_amount")),
            )
        )
    )
    # Each currency has at most one row per day, so the window partitions stay small.
    currency_window = Window.partitionBy("currency").orderBy("day")
    balances = daily_deltas.select(
        "currency",
        "day",
        *alias_columns(
            next_day=F.lead("day").over(currency_window),
            open_claims=F.sum("claims").over(currency_window),
            open_amount=F.when(
                F.sum("amounts").over(currency_window) > 0,
                F.sum("amount").over(currency_window),
            ),
        ),
    )
    return balances.filter("open_claims > 0").select(
        F.explode(date_range("day", "next_day", F.lit(last_day))).alias("balance_date"),
        "currency",
        "open_claims",
        F.col("open_amount").cast(TOTAL_TYPE),
    )


def cycle_times(claims: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile duration in hours per department and stage."""
    milestones = aggregate_by_key(
        claims,
        "claim_id",
        employee_id=greatest_row(["employee_id"], EXTRACTION_ORDER.order(claims))[
            "employee_id"
        ],
        **{status: first_reached_at(status) for status in (SUBMITTED, APPROVED, PAID)},
    )

    def build_stage_duration(stage: str) -> Column:
        hours = seconds_between(*STAGES[stage]) / SECONDS_PER_HOUR
        return F.when(
            hours >= 0, F.struct(*alias_columns(stage=F.lit(stage), hours=hours))
        )

    enriched = with_employee(milestones, build_employee_dimension(employees))
    durations = explode_changes(
        enriched, map(build_stage_duration, STAGES), "employee_department"
    )
    stats = compute_exact_stats(
        durations,
        ["employee_department", "stage"],
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
    )
    return stats.withColumnsRenamed({"count": "claim_count", "mean": "mean_hours"})


def run_awaiting_payment(
    spark: SparkSession, data_dir: str, include_deleted: bool = True
) -> DataFrame:
    """List the claims that await payment."""
    states = claim_states(read_feed(spark, data_dir, CLAIMS), "total_amount")
    return awaiting_payment(states, include_deleted)


def run_payment_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report how long approved claims have been awaiting payment."""
    return payment_aging(read_claims_by_department(spark, data_dir, "currency"), as_of)


def run_daily_payable_balance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_BALANCE_DATE,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Reconstruct the end-of-day balances of approved, unpaid claims."""
    return daily_payable_balance(
        read_feed(spark, data_dir, CLAIMS), first_day, last_day
    )


def run_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long review and payment take in each department."""
    return cycle_times(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES))


def _payable_periods(claims: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the [`day`, `next_day`) intervals in which a claim was payable at end of day."""
    # Clamp earlier versions to the first day so that they determine the opening state.
    versions = claims.filter(day_of(UPDATED_AT) <= F.lit(last_day)).withColumn(
        "day", F.greatest(day_of(UPDATED_AT), F.lit(first_day))
    )
    state_columns = [
        "currency",
        "total_amount",
        reaches_status(APPROVED).alias("approved"),
    ]
    daily_states = aggregate_by_key(
        versions,
        ["claim_id", "day"],
        state=greatest_row(state_columns, SOURCE_ORDER.order(claims)),
        payments=F.count_if(reaches_status(PAID)),
    )
    # Each claim now has at most one row per day, regardless of its version count.
    claim_window = Window.partitionBy("claim_id").orderBy("day")
    return daily_states.select(
        "day",
        "state.*",
        *alias_columns(
            next_day=F.lead("day").over(claim_window),
            payments=F.sum("payments").over(claim_window),
        ),
    ).filter("approved AND payments = 0")

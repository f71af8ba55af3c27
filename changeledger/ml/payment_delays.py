"""Predict a claim's payment delay at approval time, for cash planning."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, UPDATED_AT
from changeledger.functions.clocks import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import amount_bucket
from changeledger.ml.training import TRAINING_CUTOFF, fit_and_score
from changeledger.operators.joins import find_heavy_join_keys, join_as_of
from changeledger.operators.versions import aggregate_by_key
from changeledger.plans.claims import (
    APPROVED,
    PAID,
    first_reached_at,
    first_version,
    is_spend,
)
from changeledger.runtime import materialize
from changeledger.sources.tables import read_feeds

HASHED_FEATURES = 2**10


def build_approval_dataset(claims: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each approved claim as of its approval time, with the days to payment if paid."""
    events = aggregate_by_key(
        claims.filter(is_spend("status")),
        "claim_id",
        approval=first_version(
            claims, APPROVED, "employee_id", "currency", "total_amount"
        ),
        paid_at=first_reached_at(PAID),
    )
    days = seconds_between(f"approval.{UPDATED_AT}", "paid_at") / SECONDS_PER_DAY
    approved = events.filter(F.isnotnull("approval")).select(
        "claim_id",
        "approval.employee_id",
        "approval.currency",
        "approval.total_amount",
        "paid_at",
        *alias_columns(
            approved_at=f"approval.{UPDATED_AT}", actual_days=F.when(days >= 0, days)
        ),
    )
    skewed_keys = find_heavy_join_keys("employee_id", claims, employees)
    return join_as_of(
        approved,
        employees,
        "employee_id",
        "approved_at",
        skewed_keys,
        department="department",
    )


def predict_payment_delays(
    claims: DataFrame, employees: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days to payment for each claim approved on or after `cutoff`.

    Trains a single-pass ridge regression on currency, department and amount bucket, using claims
    paid before `cutoff`. The target is log-transformed, so predictions reflect a typical delay and
    are not inflated by a few very long ones.
    """
    size_bucket = amount_bucket("total_amount").cast("string")
    approvals = materialize(build_approval_dataset(claims, employees)).withColumn(
        "size", size_bucket
    )
    training = approvals.filter(
        F.isnotnull("actual_days") & (F.col("paid_at") < timestamp_ntz_literal(cutoff))
    )
    hasher = FeatureHasher(
        inputCols=["currency", "department", "size"],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    scored = fit_and_score(
        Pipeline(stages=[hasher, LinearRegression(solver="normal", regParam=0.01)]),
        training.withColumn("label", F.log1p("actual_days")),
        approvals.filter(F.col("approved_at") >= timestamp_ntz_literal(cutoff)),
        "predicted_days",
        F.greatest(F.expm1("prediction"), F.lit(0.0)),
    )
    return scored.select("claim_id", "approved_at", "actual_days", "predicted_days")


def run_payment_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many days newly approved claims will wait for payment."""
    return predict_payment_delays(*read_feeds(spark, data_dir, CLAIMS, EMPLOYEES))

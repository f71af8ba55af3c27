"""Predict claim rejection risk from point-in-time features as of submission."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, LINES, UPDATED_AT
from changeledger.functions.clocks import (
    SOURCE_ORDER,
    timestamp_ntz_literal,
    has_updated_at,
)
from changeledger.functions.columns import is_distinct_from, alias_columns
from changeledger.functions.money import log_amount
from changeledger.ml.training import TRAINING_CUTOFF, fit_and_score
from changeledger.operators.joins import lookup_join
from changeledger.operators.versions import least_row, aggregate_by_key
from changeledger.plans.claims import APPROVED, REJECTED, SUBMITTED, get_lines_as_of
from changeledger.plans.currency import HOME_CURRENCY
from changeledger.runtime import materialize
from changeledger.sources.tables import read_feeds


def build_submission_dataset(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each claim's first submission, line aggregates as of then, and the next decision."""
    order = SOURCE_ORDER.order(claims)
    dated_claims = claims.filter(has_updated_at())
    ordering_cols = alias_columns(submitted_time=UPDATED_AT, place=F.struct(*order))
    submission_cols = ["total_amount", "currency", *ordering_cols]
    submissions = materialize(
        aggregate_by_key(
            dated_claims.filter(F.col("status") == SUBMITTED),
            "claim_id",
            first=least_row(submission_cols, order),
        ).select("claim_id", "first.*")
    )

    decided_versions = dated_claims.filter(F.col("status").isin(APPROVED, REJECTED))
    later_decisions = lookup_join(
        decided_versions.select("claim_id", "status", *order).distinct(),
        submissions.select("claim_id", "place"),
        "claim_id",
        "inner",
        F.struct(*order) > F.col("place"),
    )
    outcome_cols = alias_columns(
        decided_at=UPDATED_AT, was_rejected=F.col("status") == REJECTED
    )
    decisions = aggregate_by_key(
        later_decisions, "claim_id", decision=least_row(outcome_cols, order)
    )

    line_stats = (
        get_lines_as_of(lines, submissions, "submitted_time")
        .groupBy("claim_id")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                missing_receipts=F.count_if(~F.col("has_receipt")),
                line_total=F.sum("amount"),
            )
        )
    )
    return (
        submissions.drop("place")
        .join(decisions.select("claim_id", "decision.*"), "claim_id", "left")
        .join(line_stats, "claim_id", "left")
        .fillna(0, ["line_count", "missing_receipts"])
    )


def predict_rejections(
    claims: DataFrame, lines: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the rejection probability of each claim submitted on or after `cutoff`.

    Trains a logistic regression on the claims decided before `cutoff`.
    """
    features = _feature_expressions()
    dataset = materialize(build_submission_dataset(claims, lines)).withColumns(features)
    training_df = dataset.filter(F.col("decided_at") < timestamp_ntz_literal(cutoff))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        ]
    )
    predictions = fit_and_score(
        pipeline,
        training_df.withColumn("label", F.col("was_rejected").cast("double")),
        dataset.filter(F.col("submitted_time") >= timestamp_ntz_literal(cutoff)),
        "rejection_probability",
        vector_to_array(F.col("probability"))[1],
    )
    return predictions.select(
        "claim_id", "submitted_time", "was_rejected", "rejection_probability"
    )


def run_rejection_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly submitted claims for the risk of rejection."""
    return predict_rejections(*read_feeds(spark, data_dir, CLAIMS, LINES))


def _feature_expressions() -> dict[str, Column]:
    log_total = log_amount("total_amount")
    is_foreign = is_distinct_from("currency", F.lit(HOME_CURRENCY))
    return {
        "size": log_total,
        # Interaction term: amounts are not comparable across currencies.
        "foreign_size": F.when(is_foreign, log_total).otherwise(0.0),
        "is_foreign": is_foreign,
        "lines": F.log1p("line_count"),
        "lacks_receipt": F.col("missing_receipts") > 0,
        "share_without_receipt": F.col("missing_receipts")
        / F.greatest("line_count", F.lit(1)),
        "is_unreconciled": is_distinct_from("total_amount", "line_total"),
    }

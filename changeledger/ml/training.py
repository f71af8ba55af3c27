"""Shared helpers for training models on historical data and scoring later records."""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Train only on outcomes known before this time, so that later ones can serve as a holdout set.
TRAINING_CUTOFF = datetime(2025, 7, 1)


def fit_and_score(
    estimator: Estimator,
    training_df: DataFrame,
    scoring_df: DataFrame,
    output_col: str,
    score_expr: Column,
) -> DataFrame:
    """Fit `estimator` and score `scoring_df`. The score is null if `training_df` is empty."""
    if training_df.isEmpty():
        return scoring_df.withColumn(output_col, F.lit(None).cast("double"))
    return (
        estimator.fit(training_df)
        .transform(scoring_df)
        .withColumn(output_col, score_expr)
    )

"""Predict a line item's expense category from its description, amount and currency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CREATED_AT, LINES
from changeledger.functions.clocks import timestamp_ntz_literal
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import amount_bucket
from changeledger.ml.training import TRAINING_CUTOFF
from changeledger.operators.joins import lookup_join
from changeledger.operators.versions import current
from changeledger.runtime import materialize
from changeledger.sources.tables import read_feed

# Additive smoothing: the pseudocount added to every term in every category.
SMOOTHING = 0.2


def predict_categories(
    lines: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for each non-deleted line that is uncategorised or new since `cutoff`.

    Trains naive Bayes on all labelled lines created before `cutoff`. The model is a table of counts
    by term and category, so it supports any number of either, however rare. Each line is scored
    against the categories it shares a term with, falling back to the most frequent category. A
    high-confidence prediction that differs from the recorded category suggests miscoding.
    """
    is_example = (F.col("category") != "") & (
        F.col(CREATED_AT) < timestamp_ntz_literal(cutoff)
    )
    active_lines = materialize(
        current(lines, "line_item_id")
        .filter("NOT is_deleted")
        .select(
            "line_item_id",
            "category",
            *alias_columns(
                terms=_extract_terms(), is_example=F.coalesce(is_example, F.lit(False))
            ),
        )
    )
    training = active_lines.filter("is_example")
    to_score = active_lines.filter("NOT is_example")
    label_stats = materialize(
        training.groupBy(F.col("category").alias("label")).agg(
            *alias_columns(lines=F.count("*"), label_terms=F.sum(F.size("terms")))
        )
    )
    term_counts = materialize(
        training.select(*alias_columns(term=F.explode("terms"), label="category"))
        .groupBy("term", "label")
        .count()
    )

    fallback_label = label_stats.agg(
        F.min_by("label", F.struct(-F.col("lines"), "label"))
    ).scalar()
    fallback_confidence = label_stats.agg(F.max("lines") / F.sum("lines")).scalar()
    return to_score.join(
        _predict_labels(to_score, term_counts, label_stats), "line_item_id", "left"
    ).select(
        "line_item_id",
        "category",
        F.coalesce("label", fallback_label).alias("predicted_category"),
        F.coalesce("confidence", fallback_confidence).alias("confidence"),
    )


def run_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for new and uncategorised line items."""
    return predict_categories(read_feed(spark, data_dir, LINES))


def _extract_terms() -> Column:
    """Return the full description's distinct words plus a currency and amount bucket token."""
    text = F.lower(F.coalesce("description", F.lit("")))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0))
    return F.array_append(
        words, F.concat_ws(" ", F.lit("#"), "currency", amount_bucket("amount"))
    )


def _predict_labels(
    lines: DataFrame, term_counts: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Return the most likely `label` and its `confidence` for each line with an in-vocabulary term.

    Every term is first scored as unseen, then a correction is added for observed term-label pairs.
    """
    vocabulary = materialize(term_counts.select("term").distinct())
    terms = lines.select("line_item_id", F.explode("terms").alias("term"))
    known_terms = lookup_join(terms, vocabulary, "term", "left_semi")
    line_terms = known_terms.withColumn(
        "terms", F.count("*").over(Window.partitionBy("line_item_id"))
    )
    candidates = (
        lookup_join(line_terms, term_counts, "term", "inner")
        .groupBy("line_item_id", "terms", "label")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"))
    )
    unseen_log_prob = -F.log(F.col("label_terms") / SMOOTHING + vocabulary.count())
    score = F.round(
        F.log("lines") + F.col("terms") * unseen_log_prob + F.col("evidence"), 9
    )
    max_score = F.max("score").over(Window.partitionBy("line_item_id"))
    return (
        lookup_join(candidates, label_stats, "label", "inner")
        .withColumn("score", score)
        .withColumn("odds", F.exp(F.col("score") - max_score))
        .groupBy("line_item_id")
        .agg(
            F.min_by("label", F.struct(-F.col("score"), "label")).alias("label"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )

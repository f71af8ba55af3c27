"""Rank claims for compliance review by how anomalous they are within their peer group.

Each claim is measured on several signals, where higher is always more suspicious. Its surprisal on
a signal is -ln of the fraction of peers with an equal or higher value, and its score is the sum of
its surprisals, following Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions" (2022). The method needs no labels, weights or distributional
assumptions, and each score is reported with its top contributing signal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES
from changeledger.functions.columns import as_struct, alias_columns
from changeledger.functions.money import log_amount, coalesce_zero
from changeledger.operators.joins import lookup_join
from changeledger.operators.sequences import with_window_columns, position
from changeledger.operators.versions import current
from changeledger.plans.claims import claim_states
from changeledger.plans.marts import build_employee_dimension, with_employee
from changeledger.reports.compliance import post_approval_summary, reused_receipts
from changeledger.reports.journeys import status_timelines
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.tables import read_feeds

# Peers share a department and a currency. The currency-wide distribution is a prior weighted as
# this many extra peers, so small groups are smoothed heavily and large ones very little.
PRIOR_PEER_COUNT = 30

# Bin width for the log-scaled signals. Binning reduces a peer group of any size to a few hundred
# counts.
STEP = 0.125

_DESCRIPTIVE_COLUMNS = [
    "claim_id",
    "employee_id",
    "employee_department",
    "currency",
    "total_amount",
    "latest_status",
    "is_deleted",
]


def signal_expressions() -> dict[str, Column]:
    """Return the anomaly signals as expressions over the output of `build_claim_features`."""
    return {
        "amount": log_amount("total_amount"),
        "edits_after_approval": log_amount("change_count"),
        "raise_after_approval": log_amount(F.greatest("amount_drift", F.lit(0))),
        "amount_without_receipt": log_amount("unsupported_amount"),
        "reused_receipts": log_amount("reused_lines"),
        "unreconciled_amount": log_amount(
            coalesce_zero("total_amount") - coalesce_zero("line_total")
        ),
        "status_journey": F.coalesce("journey_rarity", F.lit(0.0)),
    }


def build_claim_features(
    claims: DataFrame, lines: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per claim with the features used to compute the anomaly signals."""
    edits, transition_rarity = run_in_parallel(
        claims.sparkSession,
        lambda: post_approval_summary(claims, lines),
        lambda: _compute_transition_rarity(claims),
    )
    unsupported = F.when(F.isnull("receipt_url"), F.abs("amount"))
    line_totals = (
        current(lines, "line_item_id")
        .filter("NOT is_deleted")
        .groupBy("claim_id")
        .agg(
            *alias_columns(
                line_total=F.sum("amount"), unsupported_amount=F.sum(unsupported)
            )
        )
    )
    reuse_counts = (
        reused_receipts(lines)
        .groupBy("claim_id")
        .agg(F.count("*").alias("reused_lines"))
    )
    features = claim_states(claims, "employee_id", "currency", "total_amount")
    edits = edits.select("claim_id", "change_count", "amount_drift")
    for feature_df in (edits, line_totals, reuse_counts, transition_rarity):
        features = features.join(feature_df, "claim_id", "left")
    return with_employee(features, build_employee_dimension(employees))


def rank_anomalies(
    claims: DataFrame, lines: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return every claim with its `anomaly_rank` (1 is most anomalous) and score breakdown."""
    bins = {name: F.floor(value / STEP) for name, value in signal_expressions().items()}
    features = build_claim_features(claims, lines, employees)
    binned = materialize(features.select(*_DESCRIPTIVE_COLUMNS, *alias_columns(**bins)))
    signals = binned.unpivot(_DESCRIPTIVE_COLUMNS, list(bins), "signal", "level")
    join_key = F.struct("currency", "employee_department", "signal", "level").alias(
        "cell"
    )
    # Materialize so Spark knows this table is small and avoids shuffling `signals` for the join.
    surprisals = materialize(
        _compute_surprisal(signals).select(join_key, "peer_count", "surprise")
    )

    score_cols = {
        f"{name}_surprise": F.max(F.when(F.col("signal") == name, F.col("surprise")))
        for name in bins
    }
    top_signal = F.greatest(
        *(as_struct(col, F.lit(name)) for col, name in zip(score_cols, bins))
    )
    scored = materialize(
        lookup_join(signals.select("*", join_key), surprisals, "cell")
        .groupBy(*_DESCRIPTIVE_COLUMNS, "peer_count")
        .agg(*alias_columns(**score_cols))
        .withColumn("anomaly_score", sum(map(F.col, score_cols)))
        .withColumn("main_reason", F.when(top_signal["f0"] > 0, top_signal["f1"]))
    )
    # Rank over a constant key. `with_window_columns` splits it, so no single task ranks all claims.
    ranked = with_window_columns(
        scored.withColumn("everyone", F.lit(0)),
        "everyone",
        [-F.col("anomaly_score"), "claim_id"],
        anomaly_rank=position(),
    )
    columns = [
        "anomaly_rank",
        *_DESCRIPTIVE_COLUMNS,
        "anomaly_score",
        "main_reason",
        "peer_count",
        *score_cols,
    ]
    return ranked.select(columns).orderBy("anomaly_rank")


def run_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by anomalies in their amounts, edits, receipts and status transitions."""
    return rank_anomalies(*read_feeds(spark, data_dir, CLAIMS, LINES, EMPLOYEES))


def _compute_transition_rarity(claims: DataFrame) -> DataFrame:
    """Return -ln of the overall relative frequency of each claim's rarest status transition."""
    transitions = materialize(
        status_timelines(claims)
        .filter(F.isnotnull("left_at"))
        .select("claim_id", F.struct("status", "next_status").alias("step"))
    )
    rarity = F.log(transitions.agg(F.count("*")).scalar() / F.col("count"))
    rarities = materialize(
        transitions.groupBy("step").count().withColumn("rarity", rarity)
    )
    max_rarity = F.max("rarity").alias("journey_rarity")
    return (
        lookup_join(transitions, rarities, "step").groupBy("claim_id").agg(max_rarity)
    )


def _compute_surprisal(signals: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed bin per currency, department and signal."""

    def with_tail_counts(counts: DataFrame, *peer_keys: str) -> DataFrame:
        peer_window = Window.partitionBy(*peer_keys, "signal")
        tail_count = F.sum("count").over(peer_window.orderBy(F.desc("level")))
        peer_count = F.sum("count").over(peer_window)
        return counts.withColumns({"peer_count": peer_count, "at_least": tail_count})

    dept_counts = signals.groupBy(
        "currency", "employee_department", "signal", "level"
    ).count()
    currency_counts = dept_counts.groupBy("currency", "signal", "level").agg(
        F.sum("count").alias("count")
    )
    join_key = F.struct("currency", "signal", "level").alias("wide_cell")
    prior = (PRIOR_PEER_COUNT * F.col("at_least") / F.col("peer_count")).alias(
        "borrowed"
    )
    dept_tails = with_tail_counts(
        dept_counts, "currency", "employee_department"
    ).select("*", join_key)
    tail_prob = (F.col("at_least") + F.col("borrowed")) / (
        F.col("peer_count") + PRIOR_PEER_COUNT
    )
    joined = lookup_join(
        dept_tails,
        with_tail_counts(currency_counts, "currency").select(join_key, prior),
        "wide_cell",
    )
    return joined.withColumn("surprise", F.log(1 / tail_prob))

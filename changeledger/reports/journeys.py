"""Reports on claim status history and transitions, in source time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, UPDATED_AT
from changeledger.functions.clocks import (
    SECONDS_PER_HOUR,
    SOURCE_ORDER,
    has_updated_at,
    is_tombstone,
    seconds_between,
)
from changeledger.functions.columns import as_struct, alias_columns
from changeledger.functions.money import difference
from changeledger.operators.sequences import (
    with_window_columns,
    lead_struct,
    key_total,
    position,
    previous,
)
from changeledger.operators.skew import find_heavy_keys
from changeledger.operators.versions import select_with_cdc_metadata, get_state_changes
from changeledger.plans.audit import entity_changes
from changeledger.plans.claims import APPROVED, LIFE_CYCLE
from changeledger.sources.tables import read_feed

COMPANY_CARD_CLAIM = "EC-000000000"


def status_history(audit_log: DataFrame, claim_id: str) -> DataFrame:
    """Return one claim's status transitions, newest first, excluding its initial status."""
    return (
        audit_log.filter(
            (F.col("claim_id") == claim_id) & (F.col("changed_field") == "status")
        )
        .select("claim_id", "changed_field", "current_value", "valid_from")
        .orderBy(F.desc_nulls_last("valid_from"))
    )


def status_timelines(claims: DataFrame) -> DataFrame:
    """Return one row per claim and status interval, including the initial and current status."""
    order = SOURCE_ORDER.order(claims)
    heavy_keys = find_heavy_keys(claims, "claim_id")
    versions = select_with_cdc_metadata(
        claims.filter(has_updated_at()), "claim_id", "status"
    )
    intervals = with_window_columns(
        get_state_changes(versions, "claim_id", order, ["status"], heavy_keys),
        "claim_id",
        order,
        heavy_keys,
        spell_number=position(),
        next=lead_struct(UPDATED_AT, "status"),
    )
    return intervals.select(
        "claim_id",
        "spell_number",
        "status",
        *alias_columns(
            entered_at=UPDATED_AT,
            left_at=f"next.{UPDATED_AT}",
            next_status="next.status",
            hours_in_status=seconds_between(UPDATED_AT, f"next.{UPDATED_AT}")
            / SECONDS_PER_HOUR,
        ),
    )


def status_transitions(claims: DataFrame) -> DataFrame:
    """Count each status transition and flag whether it is part of the expected life cycle.

    `mean_hours` is the average time spent in `from_status` before the transition.
    """
    expected_transitions = [
        as_struct(F.lit(old), F.lit(new))
        for old in LIFE_CYCLE
        for new in LIFE_CYCLE[old]
    ]
    return (
        status_timelines(claims)
        .filter(F.isnotnull("left_at"))
        .groupBy(*alias_columns(from_status="status", to_status="next_status"))
        .agg(
            *alias_columns(
                step_count=F.count("*"),
                claim_count=F.count_distinct("claim_id"),
                mean_hours=F.avg("hours_in_status"),
            )
        )
        .withColumn(
            "is_expected",
            as_struct("from_status", "to_status").isin(expected_transitions),
        )
    )


def approval_cycles(claims: DataFrame) -> DataFrame:
    """Return each approval of claims approved more than once, with its change in amount."""
    order = SOURCE_ORDER.order(claims)
    heavy_keys = find_heavy_keys(claims, "claim_id")
    versions = select_with_cdc_metadata(
        claims.filter(has_updated_at() & ~is_tombstone()),
        "claim_id",
        "status",
        "total_amount",
    )
    cycles = with_window_columns(
        get_state_changes(versions, "claim_id", order, ["status"], heavy_keys).filter(
            F.col("status") == APPROVED
        ),
        "claim_id",
        order,
        heavy_keys,
        cycle_number=position(),
        cycle_count=key_total(F.lit(1)),
        last_approval=previous("total_amount"),
    )
    return cycles.filter("cycle_count > 1").select(
        "claim_id",
        "cycle_number",
        "cycle_count",
        *alias_columns(
            approved_at=UPDATED_AT,
            approved_amount="total_amount",
            previous_status="previous.status",
            amount_change=difference("total_amount", "last_approval.total_amount"),
        ),
    )


def run_status_history(
    spark: SparkSession, data_dir: str, claim_id: str = COMPANY_CARD_CLAIM
) -> DataFrame:
    """Look up the status transitions of one claim."""
    versions = read_feed(spark, data_dir, CLAIMS).filter(F.col("claim_id") == claim_id)
    return status_history(entity_changes(versions, CLAIMS, ["status"]), claim_id)


def run_status_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full status history of all claims, with the time spent in each status."""
    return status_timelines(read_feed(spark, data_dir, CLAIMS))


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and flag those outside the expected life cycle."""
    return status_transitions(read_feed(spark, data_dir, CLAIMS))


def run_approval_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the approvals of claims that were approved more than once."""
    return approval_cycles(read_feed(spark, data_dir, CLAIMS))

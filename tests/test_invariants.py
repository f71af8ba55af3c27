"""Tests for cross-model invariants, using generated feeds with many ties and nulls."""

from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, EXTRACTED_AT, LSN, UPDATED_AT
from changeledger.plans import audit, intermediate
from changeledger.plans.claims import claim_states
from changeledger.reports import payables, spend
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_feed_df, make_edge_case_tables


@pytest.fixture(scope="module", params=[2, 3])
def tables(request):
    return make_edge_case_tables(seed=request.param)


def test_results_are_independent_of_row_order_and_partitioning(
    spark, slicing_spark, tables
):
    rows = tables[CLAIMS.table]
    original_df = make_feed_df(spark, CLAIMS, rows).coalesce(1)
    reversed_df = make_feed_df(slicing_spark, CLAIMS, rows[::-1]).repartition(5)
    for model in (intermediate.current_state, intermediate.version_history):
        assert_same_rows(model(reversed_df, CLAIMS), model(original_df, CLAIMS))


def test_history_keeps_every_row_and_has_contiguous_intervals(spark, tables):
    rows = tables[CLAIMS.table]
    history_df = intermediate.version_history(make_feed_df(spark, CLAIMS, rows), CLAIMS)
    history_rows = collect_rows(history_df.select("claim_id", "valid_from", "valid_to"))
    assert len(history_rows) == len(rows)

    intervals_by_key = defaultdict(list)
    for key, start, end in history_rows:
        if start:
            intervals_by_key[key].append((start, end or datetime.max))
    for intervals in map(sorted, intervals_by_key.values()):
        assert all(earlier[1] == later[0] for earlier, later in pairwise(intervals))
        assert intervals[-1][1] == datetime.max


def test_replaying_changes_on_first_version_yields_latest_version(spark, tables):
    def sort_in_source_order(rows, time_column):
        return sorted(
            rows,
            key=lambda r: (r[time_column] or datetime.max, r[EXTRACTED_AT], r[LSN]),
        )

    def get_state_by_key(rows):
        return {
            row["employee_id"]: {name: row[name] for name in EMPLOYEES.fields}
            for row in rows
        }

    versions = sort_in_source_order(tables[EMPLOYEES.table], UPDATED_AT)
    changes_df = audit.all_field_changes(
        {EMPLOYEES: make_feed_df(spark, EMPLOYEES, versions)}
    )
    replayed = get_state_by_key(reversed(versions))
    for change in sort_in_source_order(changes_df.collect(), "valid_from"):
        state = replayed[change.entity_id]
        if change.changed_field in state:
            assert state[change.changed_field] == change.previous_value
            state[change.changed_field] = change.current_value
    assert replayed == get_state_by_key(versions)


def test_closing_balance_matches_payment_queue_without_late_versions(spark, tables):
    on_time_rows = [
        row | {EXTRACTED_AT: row[UPDATED_AT]} for row in tables[CLAIMS.table]
    ]
    claims_df = make_feed_df(
        spark, CLAIMS, [row for row in on_time_rows if row[UPDATED_AT]]
    )
    closing_date = date(2026, 1, 1)
    awaiting_payment_df = claim_states(claims_df, "currency", "total_amount").filter(
        "is_awaiting_payment AND NOT is_deleted"
    )
    assert_same_rows(
        payables.daily_payable_balance(claims_df, closing_date, closing_date).drop(
            "balance_date"
        ),
        awaiting_payment_df.groupBy("currency").agg(
            F.count("*"), F.sum("total_amount")
        ),
    )


def test_rollup_totals_match_at_every_level(spark, hostile_dir):
    rollup_df = spend.run_monthly_spend_rollup(spark, hostile_dir)
    totals = collect_rows(
        rollup_df.groupBy("group_level").sum("claim_count", "spend_gbp")
    )
    assert sorted(level for level, *_ in totals) == [0, 1, 2, 3]
    assert len({tuple(sums) for _, *sums in totals}) == 1

"""Predictions are accurate on held-out rows, avoid temporal leakage, and handle edge cases."""

from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES
from changeledger.functions.clocks import timestamp_ntz_literal
from changeledger.ml import anomalies, categories, payment_delays, rejections
from changeledger.ml.training import TRAINING_CUTOFF
from changeledger.sources.tables import read_feeds
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import day, make_feed_df, make_feed_row

PREDICTION_JOBS = [
    categories.run_category_prediction,
    rejections.run_rejection_prediction,
    payment_delays.run_payment_delay_prediction,
]


def test_category_prediction_meets_accuracy_threshold(spark, data_root):
    predictions_df = categories.run_category_prediction(
        spark, f"{data_root}/sf0.01"
    ).filter("category != ''")
    assert (
        np.mean(
            [
                actual == predicted
                for _, actual, predicted, _ in collect_rows(predictions_df)
            ]
        )
        >= 0.7
    )


def test_category_prediction_handles_class_imbalance_and_high_cardinality(spark):
    names = ["".join(letters) for letters in product("abcdefgh", repeat=3)][:501]
    for class_sizes in ({"taxi": 30_000, "visa": 50}, dict.fromkeys(names, 2)):
        train_rows = [
            make_feed_row(
                LINES,
                f"{name}{i}",
                0,
                description=name,
                category=name,
                created_at=day(0),
            )
            for name, size in class_sizes.items()
            for i in range(size)
        ]
        test_rows = [
            make_feed_row(LINES, name, 0, description=name) for name in class_sizes
        ]
        predictions_df = categories.predict_categories(
            make_feed_df(spark, LINES, train_rows + test_rows)
        )
        assert_same_rows(
            predictions_df.select("line_item_id", "predicted_category"),
            zip(class_sizes, class_sizes),
        )


def test_anomaly_scores_decrease_smoothly_with_peer_group_size(spark):
    group_sizes = {"28": 28, "29": 29, "30": 30, "31": 31, "modest": 400}
    claims = [
        make_feed_row(
            CLAIMS,
            f"{dept} {i}",
            0,
            employee_id=dept,
            total_amount=Decimal(900 * (n < 99)),
        )
        for dept, n in group_sizes.items()
        for i in range(n)
    ]
    employees = [
        make_feed_row(EMPLOYEES, dept, 0, department=dept) for dept in group_sizes
    ]
    feeds = {CLAIMS: claims, LINES: [], EMPLOYEES: employees}
    ranked_df = anomalies.rank_anomalies(
        *(make_feed_df(spark, *feed) for feed in feeds.items())
    )
    scores = dict(collect_rows(ranked_df.select("peer_count", "anomaly_score")))
    deltas = np.diff([scores[peer_count] for peer_count in (28, 29, 30, 31)])
    assert (deltas < 0).all() and deltas == pytest.approx(deltas[0], rel=0.1)


def test_rejection_prediction_meets_auc_threshold(spark, data_root):
    predictions = collect_rows(
        rejections.run_rejection_prediction(spark, f"{data_root}/sf0.01")
    )
    rejected_scores = np.array(
        [risk for _, _, outcome, risk in predictions if outcome is True]
    )
    approved_scores = np.array(
        [risk for _, _, outcome, risk in predictions if outcome is False]
    )
    roc_auc = (np.sign(rejected_scores[:, None] - approved_scores).mean() + 1) / 2
    assert roc_auc >= 0.65


def test_payment_delay_mae_beats_median_baseline(spark, data_root):
    feeds = read_feeds(spark, f"{data_root}/sf0.01", CLAIMS, EMPLOYEES)
    train_df = payment_delays.build_approval_dataset(*feeds).filter(
        F.col("paid_at") < timestamp_ntz_literal(TRAINING_CUTOFF)
    )
    median = train_df.agg(F.median("actual_days")).first()[0]
    predictions_df = payment_delays.predict_payment_delays(*feeds).filter(
        "actual_days IS NOT NULL"
    )
    actual, predicted = np.array(
        collect_rows(predictions_df.select("actual_days", "predicted_days"))
    ).T
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(median - actual).mean()


@pytest.mark.parametrize(
    ("predict", "other_feed"),
    [
        (rejections.predict_rejections, LINES),
        (payment_delays.predict_payment_delays, EMPLOYEES),
    ],
)
def test_later_versions_do_not_leak_into_scores(spark, data_root, predict, other_feed):
    feeds = read_feeds(spark, f"{data_root}/sf0.001", CLAIMS, other_feed)
    as_of_feeds = [df.filter("updated_at < TIMESTAMP_NTZ '2025-09-01'") for df in feeds]
    as_of_scores = {row[0]: row[-1] for row in collect_rows(predict(*as_of_feeds))}
    latest_scores = {row[0]: row[-1] for row in collect_rows(predict(*feeds))}
    assert as_of_scores
    assert {
        claim_id: latest_scores[claim_id] for claim_id in as_of_scores
    } == pytest.approx(as_of_scores, rel=1e-6)


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_edge_case_data_yields_one_finite_score_per_key(
    spark, hostile_dir, empty_dir, job
):
    predictions = collect_rows(job(spark, hostile_dir))
    assert len({row[0] for row in predictions}) == len(predictions) > 0
    assert all(0 <= row[-1] < np.inf for row in predictions)
    assert job(spark, empty_dir).isEmpty()


def test_models_fit_one_example_and_predict_null_without_training_data(spark):
    statuses = ["submitted", "approved", "paid"]
    timelines = {"old": (0, statuses), "new": (20, statuses[:2])}
    claims = [
        make_feed_row(CLAIMS, key, start_day + offset, status=status)
        for key, (start_day, claim_statuses) in timelines.items()
        for offset, status in enumerate(claim_statuses)
    ]
    lines = [
        make_feed_row(LINES, "old", 0, category="taxi", created_at=day(0)),
        make_feed_row(LINES, "new", 20),
    ]
    claims, lines = make_feed_df(spark, CLAIMS, claims), make_feed_df(
        spark, LINES, lines
    )
    empty_employees_df = make_feed_df(spark, EMPLOYEES, [])

    def predict_scores(cutoff):
        prediction_dfs = [
            categories.predict_categories(lines, cutoff),
            rejections.predict_rejections(claims, lines, cutoff),
            payment_delays.predict_payment_delays(claims, empty_employees_df, cutoff),
        ]
        return [
            row[-1]
            for df in prediction_dfs
            for row in collect_rows(df)
            if row[0] == "new"
        ]

    assert predict_scores(day(10)) == pytest.approx([1.0, 0.0, 1.0])
    assert predict_scores(day(-1)) == [None, None, None]


def test_injected_anomalies_rank_first_with_expected_reasons(slicing_spark):
    claims, lines = [], []

    def add_claim(
        key, total="50", statuses=("submitted", "approved", "paid"), **line_fields
    ):
        line_fields = {"amount": Decimal(total), "receipt_url": key} | line_fields
        lines.append(make_feed_row(LINES, key, 0, claim_id=key, **line_fields))
        claims.extend(
            make_feed_row(
                CLAIMS,
                key,
                offset,
                status=status,
                total_amount=Decimal(total),
                currency="GBP",
            )
            for offset, status in enumerate(statuses)
        )

    for i in range(200):
        add_claim(f"usual {i}", str(40 + i % 30))
    add_claim("amount", "90000")
    add_claim("amount_without_receipt", receipt_url=None)
    add_claim("unreconciled_amount", amount=Decimal(5))
    add_claim("status_journey", statuses=("rejected", "paid"))
    add_claim("edits_after_approval")
    lines.append(
        lines[-1] | {"description": "new", "updated_at": day(5), "_sdc_lsn": 1}
    )

    feeds = {CLAIMS: claims, LINES: lines, EMPLOYEES: []}
    ranked_df = anomalies.rank_anomalies(
        *(make_feed_df(slicing_spark, *feed) for feed in feeds.items())
    )
    ranked_rows = sorted(
        collect_rows(ranked_df.select("anomaly_rank", "claim_id", "main_reason"))
    )
    assert [rank for rank, _, _ in ranked_rows] == list(range(1, 206))
    assert all(claim_id == reason for _, claim_id, reason in ranked_rows[:5])


def test_every_claim_in_edge_case_data_is_ranked(spark, hostile, hostile_dir):
    ranked_df = anomalies.run_anomaly_ranking(spark, hostile_dir).filter(
        "anomaly_score >= 0"
    )
    assert_same_rows(
        ranked_df.select("claim_id"), {(r["claim_id"],) for r in hostile[CLAIMS.table]}
    )

"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeledger.llm.jobs import is_held_out, run_quality, run_toxicity
from changeledger.llm.linear import (
    FEATURES,
    FtrlParams,
    SparseRows,
    sample_labelled_texts,
)
from changeledger.llm.quality import (
    drop_low_quality,
    quality_features,
    score_quality,
    train_quality,
)
from changeledger.llm.tables import read_table
from changeledger.llm.toxicity import (
    predict_out_of_fold,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import assert_same_rows, initial_plan
from tests.llm.corpus import documents, edge_case_rows, random_text

pytestmark = pytest.mark.concurrent


def holdout_positive_rates(spark, data_dir, result, prediction_col, label_col):
    """Return the fraction of held-out documents predicted positive for each label value."""
    labelled = result.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    return dict(
        labelled.groupBy(label_col)
        .agg(F.avg(F.col(prediction_col).cast("int")))
        .collect()
    )


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.4, l2=0.1, passes=2)
    dense = rng.random((50, 12)).astype(np.float32) * (rng.random((50, 12)) < 0.4)
    labels = np.where(np.arange(50) % 10, dense[:, 0] > dense[:, 1], np.nan)
    z, n = [0.0] * 12, [0.0] * 12

    def get_weight(i):
        if abs(z[i]) <= 0.4:
            return 0.0
        return -(z[i] - math.copysign(0.4, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for x, y in [(x, y) for x, y in zip(dense, labels) if not math.isnan(y)] * 2:
        w = [get_weight(i) for i in range(12)]
        for i, gradient in enumerate((1 / (1 + math.exp(-np.dot(w, x))) - y) * x):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += gradient**2

    sparse = SparseRows(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1))
    assert ftrl.train(sparse, labels) == pytest.approx(
        [get_weight(i) for i in range(12)], abs=1e-4
    )


def test_batched_features_match_per_text_features():
    texts = pa.array(["a a b", "", "b c", " c "])
    per_text_features = [quality_features(texts[i : i + 1]) for i in range(len(texts))]
    for batched, per_text in zip(quality_features(texts), zip(*per_text_features)):
        assert batched.tolist() == np.concatenate(per_text).tolist()


def test_quality_is_accurate_without_label_leakage(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    result = run_quality(spark, data_dir)
    positive_rates = holdout_positive_rates(
        spark, data_dir, result, "predicted", "quality"
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.15
    assert "Exchange" not in initial_plan(result)

    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(run_quality(spark, str(tmp_path)), result)


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result = run_toxicity(spark, data_dir)
    positive_rates = holdout_positive_rates(
        spark, data_dir, result, "is_toxic", "toxic"
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005

    # Some low-quality texts are labelled toxic but have no abusive words for a model to detect.
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    positive_rates = holdout_positive_rates(
        spark, data_dir, result.join(high_quality_ids, "doc_id"), "is_toxic", "toxic"
    )
    assert positive_rates[1] >= 0.95


def test_quality_scores_all_edge_case_rows(spark):
    rng = random.Random(4)
    clean = [(i, random_text(rng, 40)) for i in range(60)]
    noisy = [
        (100 + i, random_text(rng, 40).upper().replace(" ", "!! ")) for i in range(30)
    ]
    label_rows = [*((i, 1) for i in range(40)), *((100 + i, 0) for i in range(20))]
    label_rows += [
        (None, 0),
        (9002, None),
        (9008, 0),
        (9008, 1),
        (9001, 1),
        (9009, 1),
        (777, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    docs = documents(spark, [*clean, *noisy, *edge_case_rows()])
    model = train_quality(docs, labels)

    scores = score_quality(docs, model).select("doc_id", "score").collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[9001] == dict(scores)[9002] == dict(scores)[9003]
    assert_same_rows(
        drop_low_quality(docs, model), documents(spark, [*clean, *edge_case_rows()])
    )
    assert (
        sample_labelled_texts(
            docs, labels.filter("doc_id < 200"), ["quality"], 7
        ).count()
        == 7
    )


def test_classifier_chain_learns_categories_and_scores_edge_case_rows(spark):
    rng = random.Random(5)
    suffixes = ["", " you Blockhead!", " i will smite you", ""]
    rows = [(i, random_text(rng, 30) + suffixes[i % 4]) for i in range(400)]
    label_rows = [
        (i, i % 4 == 1, None if i < 9 else i % 4 == 2, i % 4 in (1, 2))
        for i in range(300)
    ]
    labels = spark.createDataFrame(label_rows * 2, ["doc_id", "rude", "menace", "bad"])
    docs = documents(spark, [*rows, *edge_case_rows()])
    chain = train_toxicity(docs, labels, ["rude", "menace", "bad"], seed_words={})

    result = (
        score_toxicity(docs, chain).select("doc_id", "toxicity.*", "is_toxic").collect()
    )
    assert len(result) == docs.count()
    for doc_id, rude, menace, _, is_toxic in result:
        kind = doc_id % 4 if doc_id in range(400) else 0
        assert (rude > 0.5, menace > 0.5, is_toxic) == (
            kind == 1,
            kind == 2,
            kind in (1, 2),
        )
    assert (chain.weights.value[-1][FEATURES + 1 :] > 0).all()


def test_out_of_fold_predictions_use_models_for_assigned_fold():
    first_weights = np.zeros((2, FEATURES + 1))
    second_weights = np.zeros((2, FEATURES + 2))
    first_weights[:, FEATURES], second_weights[:, FEATURES + 1] = [30, -30], [-30, 30]
    features = quality_features(pa.array(["a", "b"]))
    predictions = predict_out_of_fold(
        features, np.array([1, 0]), [first_weights, second_weights]
    )
    assert np.round(predictions, 3).tolist() == [[0, 1], [0.5, 0]]


def test_empty_training_set_rejects_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "text")])
    model = train_quality(empty_df, labels)
    chain = train_toxicity(empty_df, labels)
    assert (
        score_quality(empty_df, model).collect()
        == score_toxicity(empty_df, chain).collect()
        == []
    )
    assert_same_rows(
        score_quality(docs, model).select("score", "predicted"), [(0.5, 1)]
    )
    toxicity_scores = score_toxicity(docs, chain).select("toxicity.toxic", "is_toxic")
    assert_same_rows(toxicity_scores, [(0.5, False)])

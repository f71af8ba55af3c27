"""Logistic regression on hashed sparse features, trained by follow-the-regularised-leader.

The updates are FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Examples are hash-partitioned into shards, each shard trains in its own task, and the weights
are averaged (Mann et al., "Efficient Large-Scale Distributed Training of Conditional Maximum
Entropy Models", 2009). A model depends only on the examples, not on their order or partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.llm.batches import (
    rebatch_by_bytes,
    from_binary,
    sizes_to_offsets,
    find_run_starts,
    to_binary,
)
from changeledger.llm.tables import sanitize_text
from changeledger.runtime import materialize

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
MAX_EXAMPLES = 40_000

_EXAMPLES_PER_SHARD = 5_000
_BUFFERED_BYTES = 16 << 20
_PRIOR_PSEUDOCOUNT = 10


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout, where `sizes` is the number of entries per row."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def counted(
        cls, num_rows: int, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
    ):
        """Build feature count vectors from arrays of row indices and 64-bit feature hashes."""
        shift = np.uint64(64 - FEATURE_BITS)
        keys = [
            row_ids << FEATURE_BITS | (hashes >> shift).view(np.int64)
            for row_ids, hashes in occurrences
        ]
        keys = np.sort(np.concatenate(keys))
        starts = find_run_starts(keys)
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys))
        sizes = np.bincount(unique_keys >> FEATURE_BITS, minlength=num_rows)
        return cls(
            (unique_keys & (FEATURES - 1)).astype(np.int32),
            counts.astype(np.float32),
            sizes,
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of `terms`, which has one value per stored entry."""
        num_rows = len(self.sizes)
        return np.bincount(
            np.repeat(np.arange(num_rows), self.sizes), terms, minlength=num_rows
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.sums(weights[self.features] * self.values)


def probability(
    rows: SparseRows, weights: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Predict the positive-class probability of each row.

    `weights` holds one weight per hashed feature, the intercept, then one weight per dense input.
    """
    margin = rows.dot(weights) + weights[FEATURES]
    for weight, values in zip(weights[FEATURES + 1 :], inputs, strict=True):
        margin += weight * values
    return _sigmoid(margin)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + cumulative gradient norm)`."""

    alpha: float
    beta: float
    l1: float
    l2: float
    passes: int
    min_evidence: float | None = None
    """If set, features are scaled by how far their naive Bayes log ratio exceeds it (after Wang and
    Manning, 2012). This finds the few predictive words among millions with far fewer examples."""

    def train(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Train on the rows in order and return one weight per feature. NaN labels are skipped."""
        scale = np.ones(rows.features.max() + 1, np.float32)
        if self.min_evidence is not None:
            ratios = _log_count_ratios(
                rows.features, np.repeat(labels.astype(np.float16), rows.sizes)
            )
            scale[:FEATURES] = np.maximum(ratios[:FEATURES] - self.min_evidence, 0)

        (z, norm), offsets = (
            np.zeros((2, len(scale)), np.float32),
            sizes_to_offsets(rows.sizes).tolist(),
        )
        for row in np.flatnonzero(~np.isnan(labels)).tolist() * self.passes:
            entries = slice(offsets[row], offsets[row + 1])
            indices = rows.features[entries].astype(np.intp)
            values = rows.values[entries] * scale[indices]
            old_z, old_norm = z[indices], norm[indices]
            weights = self._leader(old_z, old_norm)
            gradient = values * float(_sigmoid(weights @ values) - labels[row])
            norm[indices] = new_norm = np.sqrt(
                old_norm * old_norm + gradient * gradient
            )
            z[indices] = old_z + gradient - (new_norm - old_norm) / self.alpha * weights
        return self._leader(z, norm) * scale

    def _leader(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the accumulators, with L1 and L2 penalties."""
        shrunk = np.minimum(np.maximum(z, -self.l1), self.l1) - z
        return shrunk / ((self.beta + norm) / self.alpha + self.l2)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the full `text` and `labels` of the `max_examples` labelled ids with the lowest `draw`.

    `draw` is a hash of the id. Labels are binarised, with values above 0 becoming 1. Null ids and
    null labels are not used for training. An id with several labels or texts uses the maximum.
    """
    binary_labels = F.array(
        *((F.max(name).cast("double") > 0).cast("float") for name in label_columns)
    )
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(binary_labels.alias("labels"))
        .filter(F.size(F.array_compact("labels")) > 0)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "labels")
        .agg(F.max(sanitize_text()).alias("text"))
    )


@dataclass(frozen=True)
class Examples:
    """A materialized table of labelled feature vectors: `draw`, `labels`, `features` and `values`."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, texts: DataFrame, featurize: Callable[[pa.Array], SparseRows]
    ) -> "Examples":
        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text"):
                rows = featurize(batch["text"])
                yield (
                    batch.select(["draw", "labels"])
                    .append_column("features", to_binary(rows.features, rows.sizes))
                    .append_column("values", to_binary(rows.values, rows.sizes))
                )

        schema = "draw long, labels array<float>, features binary, values binary"
        featurized = materialize(texts.mapInArrow(featurize_batches, schema))
        return cls(featurized, featurized.count())


TrainingSetBuilder = Callable[
    [SparseRows, np.ndarray, np.ndarray], tuple[Sequence[np.ndarray], list]
]


def fit(
    examples: Examples,
    ftrl: FtrlParams,
    build_training_set: TrainingSetBuilder,
    models: int = 1,
    inputs: int = 0,
) -> np.ndarray:
    """Train `models` models together and return one weight row each, as `probability` expects.

    `build_training_set` receives a batch's feature rows, label matrix and `draw` values. It returns
    one row of labels per model, with NaN for examples that model must skip, and the dense `inputs`.
    With no examples all weights are 0, so every probability is 0.5.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "features", _BUFFERED_BYTES):
            features, sizes = from_binary(batch["features"], np.int32)
            rows = SparseRows(
                features, from_binary(batch["values"], np.float32)[0], sizes
            )
            label_matrix = (
                batch["labels"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            labels, dense_inputs = build_training_set(
                rows, label_matrix, batch["draw"].to_numpy()
            )
            rows = _append_dense_features(rows, [np.ones(len(batch)), *dense_inputs])
            weights = np.concatenate(
                [ftrl.train(rows, model_labels) for model_labels in labels]
            )
            (nonzero,) = np.nonzero(weights)
            yield pa.record_batch(
                {"position": nonzero, "weight": weights[nonzero] * len(batch)}
            )

    num_shards = max(1, math.ceil(examples.count / _EXAMPLES_PER_SHARD))
    weight_sums = (
        examples.rows.repartitionById(num_shards, F.pmod(F.hash("draw"), num_shards))
        .sortWithinPartitions("draw")
        .mapInArrow(train_shard, "position long, weight float")
        .groupBy("position")
        .agg(*alias_columns(weight=F.sum("weight")))
        .toArrow()
    )
    weights = np.zeros((models, FEATURES + 1 + inputs), np.float32)
    weights.flat[weight_sums["position"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / examples.count
    )
    return weights


def _log_count_ratios(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each feature's naive Bayes log-count ratio of label 1 to 0, smoothed towards zero."""
    log_counts = []
    for label in (1, 0):
        counts = np.bincount(features, labels == label)
        class_fraction = (counts.sum() + 1) / (np.count_nonzero(~np.isnan(labels)) + 2)
        log_counts.append(np.log(counts / class_fraction + _PRIOR_PSEUDOCOUNT))
    return log_counts[0] - log_counts[1]


def _append_dense_features(rows: SparseRows, columns: list[np.ndarray]) -> SparseRows:
    row_ends = np.repeat(np.cumsum(rows.sizes), len(columns))
    features = np.tile(FEATURES + np.arange(len(columns)), len(rows.sizes))
    return SparseRows(
        np.insert(rows.features, row_ends, features),
        np.insert(rows.values, row_ends, np.column_stack(columns).ravel()),
        rows.sizes + len(columns),
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)

"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2009).

Each stage is a linear model for one category. Its features are the text's hashed words and the
probabilities predicted by earlier stages. Training uses out-of-fold predictions for the latter, so
each stage weights its predecessors by their performance on unseen text rather than training data.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from changeledger.llm.batches import slice_by_bytes
from changeledger.llm.linear import (
    MAX_EXAMPLES,
    Examples,
    FtrlParams,
    SparseRows,
    fit,
    sample_labelled_texts,
    probability,
)
from changeledger.llm.tables import sanitize_text
from changeledger.llm.words import hash_strings, split_words
from changeledger.runtime import scratch_scope

THRESHOLD = 0.5
FOLDS = 3
FTRL_PARAMS = FtrlParams(
    alpha=2.0, beta=0.5, l1=0.02, l2=0.01, passes=2, min_evidence=0.8
)

# Keywords that assign a category to examples manually labelled as toxic. They are only used to
# derive training labels, never for scoring.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "punch", "shoot", "stab", "strangle"),
}

_STEM_LENGTHS = (5, 7)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


def toxicity_features(texts: pa.Array) -> SparseRows:
    """Build hashed word and prefix presence features, ignoring case and surrounding punctuation."""
    tokens = split_words(texts)
    words = pc.utf8_trim(pc.utf8_lower(tokens.distinct), _PUNCTUATION)
    forms = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
    ]
    features = SparseRows.counted(
        len(texts), [(tokens.text, hash_strings(form)[tokens.index]) for form in forms]
    )
    # Down-weight long texts, which are more likely to contain any given word by chance.
    scale = (np.maximum(features.sizes, 100) / 100) ** -0.25
    return features._replace(values=np.repeat(scale, features.sizes).astype(np.float32))


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain: the categories in prediction order and each stage's weights."""

    categories: tuple[str, ...]
    weights: Broadcast

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""
        categories = self.categories
        stage_weights = self.weights

        @F.arrow_udf(
            StructType([StructField(name, DoubleType()) for name in categories])
        )
        def predict_chain(texts: pa.Array) -> pa.Array:
            probs = np.empty((len(categories), len(texts)))
            for chunk in slice_by_bytes(texts):
                features = toxicity_features(texts[chunk])
                for stage, weights in enumerate(stage_weights.value):
                    probs[stage, chunk] = probability(
                        features, weights, *probs[:stage, chunk]
                    )
            return pa.StructArray.from_arrays(list(probs), categories)

        # Nondeterministic so the optimizer does not re-evaluate the UDF for each use of the struct.
        return predict_chain.asNondeterministic()(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = MAX_EXAMPLES,
    ftrl_params: FtrlParams = FTRL_PARAMS,
) -> ToxicityChain:
    """Train a chain on the 0/1 columns `categories` of `labels`; the last is the overall label.

    Each `seed_words` entry prepends a category whose positives are the examples that are toxic
    overall and contain one of its words. Pass an empty mapping if categories are manually labelled.
    At most `max_examples` labelled documents are used; see `linear.sample_labelled_texts`. A stage
    with no training examples predicts 0.5, which is classified as non-toxic.
    """
    sc = docs.sparkSession.sparkContext
    all_categories = (*seed_words, *categories)
    overall_label = F.element_at("labels", -1)
    seed_labels = [
        overall_label * F.col("text").rlike(_build_keyword_regex(words)).cast("float")
        for words in seed_words.values()
    ]
    texts = sample_labelled_texts(docs, labels, categories, max_examples)
    texts = texts.withColumn(
        "labels", F.concat(F.array(*seed_labels).cast("array<float>"), "labels")
    )

    stage_weights, fold_weights = [], []
    with scratch_scope():
        examples = Examples.of(texts, toxicity_features)
        for stage in range(len(all_categories)):
            folds = FOLDS if stage + 1 < len(all_categories) else 0
            build_datasets = partial(
                _build_fold_training_sets, earlier=tuple(fold_weights), folds=folds
            )
            weights = fit(
                examples, ftrl_params, build_datasets, models=1 + folds, inputs=stage
            )
            stage_weights.append(weights[0])
            fold_weights.append(sc.broadcast(weights[1:]))
    for weights in fold_weights:
        weights.destroy()
    return ToxicityChain(all_categories, sc.broadcast(stage_weights))


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the `toxicity` struct and `is_toxic`, true if the last category exceeds `threshold`.

    Existing columns with these names are replaced. Each row is scored independently on its full
    text without a shuffle, so duplicate rows and nulls in other columns are preserved.
    """
    scored = docs.withColumn("toxicity", chain.probabilities(F.col("text")))
    return scored.withColumn(
        "is_toxic", F.col("toxicity")[chain.categories[-1]] > threshold
    )


def predict_out_of_fold(
    rows: SparseRows, fold_ids: np.ndarray, stage_weights: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each stage's predictions, scoring every row with models trained without its fold."""
    probs = []
    for fold_weights in stage_weights:
        probs.append(
            np.choose(
                fold_ids,
                [probability(rows, weights, *probs) for weights in fold_weights],
            )
        )
    return probs


def _build_fold_training_sets(
    rows: SparseRows,
    marks: np.ndarray,
    draws: np.ndarray,
    earlier: Sequence[Broadcast],
    folds: int,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return labels for the full and per-fold models, and earlier stages' out-of-fold scores."""
    labels = marks[:, len(earlier)]
    fold_ids = draws % FOLDS
    fold_labels = [np.where(fold_ids == fold, np.nan, labels) for fold in range(folds)]
    return [labels, *fold_labels], predict_out_of_fold(
        rows, fold_ids, [stage.value for stage in earlier]
    )


def _build_keyword_regex(words: Sequence[str]) -> str:
    return r"(?iU)\b(" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"

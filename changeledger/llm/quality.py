"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are unigrams and bigrams of words and of word shapes, such as `Aa,` or `A!!`. Shape
features let the model detect all-caps text, markup and repetition in out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from changeledger.llm.words import (
    combine_hashes,
    hash_strings,
    hash_word_shapes,
    split_words,
)
from changeledger.runtime import scratch_scope

THRESHOLD = 0.3
FTRL_PARAMS = FtrlParams(alpha=3.0, beta=0.5, l1=0.02, l2=0.01, passes=3)


def quality_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of relative n-gram frequencies, giving each text unit L2 norm."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.index]
    shape_hashes = hash_word_shapes(words.distinct)[words.index]
    (bigram_idx,) = np.nonzero(words.text[:-1] == words.text[1:])
    # A word that repeats the previous word gets a reserved shape hash.
    shape_hashes[
        bigram_idx[word_hashes[bigram_idx] == word_hashes[bigram_idx + 1]] + 1
    ] = 0

    occurrences = []
    for hashes in (word_hashes, shape_hashes):
        occurrences.append((words.text, hashes))
        occurrences.append(
            (
                words.text[bigram_idx],
                combine_hashes(hashes[bigram_idx], hashes[bigram_idx + 1]),
            )
        )
    counts = SparseRows.counted(len(texts), occurrences)
    totals = np.repeat(counts.sums(counts.values), counts.sizes)
    return counts._replace(values=np.sqrt(counts.values / totals).astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier weights. Feature hashing keeps their size independent of the corpus."""

    weights: Broadcast

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null text or text with no words uses only the intercept."""
        weights = self.weights

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            features = (
                quality_features(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts)
            )
            return pa.array(
                np.concatenate([[], *(probability(x, weights.value) for x in features)])
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each score filter.
        return predict_quality.asNondeterministic()(sanitize_text(text))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    ftrl_params: FtrlParams = FTRL_PARAMS,
) -> QualityModel:
    """Train on the texts in `docs` and the 0/1 `label_column` of `labels`, joined on `doc_id`.

    Uses at most `max_examples` labelled documents; see `linear.sample_labelled_texts` for sampling
    and the handling of null and duplicate rows. With no training examples, every score is 0.5.
    """
    with scratch_scope():
        texts = sample_labelled_texts(docs, labels, [label_column], max_examples)
        examples = Examples.of(texts, quality_features)
        (weights,) = fit(
            examples, ftrl_params, lambda _rows, targets, _draws: (targets.T, [])
        )
    return QualityModel(docs.sparkSession.sparkContext.broadcast(weights))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored independently on its full text, without a shuffle. Duplicate rows and nulls
    in other columns are preserved.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, with all their columns unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)

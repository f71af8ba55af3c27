"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in pure Spark SQL.

A source upsampled to 2.4 times its word count contributes two copies of every document. The
remaining 0.4 comes from a fixed-size sample: each document has an inclusion probability p and a
random number u, and those with the lowest odds(u) / odds(p) are selected.

A fixed document count only fixes the word count if the documents are similar in size. Each source
is therefore stratified by document size, which also preserves its length distribution. Within a
stratum, p increases with document size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.llm.ordering import nth_smallest
from changeledger.llm.tables import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    uniform,
    sanitize_text,
)
from changeledger.operators.joins import lookup_join
from changeledger.operators.sequences import with_window_columns, position
from changeledger.runtime import materialize

MAX_REPEATS = 3

# Either a table of `source` and `weight`, or a sequence of weights assigned to sources round-robin.
Weights = DataFrame | Sequence[float]

_STRATA_PER_DOUBLING = 2


def compute_source_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `copies` for each input row.

    Sizes are in words. A `share` of all words is allocated to the sources by weight. Each `target`
    is capped at `max_repeats` times its source's size, and the excess is redistributed among the
    others. A sequence of weights is assigned round-robin to the sources in code point order, nulls
    last. With a weights table, a source without a positive weight contributes nothing.

    A null source is treated as its own source, and a null or wordless text has size 0 and no
    copies. The random draw depends only on id, text and `seed`, so reruns are deterministic and
    duplicate rows get the same result. Other columns are ignored.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(seed)))
    plan = _build_sampling_plan(doc_sizes, weights, share, max_repeats)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return _with_copies(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Emit as many copies of each row as `compute_source_mix` assigns, with all columns unchanged.

    Rows only need their stratum's sampling plan, so texts are not shuffled as long as the plan is
    small enough for Spark to broadcast.
    """
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(seed))), weights, share, max_repeats
    )
    docs_with_copies = _with_copies(
        wrap_rows_in_struct(docs, *_sampling_columns(seed)), plan
    )
    return docs_with_copies.select(F.inline(F.array_repeat("row", "copies")))


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` word count to rows of `source_size` and `weight`.

    Each iteration caps the sources that exceed their limit and collects only three sums to the
    driver.
    """
    limit = F.col("source_size") * max_repeats
    words_per_weight, prev_capped_words = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped & (limit > 0), F.col("weight"))),
        ).first()
        if capped_words == prev_capped_words or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, limit)
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_capped_words = capped_words


def _sampling_columns(seed: int) -> list[Column]:
    # Wrap the source in a struct to make it a null-safe join key.
    return alias_columns(
        origin=F.struct(F.col("source").cast("string").alias("source")),
        size=F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long"),
        draw=uniform(F.lit(seed), "doc_id", "text"),
    )


def _with_stratum(doc_sizes: DataFrame) -> DataFrame:
    size_class = F.floor(F.log2("size") * _STRATA_PER_DOUBLING)
    return doc_sizes.withColumn(
        "stratum", F.struct("origin", size_class.alias("size_class"))
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Return each stratum's source target, guaranteed copies (`certain`) and rank cutoff (`nth`)."""
    doc_sizes = _with_stratum(doc_sizes)
    sum_of_squares = F.sum(F.col("size").cast("decimal(12)") * F.col("size")).cast(
        "double"
    )
    aggregates = alias_columns(
        documents=F.count("*"), words=F.sum("size"), squares=sum_of_squares
    )
    strata = materialize(doc_sizes.groupBy("origin", "stratum").agg(*aggregates))
    sources = strata.groupBy("origin").agg(F.sum("words").alias("source_size"))
    targets = compute_source_targets(
        materialize(_with_weights(sources, weights)), share, max_repeats
    )
    allocation = materialize(_allocate_sample_sizes(strata, targets))
    candidates = lookup_join(
        doc_sizes, allocation.filter("sampled > 0"), "stratum", "inner"
    )
    stratum_fraction = F.col("documents") / max(doc_sizes.count(), 1)
    cutoffs = nth_smallest(
        candidates, "stratum", stratum_fraction, _pareto_rank(), "sampled"
    )
    return materialize(allocation.join(cutoffs, "stratum", "left"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
            F.max("weight").alias("w")
        )
        weight = F.greatest(F.col("w").cast("double"), F.lit(0.0))
        return sources.join(source_weights, "origin", "left").withColumn(
            "weight", weight
        )
    order_by = [F.isnull("origin.source"), "origin.source"]
    numbered = with_window_columns(
        sources.withColumn("all", F.lit(0)), "all", order_by, turn=position()
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("turn") - 1) % len(weights)]
    )


def _allocate_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute `sampled`, the number of documents per stratum that get one copy beyond `certain`.

    A source has at most 64 strata. Their sample sizes are rounded from the longest documents to the
    shortest, carrying the expected word deficit or surplus forward to the next stratum.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    stats = F.struct("stratum", "documents", "words", "squares")
    by_source = strata.groupBy("origin").agg(
        F.sort_array(F.collect_list(stats), False).alias("s")
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc.owed + rate % 1 * stratum.words
        word_fraction = F.coalesce(
            F.try_divide(target_words, stratum.words), F.lit(0.0)
        )
        # Size-biased sampling yields extra words in proportion to the relative variance of the sizes.
        moment_ratio = (
            stratum.squares
            * stratum.documents
            / F.pow(F.greatest(stratum.words, F.lit(1)), 2)
        )
        rel_var = F.greatest(moment_ratio - 1, F.lit(0.0))
        fraction = F.greatest(
            word_fraction / (1 + rel_var),
            (word_fraction - rel_var) / (1 - rel_var),
            F.lit(0.0),
        )
        sample_size = F.round(F.least(fraction, F.lit(1.0)) * stratum.documents).cast(
            "long"
        )
        fraction = sample_size / stratum.documents
        expected_words = stratum.words * (
            fraction + F.least(fraction, 1 - fraction) * rel_var
        )
        return F.struct(
            *alias_columns(
                owed=target_words - expected_words,
                sizes=F.array_append(acc.sizes, sample_size),
            )
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed double, sizes array<long>>"
    )
    return (
        by_source.join(targets, "origin")
        .withColumns(
            {
                "certain": F.floor(rate),
                "sampled": F.aggregate("s", initial, allocate_stratum).sizes,
            }
        )
        .select(
            "source_size", "target", "certain", F.inline(F.arrays_zip("s", "sampled"))
        )
        .select("s.*", "source_size", "target", "certain", "sampled")
    )


def _pareto_rank() -> Column:
    """Return odds(draw) / odds(inclusion), mapped monotonically to be nearly uniform on [0, 1).

    A stratum's inclusion probabilities sum to its sample size. They are proportional to document
    size, but flatten as the sample approaches the whole stratum so that none exceeds 1.
    """

    def odds(probability: Column) -> Column:
        return F.try_divide(probability, 1 - probability)

    mean_prob = F.col("sampled") / F.col("documents")
    relative_size = F.try_divide(
        F.col("size") * F.col("documents").cast("double"), "words"
    )
    inclusion_prob = mean_prob + F.least(mean_prob, 1 - mean_prob) * (relative_size - 1)
    rank = F.try_divide(odds(F.col("draw")), odds(inclusion_prob))
    return F.coalesce(1 - 1 / (1 + rank * odds(mean_prob)), "draw")


def _with_copies(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = F.coalesce(_pareto_rank() <= F.col("nth"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("int")
    ).otherwise(0)
    return lookup_join(_with_stratum(doc_sizes), plan, "stratum").withColumn(
        "copies", copies.cast("int")
    )

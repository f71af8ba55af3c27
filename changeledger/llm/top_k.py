"""Exact top-k inner product search, with vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). A query's current k-th best score, divided
by its norm and a bucket's maximum norm, is the minimum cosine similarity a vector in that bucket
must reach. Above 1, the bucket is skipped. A high bound allows pruning on a few coordinates, while
a low bound only allows pruning by norm. Remaining candidates are scored by exact inner product.

The vectors with the largest norms give each query an initial threshold. Query blocks are then
shuffled only to the vector blocks whose norms are large enough to reach it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from changeledger.functions.columns import alias_columns
from changeledger.llm.tables import constant_array
from changeledger.runtime import materialize, shuffle_partitions

# A task holds one query block and one vector block, each with about this many components.
BLOCK_COMPONENTS = 2 << 20

_VECTORS_PER_BUCKET = 1_024
_QUERIES_PER_BATCH = 256
_NORM_RATIO = 1.1
_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_THRESHOLD = 0.95
# Bounds are relaxed by this much so that floating-point error never prunes a true match.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if that does not fit in a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and the integer array `vector`; other columns are ignored. A query
    never matches its own id and gets fewer than `k` rows if there are too few vectors. Ties go to
    the smaller id. Rows are dropped if their id, vector or any component is null, or if their
    squared norm reaches 9e18, where scores could overflow a long. Duplicate ids keep the greatest
    vector in sort order. Shorter arrays are zero-padded. Block size does not affect the result.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_with_thresholds(_filter_valid_vectors(queries), vectors, k))
    query_tiles, vector_tiles = _group_into_tiles(queries, vectors, block_components)

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        query_vectors = _Vectors.of(query_block)
        thresholds = query_block["threshold"].to_numpy()
        scores, ids = _search_top_k(
            query_vectors, _Vectors.of(vector_block), k, thresholds
        )
        is_match = scores > _NO_SCORE
        query_ids = query_vectors.ids[np.nonzero(is_match)[0]]
        return pa.table(
            {"query_id": query_ids, "vec_id": ids[is_match], "score": scores[is_match]}
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_tiles.cogroup(vector_tiles)
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _group_into_tiles(
    queries: DataFrame, vectors: DataFrame, block_components: int
) -> tuple[GroupedData, GroupedData]:
    """Group both inputs by norm class, vector block within that class, and query block."""
    min_blocks = F.ceil(F.count("*") * (F.max(F.size("vector")) + 1) / block_components)
    num_query_blocks = queries.agg(min_blocks).first()[0] or 1
    # Smaller blocks pay off as long as each spans several buckets and task slots are idle.
    parallel_blocks = F.least(
        F.ceil(F.count("*") / (4 * _VECTORS_PER_BUCKET)),
        F.lit(shuffle_partitions(vectors.sparkSession) // num_query_blocks),
    )

    # Norms are below 2 ** 32, so there are fewer than 240 classes.
    vectors = vectors.withColumn(
        "class", F.log(_NORM_RATIO, F.col("length") + 1).cast("int")
    )
    stats = (
        vectors.groupBy("class")
        .agg(F.max("length"), F.greatest(min_blocks, parallel_blocks))
        .collect()
    )
    classes = [None] * (max((row[0] for row in stats), default=0) + 1)
    for class_id, max_norm, num_blocks in stats:
        classes[class_id] = {
            "class": class_id,
            "longest": max_norm,
            "blocks": num_blocks,
        }
    classes = constant_array(
        classes, DataType.fromDDL("class int, longest double, blocks int")
    )

    tiled_vectors = vectors.withColumns(
        {
            "block": F.pmod(F.hash("vec_id"), classes[F.col("class")].blocks),
            "query_block": F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1))),
        }
    )
    tiled_queries = (
        queries.select("*", F.inline(F.array_compact(classes)))
        .filter(
            F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("threshold")
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("query_block", F.pmod(F.hash("vec_id"), num_query_blocks))
    )
    tile_keys = ("class", "block", "query_block")
    return tiled_queries.groupBy(*tile_keys), tiled_vectors.groupBy(*tile_keys)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .withColumn("length", F.sqrt(squared_norm))
        .filter(F.isnotnull("vec_id") & (F.col("length") < 3e9))
        .groupBy("vec_id")
        .agg(*alias_columns(greatest=F.max(F.struct("vector", "length"))))
        .select("vec_id", "greatest.*")
    )


def _with_thresholds(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Add `threshold`, each query's k-th best score among the vectors with the largest norms."""
    top_by_norm = vectors.orderBy(F.desc("length"), "vec_id").limit(
        max(_VECTORS_PER_BUCKET, k + 1)
    )
    bucket = vectors.sparkSession.sparkContext.broadcast(top_by_norm.toArrow())

    def append_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = np.full(len(batch), _NO_SCORE)
            scores, _ = _search_top_k(
                _Vectors.of(batch), _Vectors.of(bucket.value), k, thresholds
            )
            yield batch.append_column("threshold", pa.array(scores[:, -1]))

    return queries.mapInArrow(
        append_thresholds, f"{queries.schema.toDDL()}, threshold long"
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Vectors":
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        has_value = np.arange(sizes.max(initial=1)) < sizes[:, None]
        matrix = np.zeros(has_value.shape, np.int64)
        matrix[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
        return cls(rows["vec_id"].to_numpy(), rows["length"].to_numpy(), matrix)

    def take(self, rows: np.ndarray, num_dims: int | None = None) -> "_Vectors":
        return _Vectors(
            self.ids[rows], self.lengths[rows], self.matrix[rows, :num_dims]
        )

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


def _search_top_k(
    queries: _Vectors, vectors: _Vectors, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top `k` vectors that meet its threshold."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    num_dims = min(queries.matrix.shape[1], vectors.matrix.shape[1])
    by_norm_desc = np.argsort(-vectors.lengths, kind="stable")
    for bucket_start in range(0, len(by_norm_desc), _VECTORS_PER_BUCKET):
        bucket_idx = by_norm_desc[bucket_start : bucket_start + _VECTORS_PER_BUCKET]
        bucket = vectors.take(bucket_idx[np.argsort(vectors.ids[bucket_idx])], num_dims)
        thresholds = np.maximum(thresholds, scores[:, -1])
        min_cosines = (
            thresholds / np.maximum(queries.lengths * bucket.lengths.max(), _TOLERANCE)
            - _TOLERANCE
        )
        is_high = min_cosines >= _COORDINATE_PRUNING_THRESHOLD
        for by_coordinates, query_mask in (
            (False, ~is_high),
            (True, is_high & (min_cosines <= 1)),
        ):
            query_idx = np.flatnonzero(query_mask)
            for batch_start in range(0, len(query_idx), _QUERIES_PER_BATCH):
                batch = query_idx[batch_start : batch_start + _QUERIES_PER_BATCH]
                batch_queries = queries.take(batch, num_dims)
                if by_coordinates:
                    is_candidate = _prune_by_coordinates(
                        batch_queries, bucket, min_cosines[batch]
                    )
                else:
                    is_candidate = _prune_by_norm(
                        batch_queries, bucket, thresholds[batch]
                    )
                hits = _exact_top_k(
                    batch_queries, bucket.take(is_candidate), thresholds[batch], k
                )
                scores[batch], ids[batch] = _merge_top_k(
                    (scores[batch], ids[batch]), hits, k
                )
    return scores, ids


def _prune_by_norm(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of vectors whose norm is large enough to meet any query's threshold."""
    min_norms = thresholds / np.maximum(queries.lengths, _TOLERANCE)
    return bucket.lengths * (1 + _TOLERANCE) >= min_norms.min()


def _prune_by_coordinates(
    queries: _Vectors, bucket: _Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of vectors within some query's feasible range on all its largest coordinates.

    The angles two vectors make with an axis differ by at most the angle between the vectors.
    """
    unit_queries = queries.directions()
    angles = np.arccos(bucket.directions().clip(-1, 1)).T
    max_angles = np.arccos(min_cosines)[:, None]
    feasible = np.ones((len(unit_queries), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(unit_queries), axis=1).T[:_FOCUS_COORDINATES]:
        query_angles = np.arccos(
            unit_queries[np.arange(len(unit_queries)), axis].clip(-1, 1)
        )[:, None]
        feasible &= np.abs(angles[axis] - query_angles) <= max_angles
    return feasible.any(axis=0)


def _exact_top_k(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's exact top `k`. Candidates must be sorted by id to break ties."""
    # Float64 multiplication is much faster, and exact as long as no sum exceeds 2 ** 53.
    fits_float64 = queries.lengths.max() * candidates.lengths.max(initial=0) < 2**52
    dtype = np.float64 if fits_float64 else np.int64
    scores = (queries.matrix.astype(dtype) @ candidates.matrix.astype(dtype).T).astype(
        np.int64
    )
    scores[
        (scores < thresholds[:, None]) | (queries.ids[:, None] == candidates.ids)
    ] = _NO_SCORE
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, top_idx, axis=1), candidates.ids[top_idx]


def _merge_top_k(old: tuple, new: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = (np.hstack(pair) for pair in zip(old, new))
    top_idx = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, top_idx, axis=1), np.take_along_axis(
        ids, top_idx, axis=1
    )

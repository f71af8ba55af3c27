"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Packing runs
on the histogram of chunk lengths, whose size depends on the capacity rather than the corpus. It
yields patterns such as "700 + 200 + 124, 5 million times". The n-th chunk of a given length is then
assigned to the n-th slot of that length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from changeledger.functions.columns import alias_columns
from changeledger.llm.batches import (
    rebatch_by_bytes,
    sizes_to_offsets,
    positions_within_runs,
    to_binary,
)
from changeledger.llm.ordering import with_rank
from changeledger.llm.tables import (
    wrap_rows_in_struct,
    constant_array,
    uniform,
    sanitize_text,
)
from changeledger.llm.tokens import Encoder
from changeledger.runtime import materialize

SEQUENCE_LENGTH = 1024

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences: `runs` of (chunk length, chunk count), longest first."""

    runs: tuple[tuple[int, int], ...]
    count: int


def chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into `capacity`-sized chunks plus a remainder.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens`, `ids` (binary, in `encoder.dtype`) and
    `ids_crc32`, the checksum of the ids as little-endian 32-bit integers. Null or empty text yields
    only `end_id`. Every row is treated as a document, even if its `doc_id` is null or duplicated.
    Other columns are ignored.
    """
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids, token_counts = broadcast_encoder.value.encode(batch["text"], end_id)
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = positions_within_runs(chunk_counts) * capacity
            length = np.minimum(token_counts[doc_indices] - start, capacity)
            ids_uint32, offsets = ids.astype("<u4"), sizes_to_offsets(length).tolist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "ids_crc32": [
                        crc32(ids_uint32[a:b]) for a, b in zip(offsets, offsets[1:])
                    ],
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary(ids, length),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a zero-based `sequence_id` and zero-based, gapless `offset` to `chunk_documents` output.

    Every row, including duplicates, is assigned exactly once, and the result is deterministic.
    Existing columns with these names are replaced. All other columns pass through one shuffle, so
    drop `ids` if only the layout is needed.
    """
    spark = chunks.sparkSession
    chunk_key = F.struct("doc_id", "start", "ids_crc32", "doc_tokens").alias("identity")
    materialized = materialize(
        wrap_rows_in_struct(chunks.drop("sequence_id", "offset"), "length", chunk_key)
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    runs = np.array(
        list(_iter_slots(shortest_pack_first(histogram, capacity))), np.int64
    )
    slots = spark.createDataFrame(
        pa.table(list(runs.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS)
    )
    total_chunks = max(sum(histogram.values()), 1)
    length_fractions = [
        histogram.get(length, 0) / total_chunks for length in range(capacity + 1)
    ]
    length_fraction = constant_array(length_fractions, DoubleType())[F.col("length")]

    # Safe to broadcast: each length adds at most three patterns, so capacity bounds the slot table.
    return (
        with_rank(
            materialized, "length", length_fraction, uniform("identity"), ["identity"]
        )
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .select(
            "row.*",
            F.expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
            F.expr("first_offset + place % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, dtype: np.dtype, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with padded `ids` and the `doc_ids` and `lengths` of its chunks."""
    padding = F.lit(np.full(capacity, pad_id, dtype).tobytes())
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.substring(F.concat(concatenated, padding), 1, capacity * dtype.itemsize)
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            *alias_columns(
                ids=padded, doc_ids="pieces.doc_id", lengths="pieces.length"
            ),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunk lengths in bulk, longest first, to the packs with the most remaining capacity."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} ids")
    heap: list[tuple[int, PackingPattern]] = []

    def push_pattern(
        used: int, runs: tuple, length: int, n_chunks: int, count: int
    ) -> None:
        if count and (runs or n_chunks):
            new_runs = Counter(dict(runs)) + Counter({length: n_chunks})
            heapq.heappush(
                heap,
                (
                    used + length * n_chunks,
                    PackingPattern(tuple(new_runs.items()), count),
                ),
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= capacity:
            used, (runs, count) = heapq.heappop(heap)
            n_extended = min(count, remaining)
            push_pattern(used, runs, length, 1, n_extended)
            push_pattern(used, runs, length, 0, count - n_extended)
            remaining -= n_extended
        # A new pack is always the shortest, so fill it with as many chunks of this length as fit.
        n_full_packs, remainder = divmod(remaining, capacity // length)
        push_pattern(0, (), length, capacity // length, n_full_packs)
        push_pattern(0, (), length, remainder, 1)
    return sorted((pattern for _, pattern in heap), reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row with the chunk rank range and position of each pattern's runs."""
    ranks, sequence_id = Counter(), 0
    for runs, count in patterns:
        offset = 0
        for length, n_chunks in runs:
            first_rank, ranks[length] = ranks[length], ranks[length] + n_chunks * count
            yield length, first_rank, ranks[length], n_chunks, sequence_id, offset
            offset += length * n_chunks
        sequence_id += count

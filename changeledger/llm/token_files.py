"""Store a corpus as one stream of token ids, in document order, in Huffman-coded binary shards.

All shards use the same Huffman code, built from corpus-wide token frequencies. Each shard is
self-contained and holds only complete documents. All numbers are little-endian:

| Section | Content |
| --- | --- |
| Header | `HUFFIDS1`; global token offset (8 bytes); document count, vocabulary size, block size (4 each) |
| Documents | Document ids, then token counts (8 bytes each), then null flags for the ids (1 each) |
| Code | The code length of each token id in the vocabulary (1 byte each) |
| Checkpoints | The bit offset of each block in the payload (8 bytes each) |
| Payload | The Huffman codes, most significant bit first |
| Trailer | The CRC-32 of all the above (4 bytes) and a line feed |
"""

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.batches import (
    rebatch_by_bytes,
    from_binary,
    sizes_to_offsets,
    to_binary,
)
from changeledger.llm.huffman import HuffmanCode, compute_code_lengths
from changeledger.llm.ordering import Ranges
from changeledger.llm.tables import sanitize_text
from changeledger.llm.tokens import Encoder
from changeledger.runtime import materialize, scratch_scope

MAX_CODE_BITS = 20
BLOCK_IDS = 1024
SHARD_IDS = 4 << 20

_MAGIC = b"HUFFIDS1"
_HEADER, _TRAILER = "<8sqIII", "<Ic"
_BLOCKS_PER_BATCH = 64


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the shards to the new directory `path`.

    Documents are sorted by `doc_id`, nulls first, with ties broken by content. Every row is treated
    as a document, null or empty text yields only `end_id`, and other columns are ignored. A shard
    rolls over at the first document boundary at or after `shard_ids` tokens. Empty input produces a
    directory with no shards.
    """
    sc = docs.sparkSession.sparkContext
    with scratch_scope():
        tokens = materialize(
            _tokenize_documents(docs, encoder, end_id), compression="zstd"
        )
        counts = _count_token_ids(
            tokens, encoder.dtype, max(encoder.vocabulary_size, end_id + 1)
        )
        code_lengths = sc.broadcast(compute_code_lengths(counts, max_code_bits))

        ranges = Ranges.of(tokens, "doc_id")
        tokens = tokens.withColumn("range", ranges.number(F.col("doc_id")))
        range_sizes = dict(tokens.groupBy("range").sum("n_tokens").collect())
        offsets = sizes_to_offsets([range_sizes.get(i, 0) for i in range(len(ranges))])
        dtype = encoder.dtype

        def encode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(code_lengths.value)
            tokens_written = 0
            for batch in _rebatch_by_tokens(batches, shard_ids):
                ids, _ = from_binary(batch["ids"], dtype)
                start = int(offsets[batch["range"][0].as_py()]) + tokens_written
                yield pa.record_batch(
                    {"shard": [_serialize(batch, ids, start, code, block_ids)]}
                )
                tokens_written += len(ids)

        shards = (
            tokens.repartitionById(len(ranges), "range")
            .sortWithinPartitions("doc_id", "ids")
            .mapInArrow(encode_shards, "shard binary")
        )
        # The text sink writes bytes unchanged and appends the trailer's line feed. It also uses
        # Spark's commit protocol, which works on any file system and handles task retries.
        shards.select(F.col("shard").cast("string")).write.options(
            maxRecordsPerFile=1, compression="none"
        ).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shards into one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit
    integers. A corrupt shard fails the job.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            Shard(content.as_py()) for batch in batches for content in batch["content"]
        ):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard.doc_ids, mask=shard.lacks_id),
                    "start": shard.start + sizes_to_offsets(shard.n_tokens)[:-1],
                    "n_tokens": shard.n_tokens,
                    "ids": to_binary(
                        shard.ids().astype("<u4", copy=False), shard.n_tokens
                    ),
                }
            )

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
    return files.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """A parsed shard file. Gives training data loaders random access to tokens without Spark."""

    def __init__(self, content: bytes):
        body = memoryview(content)[: -struct.calcsize(_TRAILER)]
        if not content.startswith(_MAGIC) or content[len(body) :] != _build_trailer(
            body
        ):
            raise ValueError("not a token shard, or a damaged one")
        _, self.start, n_docs, vocabulary_size, self.block_ids = struct.unpack_from(
            _HEADER, body
        )
        self._payload = body[struct.calcsize(_HEADER) :]
        self.doc_ids = self._take("<i8", n_docs)
        self.n_tokens = self._take("<i8", n_docs)
        self.lacks_id = self._take("?", n_docs)
        self.code = HuffmanCode(self._take("u1", vocabulary_size))
        self._checkpoints = self._take("<i8", -(-len(self) // self.block_ids))

    def __len__(self) -> int:
        return int(self.n_tokens.sum())

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return this shard's token ids in [`start`, `stop`), decoding only the blocks needed."""
        start, stop, _ = slice(start, stop).indices(len(self))
        first_block, offset = divmod(start, self.block_ids)
        checkpoints = self._checkpoints[first_block : -(-stop // self.block_ids)]
        blocks = self.code.decode(self._payload, checkpoints, self.block_ids)
        return blocks.ravel()[offset : offset + max(stop - start, 0)]

    def _take(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._payload, dtype, count).copy()
        self._payload = self._payload[values.nbytes :]
        return values


def _serialize(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    start: int,
    code: HuffmanCode,
    block_ids: int,
) -> bytes:
    payload = bytearray()
    checkpoints = []
    step = _BLOCKS_PER_BATCH * block_ids
    for offset in range(0, len(ids), step):
        encoded, bit_offsets = code.encode(ids[offset : offset + step], block_ids)
        checkpoints.append(bit_offsets + 8 * len(payload))
        payload += encoded
    body = b"".join(
        [
            struct.pack(
                _HEADER, _MAGIC, start, len(batch), len(code.lengths), block_ids
            ),
            batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
            batch["n_tokens"].to_numpy().astype("<i8"),
            batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            code.lengths,
            np.concatenate(checkpoints).astype("<i8"),
            payload,
        ]
    )
    return body + _build_trailer(body)[:-1]


def _build_trailer(body: bytes) -> bytes:
    return struct.pack(_TRAILER, crc32(body), b"\n")


def _tokenize_documents(docs: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids, token_counts = broadcast_encoder.value.encode(batch["text"], end_id)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "ids": to_binary(ids, token_counts),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary")


def _count_token_ids(
    tokens: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count each token id across all documents. Tasks pre-aggregate to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocabulary_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the first document boundary at or after `target_tokens`."""
    buffered, remaining = [], target_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(int(np.searchsorted(end_offsets, remaining)) + 1, len(batch))
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - end_offsets[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], target_tokens
    if buffered:
        yield pa.concat_batches(buffered)

"""Tests for tokenization, sequence packing and token files."""

import heapq
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from changeledger.llm.huffman import HuffmanCode, compute_code_lengths
from changeledger.llm.jobs import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    run_packing,
    run_token_files,
)
from changeledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    shortest_pack_first,
)
from changeledger.llm.tables import read_table
from changeledger.llm.token_files import Shard, read_token_files, write_token_files
from changeledger.llm.tokens import Encoder, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

FRAGMENTS = [
    *"aabZ  \n\n\t\r,.!?;:'\"(%1-|éÉß×÷Σİ世😀\u0301\u00a0\u2028\x1c\x85",
    *("'s", "'ll", " word", "<|endoftext|>"),
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, FILE_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_word_splitting_preserves_token_ids(name, texts):
    ids, sizes = encoder(name).encode(pa.array(texts), 0)
    expected = [reference_token_ids(name, text, 0) for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_splitting_is_skipped_for_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    ids, _ = Encoder(path).encode(pa.array(["one, two.three"]), 0)
    assert ids.tolist() == [*tokenizer.encode("one, two.three").ids, 0]


def test_trailing_spaces_are_not_split_at_text_boundary(tmp_path):
    space = "\u0120"
    tokenizer = Tokenizer(
        models.BPE({"a": 1, space: 2, 2 * space: 3}, [(space, space)])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "spaces.json"))
    assert Encoder(path).encode(pa.array(["a  ", "a"]), 0)[0].tolist() == [
        1,
        3,
        0,
        1,
        0,
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    text = pa.array(["a<|endoftext|>"])
    plain_encoder = Encoder(tokenizer_path(PACKING_TOKENIZER), True)
    assert 50256 in encoder(PACKING_TOKENIZER).encode(text, 0)[0]
    assert 50256 not in plain_encoder.encode(text, 0)[0]


def test_chunks_are_assigned_to_packs_with_most_remaining_capacity():
    assert shortest_pack_first({7: 2, 6: 1, 3: 2, 1: 1}, 10) == [
        (((7, 1), (3, 1)), 1),
        (((7, 1), (1, 1)), 1),
        (((6, 1), (3, 1)), 1),
    ]
    assert shortest_pack_first({3: 10**12 + 1}, 10) == [
        (((3, 3),), 10**12 // 3),
        (((3, 2),), 1),
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)))
def test_packing_preserves_histogram_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for runs, count in patterns:
        assert sum(length * num_chunks for length, num_chunks in runs) <= 64
        packed_counts.update(
            {length: num_chunks * count for length, num_chunks in runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(8)
    packing_encoder = Encoder(tokenizer_path(PACKING_TOKENIZER))
    rows = [
        *((i, random_text(rng, rng.randint(1, 90))) for i in range(200)),
        *edge_case_rows(),
    ]
    chunks = chunk_documents(documents(spark, rows), packing_encoder, 0, capacity=64)
    packed = pack_chunks(
        chunks.withColumns({"offset": F.lit("stale"), "rank": F.lit("extra")}), 64
    )
    packed_rows = packed.orderBy("offset").collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(PACKING_TOKENIZER, text, 0)
        for start in range(0, len(ids), 64):
            chunk_ids = np.array(ids[start : start + 64], "<u4")
            chunk_bytes = bytes(chunk_ids.astype("<u2"))
            expected[
                doc_id, start, len(chunk_ids), crc32(chunk_ids), len(ids), chunk_bytes
            ] += 1
    assert Counter(chunk[:6] for chunk in packed_rows) == expected

    sequences = defaultdict(bytes)
    for chunk in packed_rows:
        assert (chunk.offset, chunk.rank) == (
            len(sequences[chunk.sequence_id]) // 2,
            "extra",
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assembled = assemble_sequences(packed, packing_encoder.dtype, pad_id=0, capacity=64)
    padded = [
        (sequence_id, ids.ljust(128, b"\0")) for sequence_id, ids in sequences.items()
    ]
    assert_same_rows(assembled.select("sequence_id", "ids"), padded)


def test_sample_data_packs_with_low_padding_overhead(spark, data_root):
    packed = run_packing(spark, f"{data_root}/sf0.01")
    num_tokens, num_sequences = packed.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens / (1024 * num_sequences) > 0.98


def test_code_lengths_are_optimal_within_length_limit():
    counts = np.array([1, 0, 1, 2, 5, 13, 40])
    for limit in (3, 4, 5):
        candidates = product(range(1, limit + 1), repeat=6)
        min_cost = min(
            counts[counts > 0] @ c for c in candidates if sum(0.5**n for n in c) <= 1
        )
        lengths = compute_code_lengths(counts, limit)
        assert (counts @ lengths, lengths[1]) == (
            min_cost,
            0,
        ) and lengths.max() <= limit
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 2)


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 1000, 500)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 24) == cost


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 39), min_size=1), st.integers(1, 9), st.integers(6, 20))
def test_blocks_decode_independently(ids, block_size, limit):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), limit))
    payload, checkpoints = code.encode(np.array(ids), block_size)
    reversed_blocks = code.decode(payload, checkpoints[::-1], block_size)
    assert reversed_blocks[::-1].ravel()[: len(ids)].tolist() == ids


def test_token_files_contain_all_tokens_in_document_order(spark, tmp_path):
    rng = random.Random(9)
    shard_dir = tmp_path / "shards"
    rows = [
        *((i * 7 % 301, random_text(rng, rng.randint(1, 90))) for i in range(300)),
        *edge_case_rows(),
    ]
    file_encoder = Encoder(tokenizer_path(FILE_TOKENIZER))
    write_token_files(
        documents(spark, rows),
        str(shard_dir),
        file_encoder,
        2,
        block_ids=16,
        shard_ids=2000,
    )

    stored = read_token_files(spark, str(shard_dir)).orderBy("start").collect()
    expected = [
        (row[0], np.array(reference_token_ids(FILE_TOKENIZER, row[1], 2), "<u4"))
        for row in rows
    ]
    assert Counter(row[::3] for row in stored) == Counter(
        (i, bytes(ids)) for i, ids in expected
    )
    sorted_doc_ids = [None, None, *sorted(i for i, _ in expected if i is not None)]
    assert [row.doc_id for row in stored] == sorted_doc_ids
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]

    files = [file.read_bytes() for file in sorted(shard_dir.glob("part-*"))]
    shards = list(map(Shard, files))
    token_bytes = b"".join(row.ids for row in stored)
    assert (
        len(shards) > 8
        and b"".join(bytes(shard.ids()) for shard in shards) == token_bytes
    )
    assert shards[0].ids(37, 1100).tolist() == shards[0].ids()[37:1100].tolist()
    # Flip one bit to simulate a corrupted shard.
    with pytest.raises(ValueError, match="damaged"):
        Shard(files[0][:-9] + bytes([files[0][-9] ^ 1]) + files[0][-8:])


def test_sample_data_round_trips_through_token_files(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = []
    start = 0
    for doc in read_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(reference_token_ids(FILE_TOKENIZER, doc.text, 2), "<u4")
        expected.append((doc.doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_same_rows(run_token_files(spark, data_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_files_and_packing_handle_empty_input_and_null_text(
    spark, tmp_path, rows
):
    docs = documents(spark, rows)
    file_encoder = Encoder(tokenizer_path(FILE_TOKENIZER))
    write_token_files(docs, f"{tmp_path}/shards", file_encoder, 2)
    stored = read_token_files(spark, f"{tmp_path}/shards")
    assert_same_rows(stored, [(1, 0, 1, b"\2\0\0\0")] * len(rows))
    assert pack_chunks(chunk_documents(docs, file_encoder, 0)).count() == len(rows)

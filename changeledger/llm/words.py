"""Batch tokenization and hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changeledger.llm.batches import from_binary, sizes_to_offsets, to_binary

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """A batch's words in order, dictionary-encoded so each `distinct` word is processed once."""

    distinct: pa.Array
    index: np.ndarray
    """Each word's index into `distinct`."""
    text: np.ndarray
    """The index of the text containing each word."""


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    is_word = word_idx != pc.index(encoded.dictionary, "").as_py()
    return Words(encoded.dictionary, word_idx[is_word], text_idx[is_word])


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing each run of capitals, other letters or digits to one symbol."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (b"AZA", b"aza", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    data, sizes = from_binary(words, np.uint8)
    data = char_classes[data]
    offsets = sizes_to_offsets(sizes)
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = (data[1:] != data[:-1]) | ~np.isin(data[1:], list(b"Aa0"))
    keep_mask[offsets] = True
    shapes = to_binary(
        data[keep_mask[:-1]], np.diff(sizes_to_offsets(keep_mask)[offsets])
    ).dictionary_encode()
    return combine_hashes(hash_strings(shapes.dictionary))[shapes.indices.to_numpy()]


def combine_hashes(*hashes: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    mixed = hashes[0].copy()
    for next_hash in hashes[1:]:
        mixed *= _GOLDEN_GAMMA
        mixed += next_hash
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))

"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from changeledger.llm.batches import from_binary, sizes_to_offsets, to_binary

TOKENIZER_DIR = "TOKENIZER_DIR"

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40

# Text is split between a letter and one of these. Characters used in special tokens are excluded.
_WORD_DELIMITERS = " \t\r\n,.;:!?\"'()*#$%&@=+-"
_PROBE_TEXT = (
    "It's a  b\n\nc \n d, e. f!? g:\th; 12 3i j'll camelCase Stra\u00dfe "
    "\u00a0 k\u0301 l\u00e9 m \u4e16 N\u03a3 o...p \r\n"
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR], name)


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    BPE tokenizers never merge across words, and most words recur, so texts are split into words and
    only cache misses are tokenized. If splitting changes the ids of a probe text that includes the
    special tokens, the encoder falls back to tokenizing full texts.

    A special token that appears literally in a text is encoded as its special id (the library's
    default) unless `plain_special_tokens` is set.
    """

    def __init__(self, path: str, plain_special_tokens: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_special_tokens = plain_special_tokens
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size: int = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._spelling = _spelling(self._tokenizer)
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(f"a {token.content} b{token.content}." for token in special_tokens),
            ]
        )
        self._cuts_words = False
        expected_ids, _ = self.encode(probe, 0)
        self._cuts_words = True
        self._cuts_words = np.array_equal(expected_ids, self.encode(probe, 0)[0])
        del self._tokenizer

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so executors need no file and reuse its bounded cache across tasks."""
        return spark.sparkContext.broadcast(_SelfContainedPickle(self))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of `texts`, each terminated by `end_id`, and per-text counts."""
        data, sizes = from_binary(texts, np.uint8)
        text_offsets = sizes_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[1:-1] = _word_boundary_mask(data)
            # A text's trailing space is not the leading space of the next text's first word.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids, counts = from_binary(
            self._ids_of(words.dictionary).take(words.indices), self.dtype
        )
        token_offsets = sizes_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_special_tokens
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        new_words = distinct_words.filter(is_cache_miss)
        new_ids = self._tokenize(new_words)

        # Frequent words tend to appear early, so a full cache needs no eviction.
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
        )
        free_slots = _MAX_CACHED_WORDS - len(self._known)
        to_cache = (
            values.filter(is_cacheable)[:free_slots] for values in (new_words, new_ids)
        )
        self._known.update(
            zip(*(values.to_numpy(zero_copy_only=False) for values in to_cache))
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        ids, counts = [], []
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            # Letter-only words can skip pre-tokenization, which costs more than the BPE merges.
            if self._cuts_words and self._plain_word.fullmatch(word):
                word_ids = [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                word_ids = tokenizer.encode(word, add_special_tokens=False).ids
            ids += word_ids
            counts.append(len(word_ids))
        return to_binary(np.array(ids, self.dtype), np.array(counts, np.int64))


class _SelfContainedPickle:
    """Unpickles as `value` even where this package is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from a leading space and Latin letters to their pre-tokenized form.

    Only letters that map the same way alone and within a word are included.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer or pre_tokenize("a") != ["a"]:
        return {}
    space = pre_tokenize(" a")[0].removesuffix("a")
    char_map = {
        char: "".join(pre_tokenize(char))
        for char in map(chr, range(0x180))
        if char.isalpha()
    }
    table = {
        c: mapped
        for c, mapped in char_map.items()
        if pre_tokenize(f" a{c}a") == [f"{space}a{mapped}a"]
    }
    return str.maketrans(table | {" ": space})


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of whether the text can be split between each pair of adjacent bytes."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Latin-1 letters have the UTF-8 lead byte C3, shared only by the multiplication and division signs.
    is_letter_end = is_letter.copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(_WORD_DELIMITERS.encode())] = True
    is_boundary = is_letter_end[:-1] & is_delimiter.take(data[1:])
    is_boundary[:-1] |= (data[1:-1] == ord(" ")) & is_letter[2:]
    is_boundary[1:] |= (
        (data[:-2] - np.uint8(ord("!")) < 94)
        & (data[1:-1] == ord("\n"))
        & is_letter[2:]
    )
    return is_boundary

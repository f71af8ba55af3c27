"""Canonical length-limited Huffman coding of token ids, in independently decodable blocks."""

from functools import cached_property

import numpy as np

from changeledger.llm.batches import sizes_to_offsets, find_run_starts

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
LONGEST_POSSIBLE_CODE = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge; unused ids get 0.

    See Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes" (1990).
    """
    used_ids = np.flatnonzero(counts)
    if max_bits > LONGEST_POSSIBLE_CODE or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_masks, weights = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self.max_bits - lengths[self._ids].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = sizes_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self.max_bits)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode `ids` as an MSB-first bitstream and return it with each block's bit offset."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_offsets(lengths)
        # A code spans at most two adjacent 32-bit words. Codes never overlap, so adding acts as OR.
        word_index = offsets[:-1] >> 5
        run_starts = find_run_starts(word_index)
        word_pairs = np.add.reduceat(
            self.codes[ids] >> (offsets[:-1] & 31).view(np.uint64), run_starts
        )
        words = np.zeros((offsets[-1] >> 5) + 2, np.uint32)
        words[word_index[run_starts]] = word_pairs >> np.uint64(32)
        words[word_index[run_starts] + 1] += word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) >> 3],
            offsets[:-1:block_size],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of `block_size` ids per checkpoint.

        Values past the end of a partial block are undefined. Decoding is vectorized across blocks,
        with one table lookup per id.
        """
        padded = b"".join([payload, bytes(block_size * self.max_bits // 8 + 4)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        table = self._table
        bit_pos = checkpoints.astype(np.int64)
        ids = np.empty((block_size, len(bit_pos)), np.uint32)
        for step in range(block_size):
            entry = table[
                windows[bit_pos >> 3] >> (32 - self.max_bits - (bit_pos & 7))
                & len(table) - 1
            ]
            ids[step] = entry >> 5
            bit_pos += entry & 31
        return ids.T

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping the next `max_bits` bits to the decoded id and its code length."""
        entries = np.repeat(self._ids << 5 | self.lengths[self._ids], self._spans)
        return np.pad(entries, (0, (1 << self.max_bits) - len(entries))).astype(
            np.int32
        )

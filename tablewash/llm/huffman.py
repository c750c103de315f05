"""Canonical, length-limited Huffman coding of one block of ids."""

import functools
from dataclasses import dataclass

import numpy as np

from tablewash.llm.batches import is_run_start
from tablewash.llm.tokenizing import ID_TYPE

# A code must fit in four bytes regardless of its bit offset within the first byte.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the code lengths, limited to ``max_bits``, that minimise the total encoded size.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different ids do not fit in codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    leaves = merged = counts[frequency_order].astype(np.int64)
    levels = [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        weights = np.concatenate([leaves, merged[:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        levels.append(order < n)
    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code with the given ``lengths``, assigned in (length, id) order."""

    ids: np.ndarray
    lengths: np.ndarray

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, most significant bit first.

        Returns the encoded bytes and the bit offset of every ``interval``-th id.
        """
        lengths, codes = (table[ids] for table in self._encoding_tables)
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        # Shift each code to its offset in the 32-bit word where it starts; it may span two words.
        shifted = codes >> (offsets & np.uint64(31))
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(is_run_start(offsets >> np.uint64(5)))
        )
        words = np.zeros(len(word_pairs) + 1, ">u4")
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        return words.tobytes()[: (int(ends[-1]) + 7) // 8], offsets[::interval].astype(
            np.int64
        )

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, interval: int, n_ids: int
    ) -> np.ndarray:
        """Decode ``n_ids`` ids starting at the first checkpoint, vectorised across checkpoints."""
        id_table, length_table, width = self._decoding_tables
        padded = bits + bytes(interval * width // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = np.array(checkpoints, np.int64)
        prefixes = np.empty((interval, len(offsets)), np.int32)
        for step in range(interval):
            prefix = (windows[offsets >> 3] >> (32 - width - (offsets & 7))) & (
                (1 << width) - 1
            )
            prefixes[step] = prefix
            offsets += length_table[prefix]
        return id_table[prefixes.T.ravel()[:n_ids]]

    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.lexsort((self.ids, self.lengths))
        return (
            self.ids[order],
            self.lengths[order].astype(np.int64),
            int(self.lengths.max()),
        )

    @functools.cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from id to code length and to code, left-aligned in a 64-bit word."""
        ids, lengths, width = self._in_code_order()
        spans = 1 << (width - lengths)
        length_table, code_table = np.zeros((2, ids.max() + 1), np.uint64)
        length_table[ids], code_table[ids] = lengths, np.cumsum(spans) - spans
        return length_table, code_table << np.uint64(64 - width)

    @functools.cached_property
    def _decoding_tables(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Lookup tables from the next ``width`` bits to the decoded id and its code length."""
        ids, lengths, width = self._in_code_order()
        spans = 1 << (width - lengths)
        return (
            ids.astype(ID_TYPE).repeat(spans),
            lengths.astype(np.uint8).repeat(spans),
            width,
        )

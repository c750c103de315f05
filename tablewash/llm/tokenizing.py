"""Tokenize texts inside Spark tasks, producing the same ids as tokenizing each text whole.

A tokenizer needs a hundred times a text's size in memory, so texts are encoded in batches of
similar byte size, and long texts are chunked. A chunk ends only where whitespace follows
non-whitespace, or where punctuation follows a letter or digit, which also splits Chinese, Japanese
and minified data. Either kind of boundary is used only if a probe shows that the tokenizer already
splits its input there. Other tokenizers receive whole texts.
"""

import functools
import math
import os
import re
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewash.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    chunk_by_weight,
    sliding_uint64,
    iter_rows,
)

ID_TYPE = np.dtype("<u4")
CHUNK_CHARS = 1 << 14

_BATCH_BYTES, _WORD_BATCH_BYTES = 1 << 18, 1 << 21
_REMEMBERED_BYTES = 40 << 20
_HASH_BITS = 23
_WORDS_PER_TEXT = 64
_SEPARATOR = "\x01"
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \t\n\r])")
# ASCII, kana and the first Han block, which are letters or digits in every version of Unicode.
_LETTERS = r"0-9A-Za-z\u3041-\u3093\u30a1-\u30f6\u4e00-\u9fa5"
_BEFORE_SPACE_OR_MARK = re.compile(
    rf"{_BEFORE_SPACE.pattern}|(?<=[{_LETTERS}])(?=[,.;:/、。，])"
)
_PROBE_TEXT = (
    " It's 12 o'clock:\n\n  of the,\tÉté 3 4 ?! \r\n日本 e\u0301 \u0301x\u00a0 y.\nend "
)
_PROBE_TEXT += "x".join(string.punctuation) + " 3.14,1;2:3/4 日本，語。かな、カ.1。x，"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        A relative path is resolved against ``TOKENIZER_DIR``, if set.
        """
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
        if not file.is_file():
            raise ValueError(
                f"no tokenizer at {file}; give its full path or set TOKENIZER_DIR"
            )
        return cls(file.read_bytes(), file.suffix == ".model")


class Encoder:
    """A loaded tokenizer that encodes without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: Vocabulary):
        self.boundary, self.by_word = None, None
        if vocabulary.is_sentencepiece:
            model = SentencePieceProcessor(model_proto=vocabulary.content)
            self._run = functools.partial(model.encode, num_threads=1)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(vocabulary.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._run = functools.partial(
            tokenizer.encode_batch_fast, add_special_tokens=False
        )
        boundaries = (_BEFORE_SPACE_OR_MARK, _BEFORE_SPACE)
        self.boundary = next(
            (b for b in boundaries if _is_split_invariant(tokenizer, b.split)), None
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if _is_split_invariant(
            tokenizer,
            lambda text: _split_normalized_words([text], added_tokens)[0].as_py(),
        ):
            self.by_word = CachingWordEncoder(self._encode_whole, added_tokens)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Count the tokens in each text without building id arrays."""
        counts = np.zeros(len(texts), np.int64)
        for text_indices, chunks in self._batches(texts, _BATCH_BYTES):
            np.add.at(
                counts,
                list(text_indices),
                [len(encoding) for encoding in self._run(list(chunks))],
            )
        return counts

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text as the bytes of an ``ID_TYPE`` array."""
        encode_chunks = self.by_word or self._encode_whole
        encoded_chunks: list[list[bytes]] = [[] for _ in texts]
        batch_bytes = _WORD_BATCH_BYTES if self.by_word else _BATCH_BYTES
        for text_indices, chunks in self._batches(texts, batch_bytes):
            for text_index, ids in zip(text_indices, encode_chunks(chunks)):
                encoded_chunks[text_index].append(ids)
        return [b"".join(ids) for ids in encoded_chunks]

    def _batches(
        self, texts: Sequence[str], batch_bytes: int
    ) -> Iterator[Iterator[tuple]]:
        """Split texts into chunks and return batches of ``(source text indices, chunks)``."""
        chunks = (
            (text_index, chunk)
            for text_index, text in enumerate(texts)
            for chunk in (
                split_at_boundaries(text, self.boundary) if self.boundary else [text]
            )
        )
        return (
            zip(*batch)
            for batch in chunk_by_weight(
                chunks, lambda c: len(c[1].encode()), batch_bytes
            )
        )

    def _encode_whole(self, chunks: Sequence[str]) -> list[bytes]:
        id_lists = (
            getattr(encoding, "ids", encoding) for encoding in self._run(list(chunks))
        )
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]


class CachingWordEncoder:
    """An encoder that caches token ids per word, for tokenizers that ignore whitespace and case.

    In typical text only about one word in twenty is a cache miss. Each hash slot points to the word
    most recently cached under it, and lookups compare the words to detect collisions.
    """

    def __init__(
        self,
        encode: Callable[[Sequence[str]], list[bytes]],
        added_tokens: Sequence[str],
    ):
        self._encode, self._added = encode, added_tokens
        (self._separator_ids,) = encode([_SEPARATOR])
        self._known = pa.record_batch({"word": [""], "ids": [b""]})
        self._rows = np.zeros(1 << _HASH_BITS, np.int32)

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = _split_normalized_words(texts, self._added)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known[: len(self._known) * 3 // 4]
        hashes = _fast_word_hashes(words)
        rows = np.minimum(self._rows[hashes], len(self._known) - 1)
        misses = np.flatnonzero(pc.not_equal(self._known["word"].take(rows), words))
        self._rows[hashes[misses]] = rows[misses] = len(self._known) + np.arange(
            len(misses)
        )
        new_ids = pa.array(
            self._encode_each(words.take(misses).to_pylist()), pa.binary()
        )
        new_entries = pa.record_batch({"word": words.take(misses), "ids": new_ids})
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(rows)

    def _encode_each(self, words: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each word.

        Words are joined with a separator and encoded together, which is much faster. If the result
        cannot be split unambiguously, they are encoded individually instead.
        """
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words[start : start + _WORDS_PER_TEXT]
            (joined_ids,) = self._encode([f" {_SEPARATOR} ".join(batch)])
            parts = joined_ids.split(self._separator_ids) if self._separator_ids else []
            is_valid_split = (
                len(parts) == len(batch)
                and not math.gcd(*map(len, parts)) % ID_TYPE.itemsize
            )
            yield from parts if is_valid_split else self._encode(batch)


@functools.lru_cache(maxsize=1)
def load_encoder(vocabulary: Vocabulary) -> Encoder:
    """Load the encoder, cached per worker process for reuse across tasks."""
    return Encoder(vocabulary)


def encode_rows(
    batches: Batches, vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple]:
    """Yield each row with the text in its last column replaced by token ids plus ``end_id``."""
    encoder = load_encoder(vocabulary)
    end_bytes = struct.pack("<I", end_id)
    for rows in chunk_by_weight(
        iter_rows(batches), lambda row: len(row[-1]) + 64, _WORD_BATCH_BYTES
    ):
        for row, ids in zip(rows, encoder.encode([row[-1] for row in rows])):
            yield *row[:-1], np.frombuffer(ids + end_bytes, ID_TYPE)


def split_at_boundaries(
    text: str, boundary: re.Pattern, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Yield chunks that each end at the first ``boundary`` after ``chunk_chars`` characters."""
    start = 0
    while match := boundary.search(text, start + chunk_chars):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _split_normalized_words(
    texts: Sequence[str], added_tokens: Sequence[str]
) -> pa.ListArray:
    """Lowercase ASCII letters, then split on whitespace and where punctuation follows one of them.

    This could create or break an added token, so texts that may contain one are only split on
    whitespace.
    """
    raw = pa.array(texts, pa.string())
    lowered = pc.ascii_lower(raw)
    normalized = pc.replace_substring_regex(lowered, "([a-z])([!-/:-@])", r"\1 \2")
    for token in pc.ascii_lower(pa.array(added_tokens, pa.string())).to_pylist():
        normalized = pc.if_else(
            pc.match_substring_regex(lowered, re.escape(token)), raw, normalized
        )
    return pc.ascii_split_whitespace(normalized)


def _fast_word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word from its length and its first, middle and last eight bytes."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    tail_offsets = np.maximum(lengths - 8, 0)
    windows = sliding_uint64(words.buffers()[2].to_pybytes())
    excess_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for offset in (0, tail_offsets // 2, tail_offsets):
        hashes ^= (hashes >> np.uint64(32)) ^ (windows[starts + offset] << excess_bits)
        hashes *= HASH_MULTIPLIER
    return hashes >> np.uint64(64 - _HASH_BITS)


def _is_split_invariant(
    tokenizer: Tokenizer, split: Callable[[str], list[str]]
) -> bool:
    """Return whether the probe text yields the same pre-tokens with and without ``split``."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip
        or re.search(r"\s", token.content)
        or len(split(f"x{token.content}")) > 1
        for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize(_PROBE_TEXT) == [
        token for part in split(_PROBE_TEXT) for token in pre_tokenize(part)
    ]

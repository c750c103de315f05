"""Tests for token counting, storage and packing, using the tokenizer library as the reference."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tablewash.llm.huffman import HuffmanCode, compute_code_lengths
from tablewash.llm.packing import assign_to_sequences, attention_cost, pack_sequences
from tablewash.llm.token_counts import count_tokens
from tablewash.llm.token_files import read_tokens, write_tokens
from tablewash.llm.tokenizing import (
    CHUNK_CHARS,
    Encoder,
    Vocabulary,
    load_encoder,
    split_at_boundaries,
)
from tests.llm.support import (
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
    as_multiset,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, session_setting

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x01\x1c\x85\u00a0\u2003\u0301\u0338aAΣİ1.'<=日か,/。，\u3099",
    *("'s", "'LL", "  ", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join))
def test_splitting_at_every_safe_boundary_preserves_token_ids(name, text):
    encoder = load_encoder(Vocabulary.read(name))
    chunks = list(split_at_boundaries(text, encoder.boundary, chunk_chars=1))
    assert "".join(chunks) == text
    assert unpack_ids(b"".join(encoder.encode(chunks))) == reference_token_ids(
        name, text
    )
    assert unpack_ids(encoder.encode([text])[0]) == reference_token_ids(name, text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("unit", ["日本語の文章です。", '{"id":17,"x":[3.25,"a/b"]},'])
def test_long_texts_without_spaces_are_split_at_punctuation(name, unit):
    encoder = load_encoder(Vocabulary.read(name))
    text = unit * 5000
    assert max(
        map(len, split_at_boundaries(text, encoder.boundary))
    ) <= CHUNK_CHARS + len(unit)
    assert unpack_ids(encoder.encode([text])[0]) == reference_token_ids(name, text)
    assert encoder.count([text]).tolist() == [len(reference_token_ids(name, text))]


def test_added_token_is_not_split_at_punctuation():
    tokenizer = Tokenizer.from_str(library_tokenizer(BYTES).to_str())
    tokenizer.add_tokens(["<tool:call>"])
    encoder = Encoder(Vocabulary(tokenizer.to_str().encode(), is_sentencepiece=False))
    assert list(split_at_boundaries("a <tool:call>", encoder.boundary, 1)) == [
        "a",
        " <tool:call>",
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("tablewash.llm.tokenizing._REMEMBERED_BYTES", 1000)
    encoder = Encoder(Vocabulary.read(WORDS))
    assert encoder.by_word
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert unpack_ids(encoder.encode([text])[0]) == reference_token_ids(WORDS, text)


def test_chunking_is_disabled_when_it_would_change_tokenization():
    tokenizer = Tokenizer.from_str(library_tokenizer(BYTES).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(Vocabulary(tokenizer.to_str().encode(), is_sentencepiece=False))
    text = "word\n" * 9000
    assert not encoder.boundary and not encoder.by_word
    assert encoder.count([text]).tolist() == [len(tokenizer.encode(text).ids)]


def test_token_counts_match_library_without_shuffle(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())), BYTES, limit=3
    )
    expected = [
        (key, len((text or "").encode()), n, n > 3, "mine")
        for key, text, *_ in edge_case_rows()
        for n in [len(reference_token_ids(BYTES, text))]
    ]
    actual_df = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "row")
    assert as_multiset(actual_df.collect()) == as_multiset(expected)
    assert any(row[2] == 3 for row in expected) and "Exchange" not in get_physical_plan(
        counts_df
    )


def test_count_tokens_supports_sentencepiece_models(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in count_tokens(documents(spark, edge_case_rows()[:8]), path).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_missing_tokenizer_fails_fast(spark):
    with pytest.raises(ValueError, match="no tokenizer"):
        count_tokens(documents(spark, []), "absent.json")


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 55, 2, 8, 21, 3])
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        counts @ candidate
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert (
        lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
        and counts @ lengths == min_cost
    )


def test_raises_when_token_ids_exceed_code_space():
    with pytest.raises(ValueError, match="do not fit"):
        compute_code_lengths(np.ones(9, int), max_bits=3)


def test_codes_are_canonical():
    code = HuffmanCode(ids=np.array([5, 6, 7, 9]), lengths=np.array([2, 1, 3, 3]))
    bits, checkpoints = code.encode(np.array([6, 5, 7, 9, 6]), interval=2)
    assert f"{int.from_bytes(bits):016b}" == "0" + "10" + "110" + "111" + "0" + "000000"
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize("max_bits", [9, 24])
def test_decoding_can_begin_at_any_checkpoint(max_bits):
    ids = np.random.default_rng(1).integers(0, 300, 5000)
    code = HuffmanCode(
        np.arange(300),
        compute_code_lengths(2 ** np.minimum(np.arange(300), 40), max_bits),
    )
    bits, checkpoints = code.encode(ids, interval=64)
    assert code.lengths.max() == max_bits
    assert code.decode(bits, checkpoints, 64, len(ids)).tolist() == ids.tolist()
    assert (
        code.decode(bits, checkpoints[17:18], 64, 64).tolist()
        == ids[17 * 64 :][:64].tolist()
    )


def test_token_files_round_trip_in_key_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()[::-1]))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        output_dir = write_tokens(
            docs, WORDS, 2, str(tmp_path), max_code_bits=12, block_tokens=700
        )
    stored = read_tokens(spark, output_dir).orderBy("start").collect()

    expected = [
        (key, *reference_token_ids(WORDS, text), 2)
        for key, text, *_ in edge_case_rows()
    ]
    assert as_multiset(
        (row.doc_id, *unpack_ids(row.token_ids)) for row in stored
    ) == as_multiset(expected)
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([r.n_tokens for r in stored[:-1]]),
    ]
    keys = [row.doc_id for row in stored]
    assert keys == sorted(keys, key=lambda key: (key is None, key or 0))
    files = sorted((tmp_path / "tokens" / "blocks.parquet").glob("*.parquet"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert (
        len(files) > 1 and [key for block in blocks for key in block["doc_ids"]] == keys
    )
    assert sum(len(block["bits"]) for block in blocks) < sum(
        row.n_tokens for row in stored
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs, WORDS, 2, str(tmp_path))


def test_corpus_with_only_eos_tokens_round_trips(spark):
    output_dir = write_tokens(
        documents(spark, [(1, ""), (2, None)]), WORDS, end_id=70_000
    )
    stored = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [(r.doc_id, unpack_ids(r.token_ids)) for r in stored] == [
        (1, [70_000]),
        (2, [70_000]),
    ]


def test_assigns_documents_to_lowest_cost_sequence_with_capacity():
    # Balancing by attention cost assigns the last two documents to sequence 1; balancing by
    # token count would assign the 2-token document to sequence 0.
    pieces = assign_to_sequences([12, 7, 6, 2, 1], capacity=16, hidden_size=1)
    assert [(p.sequence, p.offset, p.length) for p in pieces] == [
        (0, 0, 12),
        (1, 0, 7),
        (1, 7, 6),
        (1, 13, 2),
        (1, 15, 1),
    ]


def test_max_sequence_cost_is_near_lower_bound():
    rng = random.Random(2)
    lengths = [min(2000, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(2000)]
    balanced_costs = defaultdict(float)
    sequential_costs = defaultdict(float)
    for piece in assign_to_sequences(lengths, 4096, 512):
        balanced_costs[piece.sequence] += attention_cost(piece.length, 512)
    for length, end in zip(lengths, itertools.accumulate(lengths)):
        tail = min(length, end % 4096)
        sequential_costs[end // 4096] += attention_cost(tail, 512)
        sequential_costs[(end - length) // 4096] += attention_cost(length - tail, 512)
    lower_bound = attention_cost(max(lengths), 512) + 4096 - max(lengths)
    assert (
        max(balanced_costs.values())
        < 1.03 * lower_bound
        < max(sequential_costs.values())
    )


def test_packing_includes_each_token_once_with_bounded_padding(spark):
    def pack_and_collect(docs):
        return pack_sequences(
            docs, WORDS, 2, capacity=512, shard_bytes=150_000
        ).collect()

    pieces = pack_and_collect(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id, piece.copy, piece.doc_tokens]
        assert piece.start == len(ids)
        ids += unpack_ids(piece.token_ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    expected = [
        (key, *reference_token_ids(WORDS, text), 2)
        for key, text, *_ in edge_case_rows()
    ]
    assert as_multiset(
        (key[0], *ids) for key, ids in ids_by_doc.items()
    ) == as_multiset(expected)
    assert (
        max(sequence_lengths.values()) == 512
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 512) + 2
    )
    assert as_multiset(
        pack_and_collect(documents(spark, edge_case_rows()[::-1], 1))
    ) == as_multiset(pieces)


def test_duplicate_rows_are_numbered_and_distributed_across_shards(spark):
    docs = documents(spark, [(1, "a b c d e f g")] * 200)
    pieces = pack_sequences(docs, WORDS, 2, capacity=16, shard_bytes=400).collect()
    assert sorted(piece.copy for piece in pieces) == list(range(200))
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 200
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 200 / 3


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, BYTES).collect() == []
    assert read_tokens(spark, write_tokens(empty_df, WORDS, 2)).collect() == []
    assert pack_sequences(empty_df, WORDS, 2).collect() == []

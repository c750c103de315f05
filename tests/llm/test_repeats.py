"""Tests for suffix arrays and repeated span detection against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.llm import repeats
from tablewash.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    repeated_byte_masks,
    as_multiset,
    with_conflicting_columns,
)


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return tuple(zip(boundaries[::2], boundaries[1::2]))


def assert_finds_all_repeats(docs, rows, window, **options):
    spans_df = repeats.find_repeated_spans(docs, window, **options)
    actual = spans_df.select(
        "doc_id", "spans", repeats.bytes_outside_spans("text", "spans")
    ).collect()
    expected = [
        (
            row[0],
            mask_to_spans(mask),
            np.frombuffer((row[1] or "").encode(), np.uint8)[~mask].tobytes(),
        )
        for row, mask in zip(
            rows, repeated_byte_masks([row[1] for row in rows], window)
        )
    ]
    assert as_multiset(
        (key, tuple(map(tuple, spans)), remaining) for key, spans, remaining in actual
    ) == as_multiset(expected)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_naive_sort(pattern, n_repeats):
    symbols = [*pattern * n_repeats, 0]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, plcp = compute_permuted_lcp(text, suffix_array)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        length = next(
            n for n in range(len(text)) if text[start + n] != text[prev_start + n]
        )
        assert (predecessors[start], plcp[start]) == (prev_start, length)


@pytest.mark.parametrize(
    "data", [generate_text(1, 25_000).encode(), b"a" * 5000, b"abc" * 2000]
)
def test_segments_cover_each_window_once_with_bounded_size_and_count(data):
    segments = repeats.split_into_segments(data, window=200, slack=150)
    starts = [
        offset
        for start, length, *_ in segments
        for offset in range(start, start + length - 199)
    ]
    assert starts == list(range(len(data) - 199))
    assert (
        max(length for _, length, *_ in segments) <= 500
        and len(segments) < len(data) / 50
    )


def test_finds_repeats_in_edge_cases_and_injected_passages(spark):
    passage = generate_text("passage", 60)
    exact = generate_text("exact", 60)[:200]
    too_short = generate_text("short", 60)[:199]
    split_passage = generate_text("halves", 60)[:300]
    rows = [
        *edge_case_rows(),
        *(
            (100 + i, f"{generate_text(-i, 40)} {passage} {generate_text(-i - 9, 30)}")
            for i in range(1, 4)
        ),
        (110, f"1{exact}2 and, within the same text, 3{exact}4"),
        (111, f"1{too_short}2{too_short}3"),
        (112, split_passage[:150]),
        (113, split_passage[150:]),
        (114, split_passage),
    ]
    assert_finds_all_repeats(
        with_conflicting_columns(documents(spark, rows)), rows, 200
    )


@pytest.mark.parametrize("window", [1, 12])
def test_finds_repeats_in_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(90))) + chr(65 + i))
        for i in range(30)
    ]
    assert_finds_all_repeats(documents(spark, rows), rows, window)


def test_skewed_anchors_are_split_without_missing_repeats(
    spark, no_broadcast, monkeypatch
):
    slack_values = []
    original_fn = repeats._repeated_ranges
    monkeypatch.setattr(
        repeats,
        "_repeated_ranges",
        lambda *args: slack_values.append(args[2]) or original_fn(*args),
    )
    rng = random.Random(3)
    common = generate_text("common", 12)

    def generate_noise():
        return "".join(rng.choices("xyz", k=20))

    rows = [
        (i, generate_noise() + common[: rng.choice([45, 48, 70])] + generate_noise())
        for i in range(80)
    ]
    rows += rows[:3]
    assert_finds_all_repeats(documents(spark, rows), rows, 48, shard_bytes=150)
    assert slack_values == [36, 2, 0]


def test_removal_respects_utf8_boundaries_and_preserves_clean_rows(spark):
    shared = "0123456789"
    # Both accented characters have the same UTF-8 leading byte, so the repeat ends mid-character.
    rows = [
        (1, f"a{shared}éb"),
        (2, f"c{shared}èd"),
        (3, shared),
        (4, "clean"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = repeats.remove_repeated_spans(docs, min_bytes=10, length="n_chars")
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(
        cleaned_df.select("doc_id", "text", "n_chars", "spans").collect()
    ) == [
        (1, "ab", 2, "mine"),
        (2, "cd", 2, "mine"),
        (4, "clean", 5, "mine"),
        (5, None, None, "mine"),
        (6, "", 0, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeated_spans(documents(spark, [])).collect() == []

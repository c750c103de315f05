"""Tests for divergence-based quality rules and the quality classifier, using synthetic text."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm.classifier import fit_quality_model
from tablewash.llm.divergence import (
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from tablewash.llm.factorization import FactorizationMachine, fit_factorization_machine
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    as_multiset,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_dataframe, get_physical_plan

TEXT_CORRUPTIONS = {
    "shouting": str.upper,
    "symbols": lambda text: text.replace(" ", "### "),
    "numbers": lambda text: " ".join(
        f"{word} {i}071" for i, word in enumerate(text.split())
    ),
    "keywords": lambda text: " ".join(word for word in text.split() if len(word) > 4),
}


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, generate_text(i, 400, lang), lang)
        for i in range(20)
        for lang in ("en", "de")
    ]
    spam = [(i, "BUY now now " * 100, "en") for i in range(10)]
    return fit_references(documents(spark, rows + spam))


def test_metrics_match_reference_implementation(spark):
    half_repeated = " ".join([*map(str, range(50)), *["a b c d e"] * 10])
    rows = [
        *edge_case_rows(),
        (100, half_repeated),
        (101, half_repeated + " a"),
        (102, "x<y> #1 *$%&| !\r\nx\n\nx\r\nx"),
        *((103 + n, " ".join(map(str, range(n)))) for n in (2, 3, 49, 50)),
    ]
    evaluated_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = evaluated_df.select("doc_id", *metric_cols, "kept", "language").collect()
    assert as_multiset(row[:7] for row in actual) == as_multiset(
        (r[0], *compute_reference_metrics(r[1])) for r in rows
    )
    assert (
        not any(row.kept and row.base_failed for row in actual)
        and actual[0].language == "mine"
    )


def test_filter_drops_low_quality_text_and_keeps_prose_across_languages(
    spark, references
):
    valid_rows = [
        (generate_text(n, n, lang), label)
        for n in (50, 80, 200, 3000)
        for lang, label in [
            ("en", "en"),
            ("de", "de"),
            ("de", None),
            ("en", "unheard of"),
        ]
    ]
    invalid_rows = [
        (corrupt(generate_text(0, 600)), "en") for corrupt in TEXT_CORRUPTIONS.values()
    ] + [(generate_text(0, 600, "de"), "en")]
    docs = with_conflicting_columns(
        documents(spark, [(i, *row) for i, row in enumerate(valid_rows + invalid_rows)])
    )
    filtered_df = filter_by_quality(docs, references)
    assert sorted(filtered_df.collect()) == sorted(docs.collect())[: len(valid_rows)]
    assert not any(
        name in get_physical_plan(filtered_df)
        for name in ("Python", "Arrow", "hashpartitioning")
    )


def test_common_word_check_requires_minimum_word_count(spark, references):
    words = TEXT_CORRUPTIONS["keywords"](generate_text(0, 200)).split()
    docs = documents(spark, [(n, " ".join(words[:n])) for n in (79, 80)])
    filtered_df = filter_by_quality(
        docs, references, QualityRules(word_noise_multiple=0)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [79]


def test_short_menu_is_dropped_when_both_histograms_diverge(spark, references):
    menu = " | ".join(
        word[:6]
        for word in TEXT_CORRUPTIONS["keywords"](generate_text(0, 60)).split()[:30]
    )
    with_numbers = generate_text(0, 80) + " 0123456789" * 8
    docs = documents(spark, [(1, menu), (2, with_numbers)])
    assert filter_by_quality(docs, references, QualityRules(joint_share=1)).count() == 2
    assert [row.doc_id for row in filter_by_quality(docs, references).collect()] == [2]


def test_reference_excludes_spam_when_one_third_of_documents_are_spam(references):
    words = {row.language: row.reference.words for row in references.collect()}
    assert set("the of and to a in is it".split()) <= set(words["en"])
    assert not {"BUY", "now", "der"} & set(words["en"])


def test_common_words_have_no_length_limit(spark):
    rows = [
        (i, generate_text(i, 400).replace(" the ", " notwithstanding "))
        for i in range(10)
    ]
    assert (
        "notwithstanding"
        in fit_references(documents(spark, rows)).first().reference.words
    )


@pytest.mark.parametrize("rules", [QualityRules(), QualityRules(min_words=30)])
def test_documents_at_min_words_contribute_to_reference(spark, rules):
    docs = documents(spark, [(i, generate_text(i, rules.min_words)) for i in range(10)])
    results = evaluate_quality(docs, rules=rules).collect()
    assert [row.kept and row.word_distance is not None for row in results] == [
        True
    ] * 10


def test_unknown_language_uses_nearest_reference_by_both_histograms(spark, references):
    keywords = TEXT_CORRUPTIONS["keywords"](generate_text(0, 900))
    menu = " | ".join(word[:6] for word in keywords.split()[:39])
    cases = {keywords: False, keywords.upper(): False, menu: False}
    cases |= {generate_text(1, 300): True, generate_text(1, 300, "de"): True}
    docs = documents(
        spark, [(0, text, label) for text in cases for label in ("xx", None)]
    )
    results = evaluate_quality(docs, references).collect()
    assert [row.kept for row in results] == [cases[row.text] for row in results]
    assert len(results) == 10 and all(row.word_distance is not None for row in results)


def test_least_frequent_language_can_be_nearest_reference(spark):
    rows = [(i, generate_text(i, 200), f"en-{n}") for i in range(11) for n in range(20)]
    rows += [(i, generate_text(i, 200, "de"), "de") for i in range(10)]
    rows += [(-1, generate_text(50, 600, "de"), label) for label in ("de", None)]
    evaluated_df = evaluate_quality(documents(spark, rows)).filter("doc_id = -1")
    first, second = evaluated_df.select(
        "kept", "class_distance", "word_distance"
    ).collect()
    assert first == second and first.kept


def test_keyword_list_is_rejected_in_mixed_language_corpus(spark):
    rows = [(i, generate_text(i, 120), "en") for i in range(10)]
    for label in (None, "mixed"):
        rows += [
            (i, generate_text(i, 120, lang), label)
            for i in range(10)
            for lang in ("en", "de")
        ]
    rows.append((-1, TEXT_CORRUPTIONS["keywords"](generate_text(0, 900)), None))
    assert (
        not evaluate_quality(documents(spark, rows)).filter("doc_id = -1").first().kept
    )


def test_unlabeled_corpus_is_used_as_its_own_reference(spark):
    rows = [(i, generate_text(i, 300), None) for i in range(12)]
    docs = documents(
        spark, [*rows, (-1, TEXT_CORRUPTIONS["keywords"](generate_text(0, 900)), None)]
    )
    assert sorted(row.doc_id for row in filter_by_quality(docs).collect()) == list(
        range(12)
    )


def test_falls_back_to_count_rules_without_references(spark):
    result = evaluate_quality(documents(spark, [(1, generate_text(1, 200))])).first()
    assert (result.kept, result.class_distance, result.word_distance) == (
        True,
        None,
        None,
    )


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(distances_df.first()) == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
    ]


def test_factorization_machine_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.normal(0, 0.3, (4, 9)))
    features = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    terms = (model.parameters[:, features] * values).T
    log_odds = terms[:, 0].sum() + sum(
        a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
    )
    assert model.probabilities([(features, values)]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_factorization_machine_learns_xor():
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    labels = np.array([0, 1, 1, 0])
    model = fit_factorization_machine(rows, labels, np.zeros(4), rank=2, n_steps=400)
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_model_trained_on_bounded_sample_generalizes_to_holdout(spark):
    transforms = [*TEXT_CORRUPTIONS.values(), *[str] * 4]
    rows = [(i, transforms[i % 8](generate_text(i, 40 + i))) for i in range(240)]
    labels = [(i, int(i % 8 >= 4)) for i in range(160)] + [
        (None, 1),
        (200, None),
        (999, 0),
        (0, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels_df = create_dataframe(spark, "doc_id bigint, quality int", labels)
    model = fit_quality_model(
        docs, labels_df, metadata=["n_chars", "source"], max_examples=100
    )
    holdout_results = model.score(docs.filter("doc_id >= 160")).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 8 >= 4) for row in holdout_results])
        >= 0.95
    )

    edge_case_results = model.score(documents(spark, edge_case_rows())).collect()
    assert len(edge_case_results) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_case_results
    )
    assert len({row.score for row in edge_case_results if row.doc_id == 2**40}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = fit_quality_model(
        docs, create_dataframe(spark, "doc_id bigint, quality int", [])
    )
    assert {(row.score, row.predicted) for row in model.score(docs).collect()} == {
        (0.5, 1)
    }
    assert model.score(documents(spark, [])).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []

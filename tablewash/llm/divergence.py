"""Text quality filtering by divergence from a language reference, using only built-in expressions.

Natural prose has a stable distribution of character classes (lowercase, uppercase, digits,
whitespace, punctuation) and of its language's common words. Menus, symbol noise and all-caps text
do not. Both histograms are compared with a reference by Jensen-Shannon distance, in [0, 1].

References are the per-language median relative frequencies in the corpus itself, so they are
robust to low-quality documents unless those are the majority for a language.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.columns import (
    WORD_PATTERN,
    bind,
    pack_row,
    unpack_row,
    null_to_empty,
)
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import alias_columns
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize

# Character classes, excluding whitespace and "other". Caseless letters count as lowercase.
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}¿¡、。，")
_N_CLASSES = len(_RARER_CLASSES) + 3
_SYMBOLS = r"#*$%&|<>"

_SHARE_BINS = 1000
_WORD_BUCKETS = 8192


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It also fails if either histogram is
    too far from the reference. Short documents diverge through sampling noise alone, so each
    threshold is raised by a multiple of the expected divergence for the word count. The multiple
    is larger for characters, which occur in bursts such as one long number. Word distance alone
    never rejects a document with fewer than ``min_words_to_compare`` words.

    Sampling noise rarely affects both histograms at once, so a document also fails if both
    divergences exceed ``joint_share`` of their thresholds. This catches short menus and link lists.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.2
    class_noise_multiple: float = 4.0
    word_noise_multiple: float = 2.0
    min_words_to_compare: int = 80
    joint_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. Documents are not shuffled.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines that contain a word and duplicate an earlier line;
    ``n_repeat_words``, the words in repeated trigrams; ``base_failed``, whether the count-based
    checks failed; and ``class_distance`` and ``word_distance``. If ``references`` is omitted, it is
    fitted on ``docs``.

    Null or empty text has no words and fails. Long text is not truncated. If a document's language
    is null or has no reference, both histograms are compared with those of the nearest language, so
    it fails if it resembles none. A distance that cannot be computed is null and passes, as does
    one equal to its threshold. Duplicate rows get identical results. Empty input returns no rows.
    Other columns pass through, unless overwritten by an output column of the same name.
    """
    evaluated = _evaluate_documents(docs, references, rules, text, language)
    return unpack_row(
        evaluated, **{name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    return unpack_row(
        _evaluate_documents(docs, references, rules, text, language).filter("kept")
    )


def fit_references(
    docs: DataFrame,
    n_common_words: int = 16,
    min_words: int = QualityRules.min_words,
    min_documents: int = 10,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Fit one row per ``language``, with its ``n_documents`` and ``reference``, in two passes.

    All documents with at least ``min_words`` words are used, and a language needs ``min_documents``
    of them. A reference holds the median ``class_shares`` and the ``words``, of any length, with
    the highest median ``word_shares``. Only words found in most documents get a median, which
    excludes topic-specific words. Null is treated as a language of its own, but its reference is
    used only as a last resort.
    """
    require_columns(docs, text, language)
    language_col = F.col(language).cast("string")
    texts = docs.select(
        language_col.alias("language"), null_to_empty(text).alias("text")
    )
    texts = lookup_join(
        texts, _find_frequent_buckets(texts, min_words), ["language"], null_safe=True
    )
    medians = materialize(
        _compute_median_shares(_quantize_shares(texts, min_words), min_documents)
    )

    rank_window = Window.partitionBy("language").orderBy(F.desc("share"), "word")
    ranked = medians.dropna(subset="word").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    top_words = ranked.filter(F.col("rank") <= n_common_words).drop("rank")

    def collect_sorted(name: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.isnotnull(name), F.struct(name, "share")))
        )

    reference = F.struct(
        collect_sorted("class")["share"].alias("class_shares"),
        collect_sorted("word")["word"].alias("words"),
        collect_sorted("word")["share"].alias("word_shares"),
    )
    return materialize(
        top_words.unionByName(medians.dropna(subset="class"))
        .groupBy("language", "n_documents")
        .agg(reference.alias("reference"))
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms; null if either is all zeros."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(p)

    distributions = bind(left, _normalize), bind(right, _normalize)
    terms = F.zip_with(*distributions, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _evaluate_documents(
    docs: DataFrame,
    references: DataFrame | None,
    rules: QualityRules,
    text: str,
    language: str,
) -> DataFrame:
    require_columns(docs, text, language)
    if references is None:
        references = fit_references(
            docs, min_words=rules.min_words, text=text, language=language
        )
    rows = pack_row(docs, language=F.col(language).cast("string"))
    joined = lookup_join(rows, references.select("language", "reference"), ["language"])
    language_reference = F.when(F.isnotnull("reference"), F.array("reference"))
    joined = joined.select(
        "row",
        F.coalesce(language_reference, _fallback_references(references)).alias(
            "candidates"
        ),
    )

    content = null_to_empty(F.col("row")[text])
    metrics = bind(_tokenize(content), lambda words: _compute_metrics(content, words))
    # A generator is evaluated once; a plain column would be inlined into every filter that uses it.
    with_metrics = joined.select("row", F.inline_outer(F.array(metrics)))

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~_is_divergent(rules)}
    distance_cols = ["class_distance", "word_distance"]
    base_cols = with_metrics.drop(*distance_cols, "n_word_bins").columns
    return with_metrics.select(*base_cols, *alias_columns(flags), *distance_cols)


def _fallback_references(references: DataFrame) -> Column:
    """Return candidate references for documents whose language has none; null if none exist.

    A reference without common words matches any keyword list, and the null-language reference may
    mix languages or be low quality itself. These are used only if no better reference exists.
    """
    has_words = F.size("reference.words") > 0
    tier_conditions = [has_words & F.isnotnull("language"), has_words, F.lit(True)]
    tiers = F.array(
        *(F.collect_list(F.when(cond, F.col("reference"))) for cond in tier_conditions)
    )
    return references.agg(
        F.get(F.filter(tiers, lambda tier: F.size(tier) > 0), 0)
    ).scalar()


def _is_divergent(rules: QualityRules) -> Column:
    """Return whether a document exceeds either divergence threshold or the joint threshold."""
    n_words = F.col("n_words")

    def compute_threshold(
        max_distance: float, noise_multiple: float, n_bins: Column | int
    ) -> Column:
        sampling_noise = F.try_divide(F.lit(n_bins - 1), 8 * math.log(2) * n_words)
        return max_distance**2 + noise_multiple * sampling_noise

    def exceeds(distance_col: str, max_divergence: Column) -> Column:
        return F.coalesce(F.col(distance_col) ** 2 > max_divergence, F.lit(False))

    class_threshold = compute_threshold(
        rules.max_class_distance, rules.class_noise_multiple, _N_CLASSES
    )
    word_threshold = compute_threshold(
        rules.max_word_distance, rules.word_noise_multiple, F.col("n_word_bins")
    )
    has_enough_words = n_words >= rules.min_words_to_compare
    share = rules.joint_share
    exceeds_either = exceeds("class_distance", class_threshold) | (
        has_enough_words & exceeds("word_distance", word_threshold)
    )
    exceeds_joint = exceeds("class_distance", share * class_threshold) & exceeds(
        "word_distance", share * word_threshold
    )
    return exceeds_either | exceeds_joint


def _compute_metrics(content: Column, words: Column) -> Column:
    """Compute a document's counts and distances to the nearest reference in ``candidates``."""

    def build_metrics(char_counts: Column) -> Column:
        lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": char_counts["in_words"],
            "n_symbols": char_counts["symbols"],
            "n_dup_lines": bind(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        distances = F.transform(
            "candidates",
            lambda r: _distances_to_reference(char_counts["classes"], words, r),
        )
        fields = ("class_distance", "word_distance", "n_word_bins")
        return bind(
            F.array_min(distances),
            lambda nearest: F.struct(
                *count_cols, *(nearest[name].alias(name) for name in fields)
            ),
        )

    return bind(_count_characters(content, words), build_metrics)


def _distances_to_reference(
    class_counts: Column, words: Column, reference: Column
) -> Column:
    """Return both distances in a struct led by their sum, so the nearest reference sorts first."""
    word_counts = bind(
        reference["words"], lambda common_words: _word_histogram(words, common_words)
    )
    distances = F.array(
        jensen_shannon_distance(class_counts, reference["class_shares"]),
        jensen_shannon_distance(
            word_counts, _append_remainder_bin(reference["word_shares"], F.lit(1))
        ),
    )
    return bind(
        distances,
        lambda pair: F.struct(
            _array_sum(pair).alias("sum"),
            pair[0].alias("class_distance"),
            pair[1].alias("word_distance"),
            (F.size(reference["words"]) + 1).alias("n_word_bins"),
        ),
    )


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words."""

    def filter_common(max_bytes: Column) -> Column:
        return F.filter(
            words,
            lambda word: (F.octet_length(word) <= max_bytes)
            & F.array_contains(common_words, word),
        )

    def count_matches(matches: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )

    matches = bind(
        F.array_max(F.transform(common_words, F.octet_length)), filter_common
    )
    return bind(
        bind(matches, count_matches),
        lambda counts: _append_remainder_bin(counts, F.size(words)),
    )


def _tokenize(content: Column) -> Column:
    return F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0)


def _count_characters(content: Column, words: Column) -> Column:
    """Return a struct of code point counts: ``in_words``, ``symbols`` and per-class ``classes``.

    Lowercase letters dominate most text, so they are stripped once and only the rest is scanned.
    """

    def count_class(char_class: str, text: Column) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(n_word_chars: Column, remainder: Column) -> Column:
        rare_counts = F.array(
            *(count_class(char_class, remainder) for char_class in _RARER_CLASSES)
        )
        common_counts = F.array(
            n_word_chars - F.length(remainder), F.length(content) - n_word_chars
        )
        class_counts = F.concat(
            common_counts,
            bind(rare_counts, lambda n: _append_remainder_bin(n, F.length(remainder))),
        )
        n_symbols = count_class(_SYMBOLS, remainder)
        return F.struct(
            *alias_columns(
                {
                    "in_words": n_word_chars,
                    "symbols": n_symbols,
                    "classes": class_counts,
                }
            )
        )

    # Strip the ASCII range first, as it matches several times faster than a Unicode class.
    remainder = F.regexp_replace(
        F.regexp_replace(content, "[a-z ]+", ""), rf"[\s{_LOWERCASE_LETTERS}]+", ""
    )
    n_word_chars = F.length(F.array_join(words, ""))
    return bind(
        n_word_chars, lambda n: bind(remainder, lambda chars: build_counts(n, chars))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, found by sorting on hash, then on text for hash matches."""

    def find_duplicates(
        items: Column, are_equal: Callable[[Column, Column], Column]
    ) -> Column:
        def pair_if_equal(left: Column, right: Column) -> Column:
            return F.when(are_equal(left, right), F.array(left, right)).otherwise(
                F.array()
            )

        return F.flatten(
            bind(
                F.sort_array(items),
                lambda s: F.zip_with(s, _slice_from(s, 2), pair_if_equal),
            )
        )

    def resolve_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(" ", *(F.get(words, pos + offset) for offset in range(3)))
        return F.struct(trigram.alias("text"), pos.alias("at"))

    # The last two trigrams are incomplete, so they never match another.
    trigrams = F.arrays_zip(words, _slice_from(words, 2), _slice_from(words, 3))
    packed_keys = F.transform(
        trigrams, lambda t, pos: F.shiftleft(F.xxhash64(t), 32).bitwiseOR(pos)
    )
    hash_matches = F.array_distinct(
        find_duplicates(
            packed_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    starts = find_duplicates(
        F.transform(hash_matches, resolve_trigram), lambda a, b: a["text"] == b["text"]
    )["at"]
    word_positions = F.transform(
        F.array_distinct(starts), lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))


def _find_frequent_buckets(texts: DataFrame, min_words: int) -> DataFrame:
    """Find, per ``language``, the word hash ``buckets`` in most documents that meet ``min_words``.

    Any word found in most documents must hash to one of them, so other words need not be shuffled.
    """

    def to_buckets(words: Column) -> Column:
        # Add sentinel bucket -1 to every document, so its count is the number of documents.
        buckets = F.array_union(F.transform(words, _hash_bucket), F.lit([-1]))
        return F.when(F.size(words) >= min_words, buckets)

    bucket = F.explode_outer(bind(_tokenize(F.col("text")), to_buckets)).alias("bucket")
    exploded = texts.select("language", bucket).dropna(subset="bucket")
    n_texts = F.max("count").over(Window.partitionBy("language"))
    bucket_counts = (
        exploded.groupBy("language", "bucket").count().withColumn("n_texts", n_texts)
    )
    frequent_buckets = bucket_counts.filter("2 * count > n_texts").groupBy("language")
    return materialize(frequent_buckets.agg(F.collect_list("bucket").alias("buckets")))


def _quantize_shares(texts: DataFrame, min_words: int) -> DataFrame:
    """Quantize each document's share of each ``class`` and ``word`` to a bin index, ``step``.

    Only documents that meet ``min_words`` and words in a frequent bucket are included.
    """
    content = F.col("text")

    def build_profile(words: Column) -> Column:
        candidate_words = F.filter(
            words, lambda word: F.array_contains("buckets", _hash_bucket(word))
        )
        sorted_text = F.concat_ws(" ", F.sort_array(candidate_words), F.lit(""))
        # A run is all occurrences of one word, each followed by a space.
        runs = F.regexp_extract_all(sorted_text, F.lit(r"(\S++ )\1*+"), 0)
        class_shares = bind(_count_characters(content, words)["classes"], _normalize)
        fields = {"n_words": F.size(words), "classes": class_shares, "runs": runs}
        return F.when(
            F.size(words) >= min_words, F.array(F.struct(*alias_columns(fields)))
        )

    optional_profile = bind(_tokenize(content), build_profile)
    profiles = texts.select("language", F.inline_outer(optional_profile))
    padded_runs = F.concat(
        F.array_repeat(F.lit(None).cast("string"), _N_CLASSES), "runs"
    )
    exploded = profiles.select(
        "language", "n_words", "classes", F.posexplode_outer(padded_runs)
    )
    run = F.col("col")
    class_index = F.when(F.isnull("col"), F.col("pos"))
    word = F.substring_index(run, " ", 1)
    word_share = F.octet_length(run) / (F.octet_length(word) + 1) / F.col("n_words")
    share_bin = F.rint(
        F.coalesce(word_share, F.get("classes", class_index)) * _SHARE_BINS
    ).cast("int")
    return exploded.dropna(subset="pos").select(
        "language",
        *alias_columns({"class": class_index, "word": word, "step": share_bin}),
    )


def _compute_median_shares(binned_shares: DataFrame, min_documents: int) -> DataFrame:
    """Compute the exact median ``share`` of each class and of each word found in most documents.

    Documents are pre-aggregated by bin, so no group has more rows than there are bins.
    """
    binned_shares = binned_shares.filter("class IS NOT NULL OR step > 0")
    bin_counts = materialize(
        binned_shares.groupBy("language", "class", "word", "step").count()
    )
    doc_counts = (
        bin_counts.filter("class = 0")
        .groupBy("language")
        .agg(F.sum("count").alias("n_documents"))
    )
    doc_counts = materialize(doc_counts.filter(F.col("n_documents") >= min_documents))
    descending_window = Window.partitionBy("language", "class", "word").orderBy(
        F.desc("step")
    )
    return (
        lookup_join(bin_counts, doc_counts, ["language"], "inner", null_safe=True)
        .withColumn("n_at_least", F.sum("count").over(descending_window))
        .filter("2 * n_at_least > n_documents")
        .groupBy("language", "class", "word", "n_documents")
        .agg((F.max("step") / _SHARE_BINS).alias("share"))
    )


def _slice_from(items: Column, position: int) -> Column:
    return F.slice(items, position, F.size(items))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalize(weights: Column) -> Column:
    return bind(
        _array_sum(weights),
        lambda total: F.transform(weights, lambda w: F.try_divide(w, total)),
    )


def _append_remainder_bin(bins: Column, total: Column) -> Column:
    """Append a histogram bin holding ``total`` minus the sum of ``bins``, floored at zero."""
    return F.concat(
        bins.cast("array<double>"),
        F.array(F.greatest(total - _array_sum(bins), F.lit(0))),
    )

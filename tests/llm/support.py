"""Small synthetic corpora and reference implementations for testing the corpus operators."""

import functools
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size draw rate copies target spans owner data row_key tie hash shard fingerprint "
    "component_id n_tokens N_Bytes score kept n_words language reference digest count start a.b"
).split()

_COMMON_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und den von zu".split(),
}
_SYLLABLES = "ka lor min thes bra unt ello wis ger pon".split()


def generate_text(seed, n_words, language="en"):
    """Generate synthetic sentences in which about 25% of the words are ``language`` stop words."""
    rng = random.Random(f"{language} {seed}")
    stop_words = _COMMON_WORDS[language]
    words = []
    for position in range(n_words):
        is_stop_word = rng.random() < 0.25
        word = (
            rng.choice(stop_words)
            if is_stop_word
            else "".join(rng.sample(_SYLLABLES, 3))
        )
        words.append({0: word.capitalize(), 11: word + "."}.get(position % 12, word))
    return " ".join(words)


def edge_case_rows():
    """Return typical, null, empty, long and duplicate documents, some with null or duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "Two WORDS",
        "É é İ ß 日本語\u00a0text\u2003e\u0301 🙂 <|endoftext|> it's 3.14\n\n  x \x00 y ",
        "line\nline\n \n \nline \nline",
        "a" * 3000,
        "echo " * 900,
        generate_text("long", 30_000),
        *(generate_text(seed, 60 + 25 * seed) for seed in range(16)),
    ]
    rows = [(3 * i - 5, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    duplicate_text = generate_text("twin", 150)
    return [
        *rows,
        (2**40, duplicate_text, "en", "s0"),
        (2**40, duplicate_text, "en", "s0"),
        (2**40 + 1, duplicate_text, None, None),
        (None, generate_text("no id", 130), "en", "s1"),
        (None, None, None, None),
        (7, generate_text("reused id", 140), None, "é"),
    ]


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "s0")[len(row) - 2 :]) for row in rows]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*r, None if r[1] is None else len(r[1]))))
        for r in padded_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(n_partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def as_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@functools.cache
def library_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def min_reachable_ids(ids, adjacency):
    """Return the minimum non-null ID in each node's connected component, or None if it has none."""
    labels = np.arange(len(ids))
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(ids)).min(axis=1), labels
    ):
        labels = next_labels
    components = {
        label: [i for i, node_label in zip(ids, labels) if node_label == label]
        for label in set(labels)
    }
    return [
        min((i for i in components[label] if i is not None), default=None)
        for label in labels
    ]


def repeated_byte_masks(texts, window_size):
    """Return a mask per text of the bytes covered by a window that repeats in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + window_size] for d in encoded for i in range(len(d) - window_size + 1)
    )
    masks = [np.zeros(len(data), bool) for data in encoded]
    for data, mask in zip(encoded, masks):
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = True
    return masks

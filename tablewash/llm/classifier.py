"""Document quality scoring with a factorisation machine over words, structure and metadata.

The features are hashed words, text structure statistics and one hash bucket per metadata column.
The model also captures pairwise feature interactions, so it can learn, for example, that repeated
words matter less in a long text than in a short one.
"""

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    Batches,
    Columns,
    chunk_by_weight,
    map_batches,
    iter_rows,
    is_run_start,
)
from tablewash.llm.columns import pack_row, unpack_row, encode_utf8
from tablewash.llm.factorization import (
    FactorizationMachine,
    SparseRow,
    fit_factorization_machine,
)
from tablewash.llm.staging import sample_by_hash
from tablewash.schema import column_family, require_columns
from tablewash.sources.scratch import materialize_and_count

_BYTE_CLASSES = [
    np.frombuffer(characters, np.uint8)
    for characters in (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b".,",
        b"!?",
        b"|",
        b"#*$%&<>=_~^",
        b"\n",
        bytes(range(128, 256)),
    )
]
_N_STATISTICS = 2 * (len(_BYTE_CLASSES) + 7) + 3
_WORD_BUCKETS = 1 << 13
_METADATA_BUCKETS = 1 << 10
_WORD_FEATURE_OFFSET = 1 + _N_STATISTICS
_METADATA_FEATURE_OFFSET = _WORD_FEATURE_OFFSET + _WORD_BUCKETS
_N_FEATURES = _METADATA_FEATURE_OFFSET + _METADATA_BUCKETS
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with ``centers`` and ``scales`` to standardize text statistics."""

    machine: FactorizationMachine
    centers: np.ndarray
    scales: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Scores depend only on the full text and metadata, so duplicate rows get the same score.
        No shuffle is needed. Null text is scored as an empty string, and null metadata is treated
        as a distinct value. Empty input returns no rows. Existing ``score`` and ``predicted``
        columns are overwritten; all others pass through.
        """
        require_columns(docs, text_col, *self.metadata)

        @F.arrow_udf("double")
        def predict_quality(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            rows = iter_rows(
                pa.record_batch(list(pair), ["text", "metadata"]) for pair in batches
            )
            for chunk in chunk_by_weight(rows, lambda _: 1, _TEXT_BATCH_SIZE):
                scaled = [
                    _standardize(extract_features(*row), self.centers, self.scales)
                    for row in chunk
                ]
                yield pa.array(self.machine.probabilities(scaled))

        scored = pack_row(
            docs,
            score=predict_quality(
                encode_utf8(text_col), _metadata_buckets(docs, self.metadata)
            ),
        )
        return unpack_row(
            scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    rank: int = 4,
    n_steps: int = 1500,
    key: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a classifier for ``label_col`` (0 or 1) on up to ``max_examples`` hash-sampled documents.

    Features are extracted on the executors, so raw text is not collected to the driver. Null labels
    and labels with a null or unmatched key are ignored. Duplicate rows count once, and a key with
    both labels yields one example of each. With no training examples, every score is 0.5.
    """
    require_columns(docs, key, text_col, *metadata)
    require_columns(labels, key, label_col)
    if min(max_examples, rank, n_steps) < 1:
        raise ValueError("max_examples, rank and n_steps must be positive")
    inputs = docs.select(
        F.col(key).alias("key"),
        encode_utf8(text_col).alias("text"),
        _metadata_buckets(docs, metadata).alias("metadata"),
    )
    int_labels = labels.select(
        F.col(key).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    examples = _collect_training_examples(
        inputs, int_labels.filter("label IN (0, 1)"), max_examples
    )
    rows = list(zip(*(examples[name].to_numpy() for name in ("features", "values"))))

    statistics = np.array(
        [values[1:_WORD_FEATURE_OFFSET] for _, values in rows] or [[0] * _N_STATISTICS]
    )
    centers = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.01
    # Regularize the many hashed features more strongly than the few text statistics.
    penalties = np.where(np.arange(_N_FEATURES) < _WORD_FEATURE_OFFSET, 1.0, 8.0) / max(
        len(rows), 1
    )
    rows = [_standardize(row, centers, scales) for row in rows]
    model = fit_factorization_machine(
        rows, examples["label"].to_numpy(), penalties, rank, n_steps
    )
    return QualityModel(model, centers, scales, tuple(metadata))


def extract_features(data: bytes, metadata_buckets: Sequence[int]) -> SparseRow:
    """Build a sparse feature vector: bias term, text statistics, hashed words and metadata."""
    words = data.lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    buckets, counts = np.unique(hashes % _WORD_BUCKETS, return_counts=True)
    indices = [
        np.arange(_WORD_FEATURE_OFFSET),
        _WORD_FEATURE_OFFSET + buckets,
        _METADATA_FEATURE_OFFSET + np.array(metadata_buckets, np.int64),
    ]
    values = [
        [1.0, *_compute_text_statistics(data, hashes, counts)],
        np.sqrt(counts / max(len(words), 1)),
        np.ones(len(metadata_buckets)),
    ]
    return np.concatenate(indices).astype(np.int16), np.concatenate(values).astype(
        np.float32
    )


def _compute_text_statistics(
    data: bytes, hashes: np.ndarray, bucket_counts: np.ndarray
) -> list[float]:
    n_words = max(len(hashes), 1)
    n_bytes = max(len(data), 1)
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line]
    trigrams = np.sort(
        (hashes[:-2] * 1_000_003 + hashes[1:-1]) * 1_000_003 + hashes[2:]
    )
    ratios = [
        *(byte_counts[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES),
        len(bucket_counts) / n_words,
        bucket_counts.max(initial=0) / n_words,
        np.count_nonzero(~is_run_start(hashes)) / n_words,
        np.count_nonzero(~is_run_start(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        len(lines) / n_words,
        20 / (20 + len(hashes)),
    ]
    has_terminal_punctuation = data.rstrip().endswith((b".", b"?", b"!", b'"'))
    log_lengths = [math.log(n_words), math.log(n_bytes / n_words)]
    return [
        *ratios,
        *map(math.sqrt, ratios),
        *log_lengths,
        float(has_terminal_punctuation),
    ]


def _standardize(row: SparseRow, centers: np.ndarray, scales: np.ndarray) -> SparseRow:
    indices, values = row[0], row[1].copy()
    values[1:_WORD_FEATURE_OFFSET] = (
        np.clip((values[1:_WORD_FEATURE_OFFSET] - centers) / scales, -6, 6) / 2
    )
    return indices, values


def _metadata_buckets(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket index, first binning numeric values on a log2 scale."""

    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if column_family(docs, name) in ("int", "float"):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(_METADATA_BUCKETS)
        )

    return F.array(*map(hash_to_bucket, metadata)).cast("array<int>")


def _collect_training_examples(
    inputs: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Collect the sampled features and labels in an order independent of the query plan."""
    matched_labels = labels.distinct().join(inputs.select("key").distinct(), "key")
    hashed_labels = matched_labels.withColumn("draw", F.xxhash64("key", "label"))
    hashed_labels, n_labels = materialize_and_count(hashed_labels, F.lit(True))
    sampled_labels = sample_by_hash(hashed_labels, "draw", n_labels, max_examples)
    features_df = map_batches(
        inputs.join(F.broadcast(sampled_labels), "key").select(
            "draw", "label", "text", "metadata"
        ),
        _featurize_example_batches,
        "draw long, label int, features array<short>, values array<float>",
    )
    return (
        features_df.distinct().orderBy("draw", "values").limit(max_examples).toArrow()
    )


def _featurize_example_batches(batches: Batches) -> Iterator[Columns]:
    rows = (
        (sample_hash, label, *extract_features(*doc))
        for sample_hash, label, *doc in iter_rows(batches)
    )
    for chunk in chunk_by_weight(rows, lambda _: 1, _TEXT_BATCH_SIZE):
        yield dict(zip(("draw", "label", "features", "values"), map(list, zip(*chunk))))

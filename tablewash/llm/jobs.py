"""Corpus jobs that read the ``documents``, ``labels`` and ``embeddings`` tables from a directory.

Each job's output covers every row of its input table. Large values, such as token ids or
deduplicated text, are reported as checksums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import (
    classifier,
    divergence,
    licenses,
    mixing,
    packing,
    repeats,
    token_files,
)
from tablewash.llm.columns import encode_utf8
from tablewash.llm.embedding_dedup import group_near_vectors
from tablewash.llm.simhash import cluster_near_duplicates
from tablewash.llm.token_counts import count_tokens
from tablewash.schema import require_columns
from tablewash.sources.catalog import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def embedding_near_dedup(
    spark: SparkSession, input_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster embeddings by cosine similarity and select one representative per cluster."""
    embeddings = _read(spark, input_dir, "embeddings", "vec_id", "embedding")
    return group_near_vectors(embeddings, min_cosine)


def simhash_near_dedup(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(
        _read_documents(spark, input_dir), shingle_words, max_distance
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    return count_tokens(_read_documents(spark, input_dir), tokenizer, limit).drop(
        "text"
    )


def license_scan(
    spark: SparkSession, input_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect full-text license matches and license notices in each document.

    ``license_dir`` extends the built-in catalog and holds one text file per license.
    """
    catalog = licenses.load_builtin_catalog(spark)
    if license_dir:
        catalog = catalog.union(licenses.read_catalog(spark, license_dir))
    return licenses.scan_licenses(_read_documents(spark, input_dir), catalog)


def huffman_token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and summarize each."""
    token_dir = token_files.write_tokens(
        _read_documents(spark, input_dir), tokenizer, end_id, output_dir
    )
    tokens = token_files.read_tokens(spark, token_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = MIX_SHARE,
    max_copies: int = 2,
) -> DataFrame:
    """Compute copies per document, assigning ``weights`` round-robin to sources sorted by name."""
    docs = _read_documents(spark, input_dir, "source")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(weights), total_share, max_copies
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "rate", "copies"
    )


def quality_classifier(
    spark: SparkSession, input_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document.

    The remaining third is flagged as ``held_out`` for evaluation.
    """
    docs = _read_documents(spark, input_dir, "n_chars")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = _read(spark, input_dir, "labels", "doc_id", "quality").filter(
        ~is_held_out
    )
    model = classifier.fit_quality_model(
        docs, train_labels, "quality", ["n_chars"], max_examples
    )
    held_out_col = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    return model.score(docs).select("doc_id", held_out_col, "score", "predicted")


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure and check each document's length, diversity and divergence from its language."""
    return divergence.evaluate_quality(_read_documents(spark, input_dir, "lang")).drop(
        "text", "lang"
    )


def suffix_array_dedup(
    spark: SparkSession, input_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate substrings and report removal counts and a checksum for each document."""
    with_spans = repeats.find_repeated_spans(
        _read_documents(spark, input_dir), min_bytes
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return with_spans.select(
        "doc_id",
        F.octet_length(encode_utf8("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = END_ID,
    capacity: int = 4096,
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    pieces = packing.pack_sequences(
        _read_documents(spark, input_dir), tokenizer, end_id, capacity
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "cost",
    )


def _read_documents(
    spark: SparkSession, input_dir: str, *more_columns: str
) -> DataFrame:
    return _read(spark, input_dir, "documents", "doc_id", "text", *more_columns)


def _read(spark: SparkSession, input_dir: str, table: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(input_dir, table))
    require_columns(df, *columns)
    return df.select(*columns)

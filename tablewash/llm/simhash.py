"""Near-duplicate text detection using the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewash.llm.columns import pack_row, unpack_row, row_key, encode_utf8
from tablewash.llm.components import label_connected_components
from tablewash.llm.pigeonhole import N_BITS, link_fingerprints
from tablewash.llm.staging import freeing_shuffles
from tablewash.operators.skew import lookup_join
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize, coalesce_small_partitions

# Spark's xxhash64 uses this seed, so a fingerprint can be checked in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_SUPPORTED_DISTANCE = 8


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a hex ``fingerprint`` and ``component_id`` for each document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each connected
    component is identified by its minimum key. The search is exact, and identical fingerprints are
    deduplicated before it runs. ``bucket_limit`` bounds per-task work and does not affect the result.

    Null texts and texts without words have fingerprint 0 and are linked as usual. Long texts are
    not truncated. Duplicate rows are kept. Null keys pass through, and ``component_id`` is null only
    if every key in the component is null. Empty input returns no rows. Other columns are ignored.
    """
    clustered = _assign_components(
        docs, shingle_words, max_distance, bucket_limit, key, text
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), N_BITS // 4, "0"))
    return coalesce_small_partitions(
        clustered.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by ``cluster_near_duplicates``.

    The row with the minimum key is kept, with null keys ordered last. Ties are broken by a hash of
    the row's content. All columns pass through, regardless of their names.
    """
    clustered = _assign_components(
        docs, shingle_words, max_distance, bucket_limit, key, text
    )
    min_key_rows = clustered.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representative_keys = materialize(
        min_key_rows.groupBy("component").agg(F.min("row_key").alias("row_key"))
    )
    non_text_columns = [docs[f"`{name}`"] for name in docs.columns if name != text]
    rows = pack_row(
        docs,
        row_key=row_key(key, text),
        tie=F.xxhash64(F.to_json(F.struct(*non_text_columns))),
    )
    deduplicated = rows.groupBy("row_key").agg(F.min_by("row", "tie").alias("row"))
    return coalesce_small_partitions(
        unpack_row(deduplicated.join(representative_keys, "row_key", "left_semi"))
    )


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Return the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = data.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    votes = np.zeros(N_BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, N_BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def _fingerprint_column(text: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(data.as_py(), shingle_words) for data in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_limit: int,
    key: str,
    text: str,
) -> DataFrame:
    """Label each row with its connected component.

    ``component`` is the component's minimum fingerprint and ``component_id`` is its minimum key.
    """
    require_columns(docs, key, text)
    if min(shingle_words, bucket_limit) < 1:
        raise ValueError("shingle_words and bucket_limit must be positive")
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    with freeing_shuffles(docs.sparkSession):
        fingerprinted_docs = materialize(
            docs.select(
                F.col(key).cast("long").alias("doc_id"),
                row_key(key, text).alias("row_key"),
                _fingerprint_column(text, shingle_words).alias("fingerprint"),
            )
        )
        fingerprints = materialize(
            fingerprinted_docs.groupBy("fingerprint").agg(
                F.min("doc_id").alias("lowest_id")
            )
        )
        links = link_fingerprints(fingerprints, max_distance, bucket_limit)
        components = label_connected_components(
            fingerprints.toDF("node", "lowest_id"), links
        )
    return lookup_join(
        fingerprinted_docs,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )

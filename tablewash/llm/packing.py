"""Pack documents into training sequences with minimal padding and balanced compute cost.

With attention masked at document boundaries, a sequence of one long document costs more than a
sequence of many short ones, and each training step is bottlenecked by its most expensive sequence.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import Batches, Columns, chunk_by_weight, map_batches
from tablewash.llm.columns import null_to_empty
from tablewash.llm.tokenizing import Vocabulary, encode_rows
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import sum_or_zero
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, token_ids binary"
)
_SEQUENCE_BITS = 32
_COPY_GROUPS_PER_SHARD = 4
_TOKENS_PER_OUTPUT_BATCH = 1 << 19


class Piece(NamedTuple):
    """A document slice of ``length`` tokens from ``start``, placed at ``offset`` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    hidden_size: int = 2048,
    shard_bytes: int = 8 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the ids into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``copy``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, estimated ``cost``, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids are not contiguous.

    Documents are hash-partitioned into shards of about ``shard_bytes``, regardless of source. Each
    shard is packed by ``assign_to_sequences`` with less than one sequence of padding. The result
    does not depend on input partitioning.

    Null or empty text yields only ``end_id``, and long text is split into as many pieces as needed.
    Rows with the same key and text are all packed, with ``copy`` as their zero-based index. Null
    keys pass through. Ties are broken by document hash order and by lowest sequence id. Empty input
    returns no rows. Other columns are ignored.
    """
    require_columns(docs, key, text)
    if min(capacity, hidden_size, shard_bytes) < 1:
        raise ValueError("capacity, hidden_size and shard_bytes must be positive")
    vocabulary = Vocabulary.read(tokenizer)
    texts = docs.select(
        F.col(key).cast("long").alias("key"), null_to_empty(text).alias("text")
    )
    texts = texts.withColumn("hash", F.xxhash64("key", "text"))
    sizes = texts.groupBy("hash").agg(
        F.sum(F.octet_length("text") + 1).alias("n_bytes")
    )
    total_bytes, max_group_bytes = sizes.agg(
        sum_or_zero("n_bytes"), F.max("n_bytes")
    ).first()
    copy_groups = texts.withColumns({"first_copy": F.lit(0), "n_copies": F.lit(1)})
    if total_bytes and max_group_bytes > shard_bytes:
        hot_keys = materialize(sizes.filter(F.col("n_bytes") > shard_bytes))
        split_groups = _split_skewed_duplicates(
            lookup_join(texts, hot_keys, ["hash"], "left_semi"), shard_bytes
        )
        copy_groups = lookup_join(
            copy_groups, hot_keys, ["hash"], "left_anti"
        ).unionByName(split_groups)

    n_shards = max(1, math.ceil(total_bytes / shard_bytes))
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard = F.pmod("hash", F.lit(n_shards)).cast("int").alias("shard")
    partitioned = (
        copy_groups.select(shard, "hash", "key", "first_copy", "n_copies", "text")
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", "hash", "key")
    )
    return map_batches(
        partitioned,
        _pack_shards,
        _PIECE_SCHEMA,
        vocabulary=vocabulary,
        end_id=end_id,
        capacity=capacity,
        hidden_size=hidden_size,
        pool_tokens=max(shard_bytes, capacity),
    )


def attention_cost(length: int, hidden_size: int) -> float:
    """Estimate FLOPs per layer (24*h^2*n for matmuls, 4*h*n^2 for attention) in units of 24*h^2."""
    return length + length * length / (6 * hidden_size)


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, hidden_size: int
) -> list[Piece]:
    """Bin-pack documents into the minimum number of sequences while balancing their costs.

    Greedily assigns the longest pending document to the lowest-cost sequence it fits in. If it fits
    in none, it fills the sequence with the most free space and the remainder is requeued.
    """
    free_space = [capacity] * math.ceil(sum(lengths) / capacity)
    cost_heap = [(0.0, seq_idx) for seq_idx in range(len(free_space))]
    space_heap: list[tuple[int, float, int]] = []
    pending = sorted((-length, doc_idx, 0) for doc_idx, length in enumerate(lengths))
    pieces = []
    while pending:
        _, doc_idx, start = heapq.heappop(pending)
        length = lengths[doc_idx] - start
        while space_heap and -space_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(space_heap)[1:])
        while cost_heap and free_space[cost_heap[0][1]] < length:
            cost, seq_idx = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space[seq_idx], cost, seq_idx))
        cost, seq_idx = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(space_heap)[1:]
        )
        if length > free_space[seq_idx]:
            heapq.heappush(
                pending,
                (free_space[seq_idx] - length, doc_idx, start + free_space[seq_idx]),
            )
            length = free_space[seq_idx]
        pieces.append(
            Piece(seq_idx, capacity - free_space[seq_idx], doc_idx, start, length)
        )
        free_space[seq_idx] -= length
        if free_space[seq_idx]:
            heapq.heappush(
                cost_heap, (cost + attention_cost(length, hidden_size), seq_idx)
            )
    return sorted(pieces)


def _split_skewed_duplicates(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Split duplicate rows that would overflow a shard into groups, each with a salted hash."""
    count = F.col("count")
    first_copy = F.col("first_copy")
    group_size = F.ceil(
        shard_bytes / _COPY_GROUPS_PER_SHARD / (F.octet_length("text") + 1)
    )
    counts = texts.groupBy("key", "text").count()
    copy_groups = counts.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), count - 1, group_size))
    )
    group_columns = {
        "hash": F.xxhash64("key", "text", first_copy),
        "n_copies": F.least(group_size, count - first_copy),
    }
    return copy_groups.withColumns(group_columns).drop("count")


def _pack_shards(
    batches: Batches,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    hidden_size: int,
    pool_tokens: int,
) -> Iterator[Columns]:
    """Pack each shard, splitting oversized shards into chunks that are packed independently."""
    for shard, rows in groupby(encode_rows(batches, vocabulary, end_id), itemgetter(0)):
        base_sequence_id = shard << _SEQUENCE_BITS
        for chunk in chunk_by_weight(
            _enumerate_copies(rows), lambda row: len(row[-1]) + 32, pool_tokens
        ):
            keys, copy_indices, token_ids = zip(*chunk)
            packed = assign_to_sequences(
                list(map(len, token_ids)), capacity, hidden_size
            )
            for pieces in chunk_by_weight(
                packed, lambda p: p.length, _TOKENS_PER_OUTPUT_BATCH
            ):
                yield {
                    "doc_id": [keys[p.document] for p in pieces],
                    "copy": [copy_indices[p.document] for p in pieces],
                    "start": [p.start for p in pieces],
                    "length": [p.length for p in pieces],
                    "doc_tokens": [len(token_ids[p.document]) for p in pieces],
                    "sequence_id": [base_sequence_id + p.sequence for p in pieces],
                    "offset": [p.offset for p in pieces],
                    "cost": [attention_cost(p.length, hidden_size) for p in pieces],
                    "token_ids": [
                        token_ids[p.document][p.start :][: p.length].tobytes()
                        for p in pieces
                    ],
                }
            base_sequence_id += packed[-1].sequence + 1


def _enumerate_copies(copy_groups: Iterable[tuple]) -> Iterator[tuple]:
    for (_, key), duplicates in groupby(copy_groups, itemgetter(1, 2)):
        for dup_idx, (*_, first_copy, n_copies, token_ids) in enumerate(duplicates):
            yield from (
                (key, dup_idx + first_copy + i, token_ids) for i in range(n_copies)
            )

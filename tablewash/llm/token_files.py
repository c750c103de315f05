"""Read and write token ids, compressed with a single corpus-wide Huffman code.

A token folder holds two Parquet tables and a ``report.json``:

``code.parquet``    ``id``, ``length``: the code lengths that define the canonical Huffman code.
``blocks.parquet``  one row per block of whole documents; files and rows are in document order.

Given the code, each block can be decoded independently. Its columns are ``start``, the number of
tokens in earlier blocks; ``doc_ids`` and ``doc_tokens``, its document ids and their token counts;
``bits``, the encoded bitstream; and ``checkpoints``, the bit offset of every ``interval``-th token,
at which decoding can begin.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    Batches,
    Columns,
    chunk_by_weight,
    map_batches,
    iter_rows,
    columns_to_numpy,
)
from tablewash.llm.columns import null_to_empty
from tablewash.llm.huffman import MAX_CODE_LENGTH, HuffmanCode, compute_code_lengths
from tablewash.llm.staging import freeing_shuffles
from tablewash.llm.tokenizing import ID_TYPE, Vocabulary, encode_rows
from tablewash.schema import require_columns
from tablewash.sources.catalog import table_path
from tablewash.sources.output import JobOutput
from tablewash.sources.scratch import materialize

_DOCUMENT_FIELDS = "part int, start long, doc_ids array<long>, doc_tokens array<long>"
_RAW_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, n_tokens long, ids binary, distinct_ids array<int>, id_counts array<int>"
_ENCODED_BLOCK_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, interval int, checkpoints array<long>, bits binary"
)


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    output_dir: str | None = None,
    max_code_bits: int = 18,
    block_tokens: int = 1 << 18,
    checkpoint_interval: int = 256,
    key: str = "doc_id",
    text: str = "text",
) -> str:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``key`` order.

    Returns the new token folder, ``<output_dir>/tokens``, which is published atomically. Texts are
    tokenized once. Only the token counts, at most one per vocabulary entry, and one total per
    partition are collected to the driver.

    A null or empty text yields only ``end_id``. A text longer than ``block_tokens`` produces an
    oversized block. Rows with duplicate keys are all written, ordered by a hash of their text, and
    null keys sort last. Empty input produces a folder with no blocks. Other columns are ignored.
    """
    require_columns(docs, key, text)
    if not 1 <= max_code_bits <= MAX_CODE_LENGTH:
        raise ValueError(f"max_code_bits must be from 1 to {MAX_CODE_LENGTH}")
    if min(block_tokens, checkpoint_interval) < 1:
        raise ValueError("block_tokens and checkpoint_interval must be positive")
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer)
    output = JobOutput(spark, output_dir, "tokens")

    # Identical rows can be split across partitions, so heavy duplication does not skew one task.
    sort_keys = [F.asc_nulls_last("key"), "tie", "origin"]
    sorted_docs = (
        docs.select(
            F.col(key).cast("long").alias("key"), null_to_empty(text).alias("text")
        )
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id(), "key", "text")
    )
    block_options = {
        "vocabulary": vocabulary,
        "end_id": end_id,
        "block_tokens": block_tokens,
    }
    with freeing_shuffles(spark):
        raw_blocks = materialize(
            map_batches(
                sorted_docs, _build_raw_blocks, _RAW_BLOCK_SCHEMA, **block_options
            )
        )
        ids, counts = _count_token_ids(raw_blocks)
        code = HuffmanCode(ids, compute_code_lengths(counts, max_code_bits))
        part_starts = _partition_offsets(raw_blocks)
        encoded_blocks = map_batches(
            raw_blocks.drop("distinct_ids", "id_counts"),
            _encode_blocks,
            _ENCODED_BLOCK_SCHEMA,
            code=code,
            part_starts=part_starts,
            interval=checkpoint_interval,
        )
        partitioned_blocks = encoded_blocks.repartitionById(
            max(part_starts, default=0) + 1, "part"
        )
        output.write(
            "blocks", partitioned_blocks.sortWithinPartitions("start").drop("part")
        )
    code_lengths = pa.table({"id": code.ids, "length": code.lengths})
    output.write("code", spark.createDataFrame(code_lengths).coalesce(1))
    output.publish(
        end_id=end_id, n_tokens=int(counts.sum()), n_bits=int(counts @ code.lengths)
    )
    return str(output.folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``. ``start`` is the number
    of tokens in all earlier documents. ``token_ids`` holds little-endian unsigned 32-bit integers.
    Blocks are decoded by the task that reads them, without a shuffle.
    """
    code_lengths = spark.read.parquet(table_path(folder, "code")).toArrow()
    blocks = spark.read.parquet(table_path(folder, "blocks"))
    return map_batches(
        blocks.select(
            "start", "doc_ids", "doc_tokens", "interval", "checkpoints", "bits"
        ),
        _decode_documents,
        "doc_id long, start long, n_tokens long, token_ids binary",
        code=HuffmanCode(*columns_to_numpy(code_lengths, "id", "length")),
    )


def _count_token_ids(raw_blocks: DataFrame) -> list[np.ndarray]:
    counts = raw_blocks.select(
        F.inline(F.arrays_zip("distinct_ids", "id_counts"))
    ).toDF("id", "n")
    totals = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return columns_to_numpy(totals.sort_by("id"), "id", "n")


def _partition_offsets(raw_blocks: DataFrame) -> dict[int, int]:
    sizes = dict(sorted(raw_blocks.groupBy("part").agg(F.sum("n_tokens")).collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _build_raw_blocks(
    batches: Batches, vocabulary: Vocabulary, end_id: int, block_tokens: int
) -> Iterator[Columns]:
    """Yield blocks of token ids, as uint16 where they fit. ``start`` is partition-relative."""
    start = 0
    documents = encode_rows(batches, vocabulary, end_id)
    for block in chunk_by_weight(
        documents, lambda document: len(document[-1]), block_tokens
    ):
        partition_ids, keys, id_arrays = zip(*block)
        ids = np.concatenate(id_arrays)
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        yield {
            "part": partition_ids[:1],
            "start": [start],
            "doc_ids": [keys],
            "doc_tokens": [list(map(len, id_arrays))],
            "n_tokens": [len(ids)],
            "ids": [ids.astype("<u2" if len(counts) <= 1 << 16 else ID_TYPE).tobytes()],
            "distinct_ids": [distinct_ids.astype(np.int32)],
            "id_counts": [counts[distinct_ids].astype(np.int32)],
        }
        start += len(ids)


def _encode_blocks(
    batches: Batches, code: HuffmanCode, part_starts: dict[int, int], interval: int
) -> Iterator[Columns]:
    for partition_id, start, doc_ids, doc_tokens, n_tokens, ids in iter_rows(
        batches, at_once=1
    ):
        bits, checkpoints = code.encode(
            np.frombuffer(ids, f"<u{len(ids) // n_tokens}"), interval
        )
        yield {
            "part": [partition_id],
            "start": [part_starts[partition_id] + start],
            "doc_ids": [doc_ids],
            "doc_tokens": [doc_tokens],
            "interval": [interval],
            "checkpoints": [checkpoints],
            "bits": [bits],
        }


def _decode_documents(batches: Batches, code: HuffmanCode) -> Iterator[Columns]:
    for start, doc_ids, doc_tokens, interval, checkpoints, bits in iter_rows(
        batches, at_once=1
    ):
        end_offsets = np.cumsum(doc_tokens)
        ids = code.decode(bits, checkpoints, interval, end_offsets[-1])
        yield {
            "doc_id": doc_ids,
            "start": start + end_offsets - doc_tokens,
            "n_tokens": doc_tokens,
            "token_ids": [
                token_ids.tobytes() for token_ids in np.split(ids, end_offsets[:-1])
            ],
        }

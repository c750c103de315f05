"""Small helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Iterable]

# An odd multiplier that spreads eight bytes over the high bits of a word: 2**64 / golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame, function: Callable[..., Iterator[Columns]], schema: str, **arguments
) -> DataFrame:
    """``mapInArrow`` for a ``function(batches, **arguments)`` that yields dicts of columns."""
    row_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(row_type)

    def run(batches: Batches) -> Batches:
        for columns in function(
            (batch for batch in batches if batch.num_rows), **arguments
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker process lives on, and would otherwise hold this memory through later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, row_type)


def chunk_by_weight(
    items: Iterable[Item], weigh: Callable[[Item], int], target: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each of which ends as soon as it weighs ``target``."""
    group, weight = [], 0
    for item in items:
        group.append(item)
        weight += weigh(item)
        if weight >= target:
            yield group
            group, weight = [], 0
    if group:
        yield group


def iter_rows(batches: Batches, at_once: int = 256) -> Iterator[tuple]:
    """The rows as tuples, converted a few at a time because they may hold long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def sliding_uint64(data: bytes) -> np.ndarray:
    """At each position up to the end: the next eight bytes, or zeros, as a little-endian word."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs, in any column, from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts

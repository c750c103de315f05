"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet, so they outlive any executor, and Spark knows
their true size when it plans the next step. Loops free their own earlier passes. Returned
DataFrames may still read the other tables, so those are left for a retention policy to expire.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.files import SharedPath

_LEAST_INPUT_PER_PART = 1 << 20

_local_root: str | None = None


def set_local_root(folder: str) -> None:
    """Set the fallback scratch directory for local sessions (default: the warehouse directory)."""
    global _local_root
    _local_root = folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tablewash/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return a DataFrame backed by the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage."""
    return write_table(coalesce_small_partitions(df), new_scratch_path(df.sparkSession))


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    return IterationState().save(df, condition)


class IterationState:
    """Materialized loop state that retains only the latest iteration."""

    def __init__(self) -> None:
        self._latest: SharedPath | None = None

    def save(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Materialize and count as in ``materialize_and_count``, then delete the previous iteration.

        DataFrames that read the previous iteration must not be used afterwards.
        """
        path = SharedPath(df.sparkSession, new_scratch_path(df.sparkSession))
        observation = Observation()
        observed_df = coalesce_small_partitions(df).observe(
            observation, F.count_if(condition).alias("n")
        )
        saved_df = write_table(observed_df, str(path))
        if self._latest:
            self._latest.delete()
        self._latest = path
        return saved_df, observation.get["n"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` in bytes; very large if the size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to avoid writing many small files.

    Adaptive query execution also does this, but only when enabled, and not for a union of many
    DataFrames.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_shuffle_partitions <= n_cores:
        return df
    n_partitions = n_cores * max(
        1, math.ceil(input_bytes(df) / _LEAST_INPUT_PER_PART / n_cores)
    )
    return df.coalesce(n_partitions) if n_partitions < n_shuffle_partitions else df

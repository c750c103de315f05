"""Helpers for limiting shuffle disk usage and training sample sizes in corpus jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion instead of at garbage collection.

    Once a step is materialized, its shuffle files are never read again, and they can be as large
    as the corpus.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_by_hash(
    df: DataFrame, column: str, n_rows: int, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of ``column``.

    ``n_rows`` is the approximate row count of ``df``. Rows are prefiltered so that partitions do
    not each send ``sample_size`` rows to the final sort.
    """
    normalized_hash = F.pmod(F.xxhash64(column), F.lit(1 << 53)) / (1 << 53)
    return (
        df.filter(normalized_hash * n_rows < 1.1 * sample_size + 100)
        .orderBy(normalized_hash)
        .limit(sample_size)
    )

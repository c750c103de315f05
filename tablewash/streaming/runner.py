"""Run streaming queries that write to stored tables."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.files import SharedPath

log = logging.getLogger(__name__)

# State grows with the data, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream_df: DataFrame,
    job_dir: SharedPath,
    process_batch: Callable[[int, DataFrame], None],
) -> None:
    """Process all available data with ``process_batch(version, batch_df)``, then stop.

    Versions start at 1. After a crash Spark replays the last batch with the same version and
    rows, so writing it to a ``StoredTable`` under that version gives exactly-once semantics. For
    a streaming aggregation, each batch contains only the updated groups.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_id + 1, batch_df))
        .option("checkpointLocation", str(job_dir / "_checkpoint"))
        .trigger(availableNow=True)
    )
    with _state_defaults(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("%s is up to date", job_dir)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

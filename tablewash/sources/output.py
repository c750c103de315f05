"""Atomic job output.

A job writes its tables and ``report.json`` to a staging directory and publishes them with a single
rename to ``<output_dir>/<job>``. An interrupted job therefore never exposes partial output, and
published results are never overwritten. The directory can be used as input to another job.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.session import run_concurrently
from tablewash.sources.catalog import table_path
from tablewash.sources.files import SharedPath
from tablewash.sources.scratch import new_scratch_path, write_table

log = logging.getLogger(__name__)

REPORT_FILENAME = "report.json"


def output_root(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return the given output directory, defaulting to a new scratch path."""
    return SharedPath(spark, output_dir or new_scratch_path(spark))


def new_staging_path(folder: SharedPath) -> SharedPath:
    """Return a unique staging path under ``folder`` that Spark's readers ignore."""
    return folder / f"_staging-{uuid.uuid4().hex}"


def read_report(job_folder: SharedPath) -> dict[str, Any]:
    return json.loads((job_folder / REPORT_FILENAME).read_text())


class JobOutput:
    """Stages and publishes the tables and report of a single job run."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        root = output_root(spark, output_dir)
        self.folder = root / job
        if self.folder.exists():
            raise FileExistsError(
                f"{self.folder} holds finished results; use another folder"
            )
        self._spark, self._job = spark, job
        self._staging = new_staging_path(root)
        self._schemas: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a table and return a DataFrame that reads it, valid until ``publish``."""
        self._schemas[name] = df.schema
        return write_table(df, table_path(str(self._staging), name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage independent tables concurrently using ``write``."""
        staged_dfs = run_concurrently(
            self._spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, staged_dfs))

    def write_routed(self, df: DataFrame, route: Column, names: Sequence[str]) -> None:
        """Stage each row in the table named by ``route``, in a single pass over ``df``."""
        routed_path = self._staging / "_routed"
        df.withColumn("route", route).write.partitionBy("route").parquet(
            str(routed_path)
        )
        for name in names:
            partition_path = routed_path / f"route={name}"
            if partition_path.exists():
                partition_path.move_to(
                    SharedPath(self._spark, table_path(str(self._staging), name))
                )
                self._schemas[name] = df.schema
            else:
                self.write(name, df.limit(0))

    def publish(self, **report: Any) -> None:
        """Save and log the report, and atomically publish all staged output."""
        (self._staging / REPORT_FILENAME).write_text(
            json.dumps(report, indent=2, default=str)
        )
        self._staging.move_to(self.folder)
        for step, metrics in report.pop("steps", {}).items():
            log.info("%s, step %s: %s", self._job, step, metrics)
        log.info("%s published %s: %s", self._job, self.folder, report)

    def read(self, name: str) -> DataFrame:
        """Read a table from this run after it has been published."""
        reader = self._spark.read.schema(self._schemas[name])
        return reader.parquet(table_path(str(self.folder), name))

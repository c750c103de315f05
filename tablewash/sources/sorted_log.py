"""An append-only table that lets a stream look up a micro-batch's keys without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.totals import any_true, literal_rows
from tablewash.sources.files import SharedPath
from tablewash.sources.output import new_staging_path

_KEY_RANGES = 64


class SortedLog:
    """An LSM-style log stored as runs of Parquet files, each sorted by the integer column ``key``.

    Versions are consecutive and start at 1. Like a carry in a binary counter, each new run is merged
    with the runs that span no more versions than it does. So n versions occupy at most log2(n) + 1
    runs, and a row is rewritten about that many times. Writing an existing version is a no-op.
    """

    def __init__(self, folder: SharedPath, schema: str, key: str):
        self.folder = folder
        self.schema = schema
        self.key = key

    def append(self, version: int, df: DataFrame) -> None:
        if self._run(version).exists():
            return
        to_compact_df = self._scan(
            [
                run
                for run in _runs_for_version(version - 1)
                if run not in _runs_for_version(version)
            ]
        )
        merged_df = (
            df.select(to_compact_df.columns)
            .union(to_compact_df)
            .repartitionByRange(self.key)
        )
        staging = new_staging_path(self.folder)
        merged_df.sortWithinPartitions(self.key).write.parquet(str(staging))
        staging.move_to(self._run(version))

    def read(self) -> DataFrame:
        run_names = [name for name in self.folder.children() if name.startswith("run-")]
        return self._scan(
            _runs_for_version(
                int(run_names[-1].removeprefix("run-")) if run_names else 0
            )
        )

    def read_near(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Read the rows at version ``as_of`` that match a key in ``keys_df``.

        The result may also include rows with nearby keys. Parquet statistics let Spark skip the
        files and pages outside the key ranges.
        """
        log_df = self._scan(_runs_for_version(as_of))
        return log_df.filter(_key_range_filter(keys_df, self.key)) if as_of else log_df

    def _scan(self, runs: list[int]) -> DataFrame:
        if not runs:
            return literal_rows(self.folder.spark, [], self.schema)
        paths = (str(self._run(run)) for run in runs)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _run(self, version: int) -> SharedPath:
        return self.folder / f"run-{version:010d}"


def _runs_for_version(version: int) -> list[int]:
    """Return the runs that make up a version, one for each set bit in the version number."""
    return [
        version >> bit << bit
        for bit in range(version.bit_length())
        if version >> bit & 1
    ]


def _key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few tight ranges covering the keys; an isolated key gets its own range."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // _KEY_RANGES).bit_length())
    ranges = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return any_true(F.col(key).between(lower, upper) for _, lower, upper in ranges)

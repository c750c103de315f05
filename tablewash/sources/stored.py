"""A versioned Parquet table maintained by incremental and streaming jobs.

Each change is a numbered version: an immutable directory committed with a single rename.
Writes are idempotent per version, so an interrupted job can safely be rerun.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tablewash.operators.duplicates import keep_last
from tablewash.operators.totals import literal_rows
from tablewash.session import run_concurrently
from tablewash.sources.files import SharedPath
from tablewash.sources.output import new_staging_path

_CHANGES, _SNAPSHOT = "changes-", "snapshot-"
_VERSION_COLUMN = "_version"


class StoredTable:
    """A merge-on-read table that upserts rows by ``key``, or appends them if there is no key.

    A write stores only the changed rows. Reads merge the changes with the latest snapshot, and a
    keyed table is compacted into a new snapshot after ``compact_after`` change versions. Writing a
    row whose ``tombstone`` column is true deletes the stored row with the same key.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        key: Sequence[str] = (),
        compact_after: int = 16,
        tombstone: str | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.compact_after = compact_after
        self.tombstone = tombstone

    def last_version(self) -> int:
        """Return the latest version number, or -1 for a new table."""
        snapshots, changes = self._live_versions()
        return max(snapshots + changes, default=-1)

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` (at most one row per key), unless the table has already reached ``version``."""
        if version > self.last_version():
            self._publish(_CHANGES, version, df)
            self._compact_if_due()

    def adopt(self, version: int, staged_path: SharedPath) -> None:
        """Commit staged files as ``version``, unless that version already exists."""
        target = self._path(_CHANGES, version)
        if not target.exists():
            staged_path.move_to(target)

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, unless it has already reached ``version``."""
        if version > self.last_version():
            self._publish(_SNAPSHOT, version, df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of`` if given."""
        snapshots, changes = self._live_versions(as_of)
        if not changes:
            return self._scan(_SNAPSHOT, snapshots).drop(_VERSION_COLUMN)
        df = self._scan(_CHANGES, changes)
        if self.key and len(changes) > 1:
            df = keep_last(df, self.key, [_VERSION_COLUMN])
        if snapshots:
            snapshot_df = self._scan(_SNAPSHOT, snapshots)
            if self.key:
                snapshot_df = snapshot_df.join(
                    df,
                    [snapshot_df[k].eqNullSafe(df[k]) for k in self.key],
                    "left_anti",
                )
            df = snapshot_df.unionByName(df)
        return (df.filter(~F.col(self.tombstone)) if self.tombstone else df).drop(
            _VERSION_COLUMN
        )

    def written_at(self, version: int) -> DataFrame:
        """Return the change rows written in ``version``."""
        exists = self._path(_CHANGES, version).exists()
        return self._scan(_CHANGES, [version] if exists else []).drop(_VERSION_COLUMN)

    def _publish(self, prefix: str, version: int, df: DataFrame) -> None:
        staging = new_staging_path(self.folder)
        self._stamp(df, F.lit(version)).write.parquet(str(staging))
        staging.move_to(self._path(prefix, version))

    def _compact_if_due(self) -> None:
        _, changes = self._live_versions()
        if self.key and len(changes) >= self.compact_after:
            self._publish(_SNAPSHOT, changes[-1], self.read())

    def _stamp(self, df: DataFrame, version: Column) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*columns, version.cast("long").alias(_VERSION_COLUMN))

    def _scan(self, prefix: str, versions: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType(list(self.schema)).add(_VERSION_COLUMN, LongType())
        if not versions:
            return literal_rows(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(str(self._path(prefix, v)) for v in versions)
        )

    def _live_versions(self, as_of: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions after it."""
        names = self.folder.children()
        max_version = float("inf") if as_of is None else as_of
        snapshots = [
            v for v in _parse_numeric_suffixes(names, _SNAPSHOT) if v <= max_version
        ][-1:]
        snapshot_version = max(snapshots, default=-1)
        return snapshots, [
            v
            for v in _parse_numeric_suffixes(names, _CHANGES)
            if snapshot_version < v <= max_version
        ]

    def _path(self, prefix: str, version: int) -> SharedPath:
        return self.folder / f"{prefix}{version:010d}"


def write_tables_at_version(
    version: int, changes: Mapping[StoredTable, DataFrame]
) -> None:
    """Write one version of several tables concurrently. A rerun completes any missing writes."""
    spark = next(iter(changes)).folder.spark
    run_concurrently(spark, lambda table: table.write(version, changes[table]), changes)


def write_routed(
    version: int, df: DataFrame, route: Column, tables: Sequence[StoredTable]
) -> None:
    """Append each row to the table at index ``route``, in a single pass.

    Each table reads back only the columns in its own schema.
    """
    staging = new_staging_path(tables[0].folder)
    routed_df = df.withColumns(
        {_VERSION_COLUMN: F.lit(version).cast("long"), "part": route.cast("int")}
    )
    routed_df.write.partitionBy("part").parquet(str(staging))
    for index in _parse_numeric_suffixes(staging.children(), "part="):
        tables[index].adopt(version, staging / f"part={index}")


def _parse_numeric_suffixes(names: Sequence[str], prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )

"""A merge-on-read Parquet table with one current row per key, for small incremental updates.

Rewriting a large table for every micro-batch would cost far more than the batch itself. Instead,
each batch writes only its changed rows to a versioned directory, and reads merge these changes
with the latest full snapshot. Changes are periodically compacted into a new snapshot.

Change versions are consecutive, starting at 1. A version is visible only once committed, so an
interrupted write leaves the previous state intact, and writing a version is idempotent. Concurrent
writers are not supported.

Tables used for key lookups are bucketed, so that only the incoming batch is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpledge.schemas import LONG, TEXT, struct
from parcelpledge.session import use_utc
from parcelpledge.sources import buckets, filesystem
from parcelpledge.sources.tables import empty_dataframe, replace_parquet

INSERT = "insert"
UPDATE = "update"
UPSERT = "upsert"
DELETE = "delete"

_SNAPSHOTS, _CHANGES = "snapshots", "changes"


class OutOfOrder(ValueError):
    """Raised when changes are submitted with an out-of-sequence version number."""


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path``, whose ``keys`` must be its leading columns and non-null.

    ``bucket_by`` is the subset of ``keys`` used for lookups. The bucket count is fixed to the
    session's shuffle partition count at the first write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    compact_after: int = 64

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max([self._snapshot_version(), *self._pending_versions()])

    def awaits(self, version: int) -> bool:
        """Return True if ``version`` is next and False if already committed; otherwise raise."""
        next_version = max(self.version, 0) + 1
        if not 1 <= version <= next_version:
            raise OutOfOrder(
                f"{self.path} takes number {next_version} next, not {version}."
            )
        return version == next_version

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already has a committed version."""
        if self.version < 0:
            self._write(df.select(*self.schema.names), _SNAPSHOTS, 0)

    def apply(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes``, which must have a ``change_type`` column and at most one row per key."""
        if not self.awaits(version):
            return
        self._write(
            changes.select("change_type", *self.schema.names), _CHANGES, version
        )
        if len(self._pending_versions()) >= self.compact_after:
            self.compact()

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of ``df`` by key and commit them as ``version``."""
        self.apply(df.withColumn("change_type", F.lit(UPSERT)), version)

    def changes(self, version: int) -> DataFrame:
        """Return the change records committed in ``version``."""
        return self._read((_CHANGES, version)).select("change_type", *self.schema.names)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on ``bucket_by`` (or ``keys``)."""
        snapshot_version = self._snapshot_version()
        snapshot = [(_SNAPSHOTS, snapshot_version)] if snapshot_version >= 0 else []
        pending = [(_CHANGES, version) for version in self._pending_versions()]
        df = self._read(*snapshot, *pending)
        if only is not None:
            df = buckets.look_up(df, only, self.bucket_by or self.keys)
        if len(snapshot + pending) > 1:
            value_columns = [name for name in df.columns if name not in self.keys]
            latest_row = F.max_by(F.struct(*value_columns), "version").alias("row")
            df = df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "row.*")
        return df.where(~F.col("change_type").eqNullSafe(DELETE)).select(
            *self.schema.names
        )

    def compact(self) -> str:
        """Compact pending changes into a snapshot and return its directory of plain Parquet files."""
        if pending := self._pending_versions():
            self._write(self.read(), _SNAPSHOTS, pending[-1])
        return self._folder(_SNAPSHOTS, self._snapshot_version())

    def superseded(self) -> list[str]:
        """List directories older than the latest snapshot, which a retention policy can expire."""
        snapshot_version = self._snapshot_version()
        return [
            self._folder(kind, version)
            for kind in (_SNAPSHOTS, _CHANGES)
            for version in self._versions(kind)
            if version < snapshot_version
        ]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _versions(self, kind: str) -> list[int]:
        names = filesystem.list_subfolders(self.spark, f"{self.path}/{kind}")
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _is_committed(self, kind: str, version: int) -> bool:
        return filesystem.is_committed(self.spark, self._folder(kind, version))

    def _snapshot_version(self) -> int:
        versions_desc = reversed(self._versions(_SNAPSHOTS))
        return next(
            (
                version
                for version in versions_desc
                if self._is_committed(_SNAPSHOTS, version)
            ),
            -1,
        )

    def _pending_versions(self) -> list[int]:
        """Probe for versions committed after the snapshot; a listing would slow with every batch."""
        candidates = count(max(self._snapshot_version(), 0) + 1)
        return list(
            takewhile(lambda version: self._is_committed(_CHANGES, version), candidates)
        )

    def _bucket_count(self) -> int:
        """Return the bucket count, which the first write records as a marker directory's name."""
        folder = f"{self.path}/buckets"
        if not filesystem.list_subfolders(self.spark, folder):
            filesystem.mark_committed(
                self.spark, f"{folder}/{buckets.default_bucket_count(self.spark)}"
            )
        return int(filesystem.list_subfolders(self.spark, folder)[0])

    def _read(self, *parts: tuple[str, int]) -> DataFrame:
        """Read the given snapshot and change versions in a single scan."""
        schema = struct(*self.schema, change_type=TEXT, version=LONG)
        if not parts:
            return empty_dataframe(self.spark, schema)
        subpaths = ",".join(
            self._folder(*part).removeprefix(f"{self.path}/") for part in parts
        )
        pattern = f"{self.path}/{{{subpaths}}}"
        if self.bucket_by:
            return buckets.read(
                self.spark, pattern, schema, self.bucket_by, self._bucket_count()
            )
        return use_utc(self.spark).read.schema(schema).parquet(pattern)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df = df.withColumn("version", F.lit(version).cast(LONG))
        if self.bucket_by:
            buckets.write(
                df, self._folder(kind, version), self.bucket_by, self._bucket_count()
            )
        else:
            replace_parquet(df, self._folder(kind, version))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes from ``old_df`` to ``new_df``, both unique by ``key``.

    Deletes contain the old row; inserts and updates contain the new row. Comparison is null-safe.
    """
    values = F.struct(*(name for name in new_df.columns if name != key))
    joined_df = old_df.select(key, values.alias("old")).join(
        new_df.select(key, values.alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    return (
        joined_df.where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            change_type.alias("change_type"), key, F.coalesce("new", "old").alias("row")
        )
        .select("change_type", key, "row.*")
    )

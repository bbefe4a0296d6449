"""Versioned Parquet tables that stay consistent across failed or retried writes.

This follows the idempotent ``foreachBatch`` sink pattern. Each write goes to a new version directory, which is committed
once Spark adds the ``_SUCCESS`` marker. Streams derive the version from the batch ID, and committed writes are skipped.
"""

import posixpath
import time
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.changes import upsert
from rollcall.operators.joins import KeyFilter
from rollcall.session import table_codec
from rollcall.sources.files import HadoopPath

# Compact the table after this many upserts to limit the number of directories merged on read.
MAX_UPSERTS = 8
# Pre-filtering before a shuffle is worthwhile only if the table exceeds both this total size and this size per key.
SMALL_TABLE_BYTES = 64 << 20
BYTES_PER_WANTED_KEY = 200
# Retain superseded versions for this long so that in-flight queries can finish.
GRACE_SECONDS = 3_600

# Version directories are named v<version>-<kind>-<attempt>.
_FULL, _CHANGES = "full", "changes"
_VERSION_GLOB = "v[0-9]*-{full,changes}"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _VersionFolder(NamedTuple):
    version: int
    is_full: bool
    path: str


class VersionedTable:
    """A single-writer, merge-on-read table made up of the latest full snapshot and subsequent changes.

    With ``keys``, which must be non-null, changes are upserts that replace all rows with a matching key. Otherwise they
    are appended. Each write returns a DataFrame over the written files to avoid recomputation downstream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema if isinstance(schema, str) else schema.toDDL()
        self.keys = keys
        # Directories written by this instance: active ones, and superseded ones with the time they were replaced.
        self._written: list[_VersionFolder] = []
        self._replaced: list[tuple[float, _VersionFolder]] = []

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        HadoopPath(self.spark, self.path).make_folder()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(
            (
                commit.version
                for commit in _list_committed_folders(self.spark, self.path)
            ),
            default=0,
        )

    def folders(self, version: int | None = None) -> list[str]:
        """Return the active directories as of ``version`` (default: latest), oldest first."""
        return _list_active_folders(self.spark, self.path, version)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema. ``limit(0)`` lets the optimizer eliminate joins to it."""
        return self.spark.read.schema(self.schema).parquet().limit(0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        paths = self.folders(version)
        if len(paths) < 2 or not self.keys:
            return self._merge(paths)
        # Merging the changes separately avoids shuffling the large base snapshot when the changes are small.
        return upsert(self._merge(paths[:1]), self._merge(paths[1:]), self.keys)

    def look_up(self, wanted: KeyFilter) -> DataFrame:
        """Return a superset of the rows matching ``wanted``. Large tables are pre-filtered before any shuffle."""
        paths = self.folders()
        cumulative_sizes = accumulate(
            HadoopPath(self.spark, path).size() for path in paths
        )
        threshold_bytes = max(
            SMALL_TABLE_BYTES, wanted.key_count * BYTES_PER_WANTED_KEY
        )
        return self._merge(
            paths,
            (
                wanted
                if any(size > threshold_bytes for size in cumulative_sizes)
                else None
            ),
        )

    def replace(
        self, df: DataFrame, version: int | None = None, **options
    ) -> DataFrame:
        """Overwrite the table with ``df``. ``options`` are passed to the Parquet writer."""
        return self._write(df, _FULL, version, options)

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert or append ``df``. Columns outside the table's schema are returned here but ignored by ``read``."""
        if self.keys and len(self.folders()) > MAX_UPSERTS:
            self.replace(self.read().hint("rebalance"), self.version())
        return self._write(df, _CHANGES, version, {})

    def _write(
        self, df: DataFrame, kind: str, version: int | None, options: dict
    ) -> DataFrame:
        version = self.version() + 1 if version is None else version
        prefix = f"v{version:010d}-{kind}"
        if existing_commits := _list_committed_folders(self.spark, self.path, prefix):
            commit = existing_commits[0]
        else:
            commit = _VersionFolder(
                version, kind == _FULL, f"{self.path}/{prefix}-{uuid4().hex}"
            )
            output_df = (
                df.withColumn("_version", F.lit(version).cast("bigint"))
                if self.keys
                else df
            )
            output_df.write.options(**_SUCCESS_MARKER_OPTIONS, **options).parquet(
                commit.path, compression=table_codec(self.spark)
            )
            self._tidy_up_after(commit)
        return self.spark.read.schema(df.schema).parquet(commit.path)

    def _tidy_up_after(self, latest_commit: _VersionFolder) -> None:
        """Delete this instance's superseded directories after the grace period. Those from earlier runs are kept."""
        now = time.monotonic()
        if latest_commit.is_full:
            self._replaced += [(now, commit) for commit in self._written]
            self._written = []
        self._written.append(latest_commit)
        while self._replaced and now - self._replaced[0][0] >= GRACE_SECONDS:
            _, commit = self._replaced.pop(0)
            HadoopPath(self.spark, commit.path).remove()

    def _merge(
        self, paths: Sequence[str], wanted: KeyFilter | None = None
    ) -> DataFrame:
        """Read the given directories. For keyed tables, keep only the rows from each key's latest version."""
        if not paths:
            return self.empty()
        df = self.spark.read.schema(f"{self.schema}, _version bigint").parquet(*paths)
        if wanted:
            df = wanted.narrow(df)
        if self.keys and len(paths) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.drop("_version", "_age")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the written rows. A failed write leaves the previous data intact."""
    return VersionedTable(df.sparkSession, path, df.schema).replace(df)


def leftovers(spark: SparkSession, root: str) -> list[str]:
    """List superseded and uncommitted table directories under ``root``, safe to delete once their job has drained."""
    paths = HadoopPath(spark, root).find(f"*/{_VERSION_GLOB}-*")
    active_paths = {
        path
        for table in set(map(posixpath.dirname, paths))
        for path in _list_active_folders(spark, table)
    }
    return [path for path in paths if path not in active_paths]


def _list_committed_folders(
    spark: SparkSession, path: str, write: str = _VERSION_GLOB
) -> list[_VersionFolder]:
    """Return one committed attempt for each write matching the ``write`` glob, oldest first."""
    commits = {}
    for version_dir in map(
        posixpath.dirname, HadoopPath(spark, path).find(f"{write}-*/_SUCCESS")
    ):
        version, kind, _ = posixpath.basename(version_dir).removeprefix("v").split("-")
        commits[version, kind] = _VersionFolder(
            int(version), kind == _FULL, version_dir
        )
    return sorted(commits.values())


def _list_active_folders(
    spark: SparkSession, path: str, version: int | None = None
) -> list[str]:
    commits = [
        commit
        for commit in _list_committed_folders(spark, path)
        if version is None or commit.version <= version
    ]
    snapshot_index = max(
        (index for index, commit in enumerate(commits) if commit.is_full), default=0
    )
    return [commit.path for commit in commits[snapshot_index:]]

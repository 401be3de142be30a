"""A versioned Parquet table with atomic, idempotent commits.

Plain Parquet cannot be updated in place: overwriting a folder breaks concurrent readers, and an
interrupted write loses data. Instead, each commit writes new files for the affected dates and then
publishes a small manifest that maps every date partition to its current folder::

    data/<commit>/Day=2024-10-01/part-*.parquet
    manifests/000000000007.json

Readers see the previous version until the manifest is published. Old versions are never deleted;
:meth:`VersionedTable.obsolete_folders` lists them for use by a retention policy.
"""

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import filesystem
from tickloom.scratch import staged
from tickloom.sinks.parquet import collect_partition_dates
from tickloom.sources.parquet import read_folders

# Partition values as formatted by ``collect_partition_dates``, or None for the whole table.
PartitionDates = Collection[str] | None


class ChangeId(NamedTuple):
    """Idempotency key used to skip replayed changes. ``sequence`` increases within each source."""

    source: str
    sequence: int = 0


class VersionedTable:
    """A snapshot of the table at ``path`` when opened, plus commits made through this instance.

    Writers specify the ``date_column`` to partition by. Without one, every commit rewrites the
    whole table, which is fine for small tables. Only one writer is supported at a time; a writer
    that detects a conflicting commit fails without modifying the table.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str | None = None):
        self.spark = spark
        self.path = path
        self._date_column = date_column
        self._manifest = {"version": 0, "schema": None, "commits": {}, "applied": {}}
        if manifest_names := filesystem.list_names(spark, f"{path}/manifests"):
            manifest_json = filesystem.read_text(
                spark, f"{path}/manifests/{manifest_names[-1]}"
            )
            self._manifest = json.loads(manifest_json)

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist yet."""
        return self._manifest["version"]

    def has_applied(self, change: ChangeId) -> bool:
        """Return whether ``change`` has already been committed."""
        return self._manifest["applied"].get(change.source, -1) >= change.sequence

    def read(self, dates: PartitionDates = None) -> DataFrame:
        """Read the given date partitions without listing files in any other partition."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        commits = self._manifest["commits"]
        existing_dates = sorted(
            commits if dates is None else commits.keys() & set(dates)
        )
        partition_paths = [
            f"{self.path}/data/{commits[day]}/Day={day}" for day in existing_dates
        ]
        return read_folders(
            self.spark, StructType.fromJson(self._manifest["schema"]), partition_paths
        )

    def replace(
        self,
        df: DataFrame,
        dates: PartitionDates = None,
        change: ChangeId | None = None,
    ) -> None:
        """Atomically overwrite the given date partitions with ``df``."""
        if change and self.has_applied(change):
            return
        new_commits = self._write(df)
        commits = self._manifest["commits"]
        replaced_dates = set(commits if dates is None else dates)
        retained_commits = {
            day: commit for day, commit in commits.items() if day not in replaced_dates
        }
        if conflicts := retained_commits.keys() & new_commits.keys():
            raise ValueError(
                f"rows fall on days that are not being replaced: {sorted(conflicts)}"
            )
        manifest = {
            "version": self.version + 1,
            "schema": df.schema.jsonValue(),
            "commits": retained_commits | new_commits,
            "applied": self._manifest["applied"] | dict([change] if change else []),
        }
        manifest_path = f"{self.path}/manifests/{manifest['version']:012d}.json"
        filesystem.write_text_atomic(self.spark, manifest_path, json.dumps(manifest))
        self._manifest = manifest

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        change: ChangeId | None = None,
        dates: PartitionDates = None,
    ) -> None:
        """Merge partial results with the existing rows for the same dates, using ``combine``.

        If ``dates`` is omitted, the input is staged to find the affected partitions. Other
        partitions are not rewritten, so empty input is a no-op.
        """
        if change and self.has_applied(change):
            return
        if not self.version:
            self.replace(combine(df), change=change)
        elif dates is None and self._date_column:
            observation = Observation()
            observed_df = df.observe(
                observation,
                collect_partition_dates(F.col(self._date_column).cast("date")),
            )
            with staged(self.spark, observed_df) as staged_df:
                self.merge(staged_df, combine, change, observation.get["Days"])
        elif dates is None or dates:
            self.replace(combine(self.read(dates).unionByName(df)), dates, change)

    def obsolete_folders(self) -> list[str]:
        """List data folders not referenced by this version. Call only when no writer is running."""
        commits = self._manifest["commits"]
        return [
            f"{self.path}/data/{commit}/{name}"
            for commit in filesystem.list_names(self.spark, f"{self.path}/data")
            for name in filesystem.list_names(self.spark, f"{self.path}/data/{commit}")
            if commits.get(name.removeprefix("Day=")) != commit
        ]

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` as an unpublished commit and return a map of partition date to commit ID."""
        commit = uuid.uuid4().hex
        commit_dir = f"{self.path}/data/{commit}"
        if self._date_column:
            dated_df = df.withColumn("Day", F.col(self._date_column).cast("date"))
            dated_df.hint("rebalance", "Day").write.parquet(
                commit_dir, partitionBy="Day"
            )
        else:
            df.write.parquet(f"{commit_dir}/Day=all")
        partition_names = filesystem.list_names(self.spark, commit_dir)
        return {name.removeprefix("Day="): commit for name in partition_names}

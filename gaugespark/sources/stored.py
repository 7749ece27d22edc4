"""Parquet tables with atomic appends and upserts that stay consistent if a job is interrupted.

Each write goes to a new folder inside the table and becomes visible only once it is recorded in the commit log.
Writes are therefore atomic, their cost is proportional to the rows written, and no file is modified or deleted
while it is being read. Labelled writes are idempotent, which makes reruns and replayed micro-batches safe.
Concurrent writers use optimistic concurrency control: a read-modify-write passes the version it read, and is
rejected if the table has changed since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from gaugespark.functions import clock
from gaugespark.scaling.joins import anti_join_keys
from gaugespark.scaling.tasks import small_tasks
from gaugespark.sources.folders import Folder
from gaugespark.sources.write_log import ConcurrentWriteError, Commit, CommitLog

MONTH_COLUMN = "month_start"
# Spark's partition value for rows with a null timestamp.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum attempts for a write without ``if_version`` that keeps conflicting with concurrent writers.
_MAX_ATTEMPTS = 5

# Partition filter: takes the first day of a month and returns whether to read that month.
MonthFilter = Callable[[dt.date], bool] | None


class StoredTable:
    """An append-only table. If ``month_of`` names a timestamp column, each write is partitioned by its month."""

    #: The Parquet compression codec for new files, or None for the session default.
    compression: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, month_of: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.month_of = month_of
        self.key: list[str] = []
        self._log = CommitLog(self.folder)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return self._log.history().version

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.history().has(label)

    def append(
        self, df: DataFrame, label: str | None = None, if_version: int | None = None
    ) -> int:
        """Append rows, unless this label is already committed, and return a version that contains them.

        With ``if_version``, raises :class:`ConcurrentWriteError` unless the commit directly follows that version.
        """
        for _ in range(_MAX_ATTEMPTS if if_version is None else 1):
            history = self._log.history()
            if label and history.has(label):
                return history.version
            if if_version in (None, history.version):
                commit = Commit.of_rows(history.version + 1, label)
                self._store(df, commit, history.live())
                with suppress(ConcurrentWriteError):
                    self._log.commit(commit)
                    return commit.number
        raise ConcurrentWriteError(
            f"another writer has changed {self.folder} in the meantime"
        )

    def read(
        self, month_filter: MonthFilter = None, version: int | None = None
    ) -> DataFrame:
        """Read the table at the latest or an earlier ``version``. Later writes do not affect the result.

        ``month_filter`` prunes the partitions of a month-partitioned table. Files of other months are never opened.
        """
        return self._combined(self._live(version), month_filter)

    def compact(self) -> list[str]:
        """Rewrite the table as one snapshot and return the folders that the latest version no longer references.

        Deleting those is left to the owner's retention policy. The log must be kept, because it records which labels
        have been committed. Raises :class:`ConcurrentWriteError` if another write commits first.
        """
        return self._fold(self._live(), 0)

    def compact_newest(self, max_folders: int) -> list[str]:
        """Like :meth:`compact`, but merge only the newest folders, and only once a read needs ``max_folders`` of them.

        A folder is included when the later ones cover at least as many writes as it does, so old rows are rarely
        rewritten. If another write commits first, compaction is deferred to the next call.
        """
        commits = self._live()
        eligible_indexes = (
            i
            for i, commit in enumerate(commits)
            if commit.number - commit.since < commits[-1].number - commit.number
        )
        if len(commits) >= max(max_folders, 2):
            with suppress(ConcurrentWriteError):
                return self._fold(commits, next(eligible_indexes, len(commits) - 2))
        return []

    def _fold(self, commits: list[Commit], start_index: int) -> list[str]:
        snapshot = Commit.of_snapshot(
            commits[-1].number + 1, commits[start_index].since
        )
        self._store_snapshot(commits[:start_index], commits[start_index:], snapshot)
        self._log.commit(snapshot)
        return [f"{self.folder}/{commit.name}" for commit in commits[start_index:]]

    def _live(self, version: int | None = None) -> list[Commit]:
        if not (commits := self._log.history().live(version)):
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return commits

    def _store(
        self, df: DataFrame, commit: Commit, prior_commits: Sequence[Commit]
    ) -> None:
        """Write the data files for a commit that will follow ``prior_commits``."""
        versioned_df = self._stamp(df, commit.number)
        self._store_columns(versioned_df)
        self._write(versioned_df, self.folder / commit.name)
        self._schema = self._schema or versioned_df.schema

    def _store_columns(self, df: DataFrame) -> None:
        # Persist the schema as an empty file, since a read that prunes every partition still needs it.
        if self.month_of and not self.folder.find("columns/*.parquet"):
            df.limit(0).write.parquet(f"{self.folder}/columns", "append")

    def _write(self, df: DataFrame, folder: Folder, *outer_partition_cols: str) -> None:
        """Write rows partitioned by ``outer_partition_cols``, then by month if the table is month-partitioned."""
        partition_cols = list(outer_partition_cols)
        if self.month_of:
            partition_cols.append(MONTH_COLUMN)
            df = df.withColumn(
                MONTH_COLUMN, clock.month_of(self.month_of)
            ).sortWithinPartitions(*partition_cols, *self.key)
        with small_tasks(df):
            df.write.parquet(
                str(folder), partitionBy=partition_cols, compression=self.compression
            )

    def _store_snapshot(
        self,
        prior_commits: Sequence[Commit],
        compacted_commits: Sequence[Commit],
        snapshot: Commit,
    ) -> None:
        """Write the data files for a snapshot that will replace ``compacted_commits``."""
        df = (
            self._combined(compacted_commits)
            if prior_commits
            else self.read(version=compacted_commits[-1].number)
        )
        if self.month_of:
            rebalanced_df = (
                df.withColumn(MONTH_COLUMN, clock.month_of(self.month_of))
                .hint("rebalance", MONTH_COLUMN)
                .drop(MONTH_COLUMN)
            )
        else:
            rebalanced_df = df.hint("rebalance")
        self._store(rebalanced_df, snapshot, prior_commits)

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        return df

    def _combined(
        self, commits: Sequence[Commit], month_filter: MonthFilter = None
    ) -> DataFrame:
        """Return the merged rows of consecutive commits."""
        return self._scan(commits, month_filter)

    def _scan(self, commits: Sequence[Commit], month_filter: MonthFilter) -> DataFrame:
        paths = [commit.name for commit in commits]
        if self.month_of:
            partitions = self.folder.find(f"{{{','.join(paths)}}}/{MONTH_COLUMN}=*")
            if month_filter:
                non_null_partitions = (
                    path
                    for path in partitions
                    if not path.endswith(_NULL_MONTH_PARTITION)
                )
                partitions = [
                    path
                    for path in non_null_partitions
                    if month_filter(dt.date.fromisoformat(path[-10:]))
                ]
            paths = ["columns", *partitions]
        elif month_filter:
            raise ValueError(f"{self.folder} is not laid out by month")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(
            *(f"{self.folder}/{path}" for path in paths), recursiveFileLookup=True
        )
        self._schema = df.schema
        return df


class KeyedTable(StoredTable):
    """A merge-on-read table in which each write replaces all earlier rows with a matching key.

    The first write is the base and holds most of the data. Reads anti-join it with the keys of later writes and never
    shuffle all of it; :meth:`compact` merges those writes in once they have grown. Key columns must not be null.
    """

    # Rows sorted by key repeat long timestamp sequences, which zstd compresses and the default codec does not.
    compression = "zstd"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        month_of: str | None = None,
    ) -> None:
        if month_of and month_of not in key:
            raise ValueError(
                "all versions of a row must lie in one month, so month_of must be part of the key"
            )
        super().__init__(spark, path, month_of)
        self.key = list(key)

    def upsert(
        self, df: DataFrame, label: str | None = None, if_version: int | None = None
    ) -> int:
        """Insert or replace rows by key. A row whose optional ``_removed`` column is true deletes its key."""
        return self.append(df, label, if_version)

    @staticmethod
    def load_together(
        tables: Mapping[str, KeyedTable],
        df: DataFrame,
        table_name_col: str,
        staging: Folder,
    ) -> None:
        """Bulk-load new tables that share a layout in a single job, routing each row by ``table_name_col``.

        ``staging`` must be on the tables' file system and must not exist yet.
        """
        first_table = next(iter(tables.values()))
        versioned_df = first_table._stamp(df, 1)
        first_table._write(versioned_df, staging, table_name_col)
        for name, table in tables.items():
            if staging.find(f"{table_name_col}={name}"):
                commit = Commit.of_rows(1, None)
                table._store_columns(versioned_df.drop(table_name_col))
                (staging / f"{table_name_col}={name}").publish_as(
                    table.folder / commit.name
                )
                table._log.commit(commit)
            else:
                table.upsert(df.limit(0).drop(table_name_col), if_version=0)

    def read(
        self, month_filter: MonthFilter = None, version: int | None = None
    ) -> DataFrame:
        return (
            super()
            .read(month_filter, version)
            .filter("NOT _removed")
            .drop("_write", "_removed")
        )

    def _combined(
        self, commits: Sequence[Commit], month_filter: MonthFilter = None
    ) -> DataFrame:
        base_commit, *delta_commits = commits
        base_df = self._scan([base_commit], month_filter)
        return (
            merge_changes(
                base_df,
                self._scan(delta_commits, month_filter),
                self.key,
                len(delta_commits),
            )
            if delta_commits
            else base_df
        )

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        is_removed = col("_removed") if "_removed" in df.columns else lit(False)
        return df.withColumns({"_removed": is_removed, "_write": lit(version)})


def merge_changes(
    base_df: DataFrame, changes_df: DataFrame, key: list[str], num_commits: int
) -> DataFrame:
    """Upsert the changes from ``num_commits`` later commits, keeping the rows with the highest ``_write`` per key."""
    unchanged_df = anti_join_keys(base_df, changes_df.select(*key))
    if num_commits > 1:
        newest_first = Window.partitionBy(*key).orderBy(desc("_write"))
        changes_df = (
            changes_df.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )
    return unchanged_df.unionByName(changes_df)

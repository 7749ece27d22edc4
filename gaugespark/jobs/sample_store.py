"""A read-optimised samples table that tracks each point's period of record.

Every write produces two datasets, which are published atomically in one commit::

    rows/month_start=<date>/bucket=<n>/    readings and tombstones, sorted by point and timestamp
    extents/                               per affected point: bucket, first and last timestamp, row count

Points are bucketed by measurement type, so a query by type or site reads only some buckets. However many points are
selected, a join with the extents resolves them to their buckets and to the months in which their records overlap the
requested dates. Files in other partitions are neither opened nor listed. Spark's dynamic partition pruning would still
list them all, and is silently skipped whenever it cannot reuse a broadcast. Catalog queries read only the extents.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from gaugespark.functions import clock, exact
from gaugespark.functions.clock import ALL_TIME, Period
from gaugespark.functions.summaries import record_periods
from gaugespark.operators import catalog
from gaugespark.scaling.joins import PackedLookup, join_lookup, semi_join_keys
from gaugespark.scaling.lineage import materialize_with_metrics
from gaugespark.scaling.tasks import small_tasks
from gaugespark.sources.checksums import get_monthly_time_ranges
from gaugespark.sources.demand import SliceDemand
from gaugespark.sources.folders import Folder
from gaugespark.sources.samples import SampleSource, PointSelection
from gaugespark.sources.schemas import SCHEMAS
from gaugespark.sources.stored import (
    MONTH_COLUMN,
    KeyedTable,
    MonthFilter,
    merge_changes,
)
from gaugespark.sources.tables import Network, SourceBackedTelemetry, Telemetry
from gaugespark.sources.write_log import Commit

_READING_KEY = ["point_id", "ts"]
_PARTITION_COLUMNS = [MONTH_COLUMN, "bucket"]
_ENTRY_SCHEMA = f"point_id long, ts timestamp_ntz, value double, _removed boolean, _write int, {MONTH_COLUMN} date, bucket int"
_EXTENT_SCHEMA = "point_id long, bucket int, from_ts timestamp_ntz, to_ts timestamp_ntz, row_count long, _write int"


@dataclass(frozen=True)
class BucketLayout:
    """The scheme for assigning a store's new points to buckets.

    Each type in ``mtypes`` has a dedicated group of buckets, and all other types are hashed into ``mixed_groups``
    shared groups. Each group has ``shards`` buckets; size this so that one month of one bucket fills about one file.
    A point keeps its bucket until the store is compacted, so both the layout and a point's type may change at any time.
    """

    shards: int = 1
    mtypes: Sequence[str] = (*catalog.HYDROMETRIC_MTYPES, catalog.RAINFALL_DEPTH)
    mixed_groups: int = 2

    def __post_init__(self) -> None:
        if self.shards < 1 or self.mixed_groups < 1:
            raise ValueError("a layout needs at least one shard and one mixed group")

    def bucket(self, mtype: Column) -> Column:
        """Return the bucket for the row's ``point_id``, given its lower-case measurement type or null."""
        mtype_position = array_position(
            lit([name.lower() for name in self.mtypes]).cast("array<string>"), mtype
        )
        mixed_group = len(self.mtypes) + pmod(xxhash64(mtype), lit(self.mixed_groups))
        group = when(mtype_position > 0, mtype_position - 1).otherwise(mixed_group)
        return (
            group * self.shards + pmod(xxhash64("point_id"), lit(self.shards))
        ).cast("int")


class StoredSamples(SampleSource):
    """A sample source backed by a range of consecutive commits in a store."""

    def __init__(self, folder: Folder, commits: Sequence[Commit]) -> None:
        self._spark = folder.spark
        self._folders = [folder / commit.name for commit in commits]

    @cached_property
    def extents(self) -> DataFrame:
        """Each point's bucket and period of record, including points whose rows have all been deleted."""
        dfs = [
            self._spark.read.schema(_EXTENT_SCHEMA).parquet(f"{folder}/extents")
            for folder in self._folders
        ]
        return _merge_latest_by_key(dfs, ["point_id"]).drop("_write")

    @property
    def periods(self) -> DataFrame:
        return self.extents.filter("row_count > 0").drop("bucket")

    @cached_property
    def samples(self) -> DataFrame:
        return _drop_tombstones(self.entries())

    def scan(
        self, points: DataFrame | None = None, period: Period = ALL_TIME
    ) -> DataFrame:
        extents = self.extents
        if points is not None:
            extents = extents.join(
                points.select("point_id").distinct(), "point_id", "left_semi"
            )
        return self._covering(extents, *period.bounds()).filter(period.holds("ts"))

    def scan_for(self, demand: SliceDemand) -> DataFrame:
        extents = self.extents.join(demand.rows, "point_id")
        return self._covering(extents, col("start_ts"), col("end_ts")).filter(
            demand.period.holds("ts")
        )

    def scan_days(self, days: DataFrame) -> DataFrame:
        extents = self.extents.join(get_monthly_time_ranges(days), "point_id")
        return self._covering(extents, col("start_ts"), col("end_ts"))

    def entries(
        self, partition_filter: Callable[[dt.date, int], bool] | None = None
    ) -> DataFrame:
        """Return the current readings and tombstones, optionally pruned by ``partition_filter(month, bucket)``."""
        dfs = []
        for rows_dir in (folder / "rows" for folder in self._folders):
            paths = (
                [
                    f"{rows_dir}/{name}"
                    for name in rows_dir.find("*=*/*=*")
                    if partition_filter(*_place(name))
                ]
                if partition_filter
                else [rows_dir]
            )
            dfs.append(
                self._spark.read.schema(_ENTRY_SCHEMA)
                .option("basePath", str(rows_dir))
                .parquet(*map(str, paths))
            )
        return _merge_latest_by_key(dfs, _READING_KEY)

    def _covering(self, extents: DataFrame, start: Column, end: Column) -> DataFrame:
        """Read the partitions that overlap any extent between ``start`` and ``end``. A null bound is open-ended."""
        clipped = extents.withColumns(
            {"first": greatest("from_ts", start), "last": least("to_ts", end)}
        )
        by_month = clipped.filter("row_count > 0 AND first <= last").groupBy(
            "bucket", clock.month_of("first")
        )
        month_ranges = defaultdict(list)
        # Safe to collect: there is at most one row per bucket and month, regardless of the number of points.
        for bucket, first, last in by_month.agg(
            F.max(clock.month_of("last"))
        ).collect():
            month_ranges[bucket].append((first, last))
        entries = self.entries(
            lambda month, bucket: any(
                first <= month <= last for first, last in month_ranges[bucket]
            )
        )
        return _drop_tombstones(entries)


class SampleStore(KeyedTable):
    """A samples table keyed by non-null ``point_id`` and ``ts``. An upsert replaces all rows with the same key.

    ``network`` provides the measurement types used to bucket new points. Points missing from it are still stored.
    Writes are atomic and may be labelled, as in any :class:`~gaugespark.sources.stored.KeyedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        network: Network,
        layout: BucketLayout = BucketLayout(),
    ) -> None:
        super().__init__(spark, path, _READING_KEY, month_of="ts")
        self.network, self.layout = network, layout

    def telemetry(self, version: int | None = None) -> Telemetry:
        """Return the network and a snapshot of the samples at ``version`` (default: latest), usable by any operator."""
        return SourceBackedTelemetry(
            self.network, StoredSamples(self.folder, self._live(version))
        )

    def remove(
        self,
        readings: DataFrame,
        label: str | None = None,
        if_version: int | None = None,
    ) -> int:
        """Delete all rows that match the given ``point_id`` and ``ts`` keys."""
        tombstones = (
            readings.select(*_READING_KEY)
            .distinct()
            .withColumns({"value": lit(None), "_removed": lit(True)})
        )
        return self.upsert(tombstones, label, if_version)

    def changes(self, since: int, version: int | None = None) -> DataFrame | None:
        """Return the ``point_id`` and ``ts`` keys written or deleted after version ``since``, or a superset of them.

        Returns None if the changes cannot be isolated because the initial load or a full compaction came after ``since``.
        """
        live_commits = self._live(version)
        if live_commits[0].number > since:
            return None
        if newer_commits := [
            commit for commit in live_commits if commit.number > since
        ]:
            return (
                StoredSamples(self.folder, newer_commits)
                .entries()
                .select(*_READING_KEY)
            )
        return self.spark.createDataFrame([], _ENTRY_SCHEMA).select(*_READING_KEY)

    def _combined(
        self, commits: Sequence[Commit], month_filter: MonthFilter = None
    ) -> DataFrame:
        return (
            StoredSamples(self.folder, commits)
            .entries(month_filter and (lambda month, _: month_filter(month)))
            .drop(*_PARTITION_COLUMNS)
        )

    def _store(
        self, df: DataFrame, commit: Commit, prior_commits: Sequence[Commit]
    ) -> None:
        existing = StoredSamples(self.folder, prior_commits) if prior_commits else None
        self._store_rows(df, commit, existing)
        # Read back the written files so the extents match them even if the input changes while it is being read.
        written_df = StoredSamples(self.folder, [commit]).entries()
        self._store_extents(
            (
                _compute_updated_extents(written_df, existing)
                if existing
                else _compute_extents(written_df)
            ),
            commit,
        )

    def _store_snapshot(
        self,
        prior_commits: Sequence[Commit],
        compacted_commits: Sequence[Commit],
        commit: Commit,
    ) -> None:
        compacted = StoredSamples(self.folder, compacted_commits)
        if prior_commits:
            self._store_rows(compacted.entries(), commit, compacted)
            self._store_extents(compacted.extents, commit)
        else:
            self._store(compacted.samples, commit, [])

    def _store_rows(
        self, df: DataFrame, commit: Commit, existing: StoredSamples | None
    ) -> None:
        buckets = catalog.point_mtypes(self.network).select(
            "point_id", self.layout.bucket(col("mtype")).alias("new")
        )
        if existing:
            joined = buckets.join(existing.extents, "point_id", "full")
            buckets = joined.select("point_id", coalesce("bucket", "new").alias("new"))
        typed_columns = (
            col(field.name).cast(field.dataType) for field in SCHEMAS["samples"]
        )
        entries = self._stamp(df, commit.number).select(
            *typed_columns, "_removed", "_write"
        )
        lookup = PackedLookup(buckets)
        bucketed_df = lookup.attach_to(entries).select(
            *entries.columns,
            clock.month_of("ts").alias(MONTH_COLUMN),
            coalesce("new", self.layout.bucket(lit(None).cast("string"))).alias(
                "bucket"
            ),
        )
        # Rebalance so that small partitions get one file each and skewed partitions are split across many tasks.
        rebalanced_df = exact.decode_thousandths(
            exact.encode_thousandths(bucketed_df).hint("rebalance", *_PARTITION_COLUMNS)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, *_READING_KEY
        )
        with small_tasks(sorted_df):
            path = str(self.folder / commit.name / "rows")
            sorted_df.write.parquet(
                path, partitionBy=_PARTITION_COLUMNS, compression=self.compression
            )

    def _store_extents(self, extents: DataFrame, commit: Commit) -> None:
        versioned_df = extents.withColumn(
            "_write", lit(commit.number)
        ).sortWithinPartitions("point_id")
        versioned_df.write.parquet(str(self.folder / commit.name / "extents"))


def _place(folder: str) -> tuple[dt.date, int]:
    month, bucket = (segment.partition("=")[2] for segment in folder.split("/"))
    return dt.date.fromisoformat(month), int(bucket)


def _drop_tombstones(entries: DataFrame) -> DataFrame:
    return entries.filter("NOT _removed").select(*SCHEMAS["samples"].names)


def _merge_latest_by_key(dfs: Sequence[DataFrame], key: list[str]) -> DataFrame:
    base, *deltas = dfs
    return (
        merge_changes(base, reduce(DataFrame.unionByName, deltas), key, len(deltas))
        if deltas
        else base
    )


def _compute_extents(entries: DataFrame) -> DataFrame:
    """Compute the extent of every point in a commit's entries. Tombstones do not count towards it."""
    reading_ts = expr("IF(_removed, NULL, ts)")
    return entries.groupBy("point_id", "bucket").agg(
        F.min(reading_ts).alias("from_ts"),
        F.max(reading_ts).alias("to_ts"),
        count(reading_ts).alias("row_count"),
    )


def _compute_updated_extents(entries: DataFrame, existing: StoredSamples) -> DataFrame:
    """Compute the extents of the points affected by a commit, after merging its entries into the store.

    A reading outside its point's period of record cannot replace a row, so an append-only feed reads no stored samples.
    Entries inside the period are looked up in their own month and bucket to count the rows they replace. A point's
    full history is rescanned only if its first or last reading is deleted.
    """
    old_extents = existing.extents.selectExpr(
        "point_id", "(from_ts, to_ts, row_count) AS old"
    )
    joined = _compute_extents(entries).join(old_extents, "point_id", "left")
    extents = joined.selectExpr(
        "point_id",
        "bucket",
        "least(from_ts, old.from_ts) AS from_ts",
        "greatest(to_ts, old.to_ts) AS to_ts",
        "row_count + coalesce(old.row_count, 0) AS row_count",
    )
    overlapping = join_lookup(
        entries, joined.select("point_id", "old.*"), ["point_id"]
    ).filter("ts BETWEEN from_ts AND to_ts")
    keys = overlapping.groupBy(*_READING_KEY, *_PARTITION_COLUMNS).agg(
        expr("any(_removed AND ts IN (from_ts, to_ts)) AS shortens")
    )
    keys, metrics = materialize_with_metrics(
        keys, inside=count("*"), shortening=count_if("shortens")
    )
    if metrics["inside"]:
        partitions = set(
            map(tuple, keys.select(*_PARTITION_COLUMNS).distinct().collect())
        )
        candidates = _drop_tombstones(
            existing.entries(lambda *partition: partition in partitions)
        )
        replaced = semi_join_keys(
            candidates.select(*_READING_KEY), keys.select(*_READING_KEY)
        )
        with_replaced_counts = extents.join(
            replaced.groupBy("point_id").count(), "point_id", "left"
        )
        extents = with_replaced_counts.withColumn(
            "row_count", expr("row_count - coalesce(count, 0)")
        ).drop("count")
    if metrics["shortening"]:
        rescan_points = PointSelection(
            keys.filter("shortens").select("point_id").distinct()
        )
        remaining = join_lookup(
            existing.select(rescan_points).select(*_READING_KEY),
            keys.select(*_READING_KEY),
            _READING_KEY,
            "left_anti",
        )
        live_keys = remaining.union(_drop_tombstones(entries).select(*_READING_KEY))
        new_bounds = rescan_points.rows.join(
            record_periods(live_keys), "point_id", "left"
        )
        with_new_bounds = extents.join(
            new_bounds.selectExpr("point_id", "(from_ts, to_ts) AS ends"),
            "point_id",
            "left",
        )
        bound_exprs = {
            bound: expr(f"IF(ends IS NULL, {bound}, ends.{bound})")
            for bound in ("from_ts", "to_ts")
        }
        extents = with_new_bounds.withColumns(bound_exprs).drop("ends")
    return extents

"""Materialised hourly, daily and monthly rollups, so that coarse-grained reads avoid scanning the raw samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from gaugespark.functions import clock, exact
from gaugespark.functions.clock import Step
from gaugespark.functions.summaries import roll_up
from gaugespark.jobs.sample_store import SampleStore
from gaugespark.operators import catalog, resample
from gaugespark.scaling.joins import semi_join_keys
from gaugespark.scaling.tasks import materialize_in_small_tasks
from gaugespark.sources.folders import Folder
from gaugespark.sources.samples import SampleSource
from gaugespark.sources.stored import KeyedTable, MonthFilter
from gaugespark.sources.tables import SourceBackedTelemetry, Telemetry
from gaugespark.sources.tiered import (
    TieredSampleSource,
    tier_of_finer,
    build_tier,
    build_tiers,
    restore_derivable_values,
    nullify_derivable_values,
)
from gaugespark.sources.write_log import Commit

TIERS = {"hour": clock.HOURLY, "day": clock.DAILY, "month": clock.MONTHLY}

_SUMMARY_KEY = ["point_id", "ts"]
_MAX_PARTITIONS = 16
_STORE = "store"

# Filters to the rows needed to update the tier for a step. May return a superset unless ``exact_match`` is set.
_FilterFn = Callable[..., DataFrame]


class _TierTable(KeyedTable):
    """Summary table for one tier. Many summaries cover a single reading, so derivable values are not stored."""

    def _stamp(self, df: DataFrame, commit_number: int) -> DataFrame:
        return super()._stamp(nullify_derivable_values(df), commit_number)

    def _combined(
        self, commits: Sequence[Commit], months: MonthFilter = None
    ) -> DataFrame:
        return restore_derivable_values(super()._combined(commits, months))


class SummaryTiers:
    """Manages one table per tier in a folder. Sums are stored as exact components, so rollups lose no precision."""

    def __init__(
        self, spark: SparkSession, folder: str, tiers: Collection[str] = tuple(TIERS)
    ) -> None:
        self._tables = {
            tier: _TierTable(spark, f"{folder}/{tier}", _SUMMARY_KEY, "ts")
            for tier in TIERS
            if tier in tiers
        }
        self._folder = Folder(spark, folder)
        self._marks = self._folder / "caught_up"

    def build(self, samples_df: DataFrame) -> None:
        """Recompute every tier from all samples, writing only the summaries that differ from the stored ones.

        Only the finest tier reads the samples; the others are rolled up from it. On the initial load, the hourly and
        daily tiers are written together.
        """
        new_tables = {
            tier: table
            for tier, table in self._tables.items()
            if tier != "month" and not table.exists()
        }
        bulk_load_tables = new_tables if len(new_tables) > 1 else {}
        if bulk_load_tables:
            summaries_df = build_tiers(
                samples_df, {tier: TIERS[tier] for tier in bulk_load_tables}
            )
            KeyedTable.load_together(
                bulk_load_tables,
                summaries_df,
                "tier",
                self._folder.temporary("loading") / "rows",
            )
        self._update(
            samples_df, None, lambda df, step, exact_match=False: df, bulk_load_tables
        )

    def refresh(self, samples_df: DataFrame, changed_df: DataFrame) -> None:
        """Like :meth:`build`, but only for each point's days and months that contain a ``changed_df`` timestamp."""
        self._refresh(SampleSource(samples_df), changed_df)

    def catch_up(self, store: SampleStore) -> int:
        """Incrementally sync the tiers with a sample store and return the store version they now reflect.

        The store's commit log identifies the changes since the last sync, and only those months and buckets are read.
        The checkpoint is written last, so an interrupted run can safely be retried.
        """
        version = store.version()
        synced_version = self._caught_up().get(_STORE, 0)
        if version < synced_version:
            raise ValueError(
                f"these tiers summarise version {synced_version} of another store than {store.folder}"
            )
        if version > synced_version:
            source = store.telemetry(version).source
            changed_df = store.changes(synced_version, version)
            if changed_df is None:
                self.build(source.samples)
            else:
                self._refresh(source, changed_df)
            versions = {_STORE: version, **self._versions()}
            self._marks.mark(
                ".".join(f"{name}-{number:08d}" for name, number in versions.items())
            )
        return version

    def telemetry(self, raw: Telemetry | SampleStore) -> Telemetry:
        """Return telemetry for use with any operator, serving catalogs and reads from the tiers where possible.

        A store is read as of the last completed :meth:`catch_up`, ignoring later writes. Any other input must hold
        the same samples as the last :meth:`build` or :meth:`refresh`.
        """
        if isinstance(raw, SampleStore):
            if not (versions := self._caught_up()):
                raise FileNotFoundError(
                    f"the tiers have not caught up with {raw.folder} yet"
                )
            raw = raw.telemetry(versions[_STORE])
        else:
            versions = self._versions()
        tier_readers = {
            TIERS[tier]: partial(table.read, version=versions[tier])
            for tier, table in self._tables.items()
        }
        return SourceBackedTelemetry(raw, TieredSampleSource(raw.source, tier_readers))

    def _versions(self) -> dict[str, int]:
        return {tier: table.version() for tier, table in self._tables.items()}

    def _caught_up(self) -> dict[str, int]:
        """Return the store and tier versions from the latest checkpoint that covers all configured tiers."""
        for checkpoint in sorted(self._marks.find(f"{_STORE}-*"), reverse=True):
            versions = {
                name: int(number)
                for name, number in (part.split("-") for part in checkpoint.split("."))
            }
            if versions.keys() >= self._tables.keys():
                return versions
        return {}

    def _refresh(self, source: SampleSource, changed_df: DataFrame) -> None:
        day = clock.day_of("ts").alias("day")
        month = clock.month_of("ts").alias("month")
        changed_days_df = materialize_in_small_tasks(
            changed_df.select("point_id", day).distinct()
        )
        changed_months_df = materialize_in_small_tasks(
            changed_days_df.select(
                "point_id", clock.month_of("day").alias("month")
            ).distinct()
        )
        months = {
            row.month for row in changed_months_df.select("month").distinct().collect()
        }
        if not months or not self._tables:
            return

        def filter_to_changed(
            df: DataFrame, step: Step, exact_match: bool = False
        ) -> DataFrame:
            keys_df, period = (
                (changed_days_df, day)
                if step.divides(clock.DAILY)
                else (changed_months_df, month)
            )
            return semi_join_keys(df.select("*", period), keys_df, exact_match).select(
                *df.columns
            )

        scan_end = clock.MONTHLY.ceil(dt.datetime.combine(max(months), dt.time.max))
        samples_df = source.scan(
            changed_months_df,
            clock.Period.between(min(months), scan_end - clock.TIME_RESOLUTION),
        )
        candidates_df = filter_to_changed(
            samples_df.filter(clock.in_months("ts", months)),
            TIERS[next(iter(self._tables))],
        )
        self._update(
            materialize_in_small_tasks(candidates_df),
            months.__contains__,
            filter_to_changed,
        )

    def _update(
        self,
        samples_df: DataFrame,
        months: MonthFilter,
        filter_fn: _FilterFn,
        skip_tiers: Collection[str] = (),
    ) -> None:
        finest_table = next(iter(self._tables.values()), None)
        for tier, table in self._tables.items():
            if tier in skip_tiers:
                continue
            step = TIERS[tier]
            if table is finest_table:
                summaries_df = build_tier(samples_df, step)
            else:
                summaries_df = tier_of_finer(
                    filter_fn(finest_table.read(months), step), step
                )
            changes_df = (
                _diff_summaries(summaries_df, filter_fn(table.read(months), step))
                if table.exists()
                else summaries_df
            )
            # A false-positive day may have samples in files that were not scanned, so its summary must not be written.
            table.upsert(filter_fn(changes_df, step, exact_match=True))
            table.compact_newest(_MAX_PARTITIONS)

    def read(self, tier: str) -> DataFrame:
        """Return a tier's count, sum, min, max and mean for each point and period with at least one finite value."""
        summaries_df = self._tables[tier].read().filter("value_count > 0")
        return summaries_df.select(
            lit(tier).alias("tier"),
            "point_id",
            "ts",
            "value_count",
            exact.total().alias("value_sum"),
            "min_value",
            "max_value",
            (exact.total() / col("value_count")).alias("mean_value"),
        )

    def read_series(
        self,
        series_df: DataFrame,
        step: Step = clock.DAILY,
        decimals: int = resample.DEFAULT_DECIMALS,
        rules: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Resample from the coarsest tier that divides ``step``, with the same result as resampling the raw samples."""
        compatible_tables = [
            table for tier, table in self._tables.items() if TIERS[tier].divides(step)
        ]
        if not compatible_tables:
            raise ValueError(f"no tier divides {step}, so it needs the raw samples")
        labelled_df = catalog.label_points(
            roll_up(compatible_tables[-1].read(), step), series_df
        )
        return resample.with_aggregated_value(labelled_df, decimals, rules).select(
            "ext_site_id", "mtype", "point_id", "ts", "value"
        )


def _diff_summaries(target_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn ``stored_df`` into ``target_df``."""
    summary = struct(*target_df.drop(*_SUMMARY_KEY).columns)
    joined_df = target_df.select(*_SUMMARY_KEY, summary.alias("new")).join(
        stored_df.select(*_SUMMARY_KEY, summary.alias("old")), _SUMMARY_KEY, "full"
    )
    return joined_df.filter("new IS DISTINCT FROM old").selectExpr(
        *_SUMMARY_KEY, "new.*", "new IS NULL AS _removed"
    )

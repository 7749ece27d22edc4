"""Synchronise a sample store with a source that has no change log, such as the telemetry server.

Readings arrive months late and are updated and deleted in place, so a watermark-based incremental load would miss
changes, while a full reload is too expensive. Instead, both sides are checksummed per point and day (see
:mod:`~gaugespark.sources.checksums`), mismatched days are fetched, and only the changed readings are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gaugespark.functions import clock
from gaugespark.functions.clock import PeriodBound, Period
from gaugespark.jobs.sample_store import SampleStore
from gaugespark.scaling.joins import Lookup, join_lookup
from gaugespark.scaling.lineage import materialize_with_metrics
from gaugespark.scaling.tasks import materialize_in_small_tasks
from gaugespark.sources.checksums import POINT_DAY_KEY, find_mismatched_days
from gaugespark.sources.samples import SampleSource
from gaugespark.sources.schemas import SCHEMAS
from gaugespark.sources.tables import Telemetry

_READING_KEY = ["point_id", "ts"]
_SAMPLE_COLUMNS = SCHEMAS["samples"].names


@dataclass(frozen=True)
class MirrorResult:
    """The store's ``version`` after a run and the applied ``changes``, as returned by :func:`compare_samples`."""

    version: int
    changes: DataFrame


def mirror_samples(
    upstream: Telemetry,
    store: SampleStore,
    from_date: PeriodBound = None,
    to_date: PeriodBound = None,
) -> MirrorResult:
    """Synchronise the store's samples with ``upstream``, optionally limited to a date range.

    Stored readings that are missing upstream are deleted, so pass ``from_date`` if the source purges old readings that
    the store should retain. Rows with a null point or timestamp are dropped. A new store is loaded in one pass, and a
    run that finds no changes writes nothing. Rows added upstream during a run are picked up no later than the next run.

    All changes are applied in one commit. Raises :class:`~gaugespark.ConcurrentWriteError` if another writer commits
    first.
    """
    source = upstream.source
    period = Period.between(from_date, to_date)
    version = store.version()
    if not version:
        version = store.upsert(
            source.scan(None, period)
            .select(*_SAMPLE_COLUMNS)
            .dropna(subset=_READING_KEY),
            if_version=0,
        )
        loaded_df = store.read(version=version)
        return MirrorResult(version, compare_samples(loaded_df.limit(0), loaded_df))

    target = store.telemetry(version).source
    mismatched_days = find_mismatched_days(
        source.checksums(period), source.checksums_of(target.scan(None, period))
    )
    days = Lookup(materialize_in_small_tasks(mismatched_days), POINT_DAY_KEY)
    # Materialize so the comparison and the write see the same rows even if the source changes.
    source_df = materialize_in_small_tasks(
        _fetch_samples_for_days(days, source, period)
    )
    changes, metrics = materialize_with_metrics(
        compare_samples(_fetch_samples_for_days(days, target, period), source_df),
        rows=count("*"),
    )
    if metrics["rows"]:
        upserts = join_lookup(
            source_df, changes.select(*_READING_KEY), _READING_KEY, "left_semi"
        ).withColumn("_removed", lit(False))
        tombstones = changes.filter("new_rows = 0").select(
            *_READING_KEY, lit(True).alias("_removed")
        )
        version = store.upsert(
            upserts.unionByName(tombstones, allowMissingColumns=True),
            if_version=version,
        )
    return MirrorResult(version, changes)


def compare_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each (``point_id``, ``ts``) key whose values or duplicate counts differ between ``old`` and ``new``.

    ``change`` is ``inserted``, ``updated`` or ``removed``. ``old_rows`` and ``new_rows`` are each side's row counts.
    """
    combined = old.select(*_SAMPLE_COLUMNS, lit(False).alias("is_new")).union(
        new.select(*_SAMPLE_COLUMNS, lit(True))
    )
    value_counts = combined.groupBy(*_SAMPLE_COLUMNS).agg(
        expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new")
    )
    key_counts = value_counts.groupBy(*_READING_KEY).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        expr("any(old != new) AS differs"),
    )
    change_type = expr(
        "CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'removed' ELSE 'updated' END"
    )
    return key_counts.filter("differs").select(
        *_READING_KEY, change_type.alias("change"), "old_rows", "new_rows"
    )


def _fetch_samples_for_days(
    days: Lookup, source: SampleSource, period: Period
) -> DataFrame:
    candidates = (
        source.scan_days(days.rows)
        .filter(period.holds("ts"))
        .select(*_SAMPLE_COLUMNS, clock.day_of("ts").alias("day"))
    )
    return days.attach_to(candidates, "left_semi").select(*_SAMPLE_COLUMNS)

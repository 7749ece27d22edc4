"""The catalog of series: which point records which measurement type (mtype) at which external site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, lower

from gaugespark.functions import text
from gaugespark.operators.site_ids import site_external_ids
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.ranks import with_row_numbers
from gaugespark.sources.samples import PointSelection
from gaugespark.sources.tables import Network, Telemetry

# Measurement types recognized by the hydrological operators.
FLOW = "flow"
WATER_LEVEL = "water level"
RAINFALL = "rainfall"
RAINFALL_DEPTH = "rainfall depth"
HYDROMETRIC_MTYPES = [FLOW, WATER_LEVEL, RAINFALL]

SERIES_COLUMNS = (
    "ext_site_id",
    "mtype",
    "object_id",
    "site_id",
    "variant_id",
    "point_id",
)

NameFilter = str | list[str] | None


def mtype_counts(objects: DataFrame) -> DataFrame:
    """Count the objects that have a site by exact object name, ranked by descending count."""
    by_mtype = objects.filter("name IS NOT NULL").groupBy(col("name").alias("mtype"))
    counts = by_mtype.agg(count("site_id").alias("object_count"))
    ranked = with_row_numbers(counts, [], [desc("object_count"), "mtype"])
    return ranked.select(
        "mtype", "object_count", col("row_no").alias("sort_order")
    ).orderBy("sort_order")


def resolve_object_site_ids(sites: DataFrame, objects: DataFrame) -> DataFrame:
    """Map each object to its own external id, falling back to every id of its site. Drop objects with neither."""
    own_id = text.blank_to_null("ext_id").alias("own_id")
    mtype = lower("name").alias("mtype")
    object_ids = objects.select(own_id, mtype, "object_id", "site_id", "variant_id")
    inherited_ids = site_external_ids(sites).selectExpr(
        "ext_site_id", "site_id AS owner_id"
    )
    return (
        object_ids.join(
            inherited_ids, expr("site_id = owner_id AND own_id IS NULL"), "left"
        )
        .withColumn("ext_site_id", coalesce("own_id", "ext_site_id"))
        .filter("ext_site_id IS NOT NULL")
        .select(*SERIES_COLUMNS[:-1])
    )


def resolve_series(
    network: Network, mtypes: NameFilter = None, sites: NameFilter = None
) -> DataFrame:
    """Return one row per external site id and point, without scanning the samples.

    ``mtypes`` (case-insensitive) and ``sites`` (exact match) each accept a string, a list of strings, or None for all.
    Ids are resolved before filtering, so a filter never changes which site owns an id.
    """
    mtypes, sites = _as_list("mtypes", mtypes), _as_list("sites", sites)
    objects = resolve_object_site_ids(network.sites, network.objects)
    if mtypes is not None:
        objects = objects.filter(col("mtype").isin([mtype.lower() for mtype in mtypes]))
    if sites is not None:
        objects = objects.filter(col("ext_site_id").isin(sites))
    return objects.join(
        network.points.select("point_id", "object_id"), "object_id"
    ).select(*SERIES_COLUMNS)


def _as_list(arg_name: str, names: NameFilter) -> list[str] | None:
    if names is None:
        return None
    if isinstance(names, str):
        return [names]
    if isinstance(names, list) and all(isinstance(name, str | None) for name in names):
        return [name for name in names if name is not None]
    raise TypeError(
        f"{arg_name} takes one text, a list of texts or None, not {names!r}"
    )


def select_series(
    network: Network, mtypes: NameFilter = None, sites: NameFilter = None
) -> tuple[DataFrame, PointSelection | None]:
    """Return the matching series and a ``PointSelection`` to pass to a source. The selection is None if unfiltered."""
    series = resolve_series(network, mtypes, sites)
    if mtypes is None and sites is None:
        return series, None
    selection = PointSelection(series)
    return selection.rows, selection


def with_record_period(
    series: DataFrame, telemetry: Telemetry, selection: PointSelection | None = None
) -> DataFrame:
    """Add ``from_ts`` and ``to_ts``, which are null for a point without samples. ``selection`` must cover the series."""
    joined = series.join(telemetry.source.record_periods(selection), "point_id", "left")
    return joined.select(*series.columns, "from_ts", "to_ts")


def series_catalog(
    telemetry: Telemetry, mtypes: NameFilter = None, sites: NameFilter = None
) -> DataFrame:
    """Return the series with their periods of record, optionally filtered by mtype and site."""
    series, selection = select_series(telemetry, mtypes, sites)
    return with_record_period(series, telemetry, selection)


def point_mtypes(network: Network) -> DataFrame:
    """Join each point to its object's mtype, site and variant, whether or not it has an external id."""
    objects = network.objects.select(
        "object_id", lower("name").alias("mtype"), "site_id", "variant_id"
    )
    return network.points.select("point_id", "object_id").join(objects, "object_id")


def get_points_for_mtype(network: Network, mtype: str) -> DataFrame:
    """Return the point ids for ``mtype``, which must be lowercase."""
    return point_mtypes(network).filter(col("mtype") == mtype).select("point_id")


def get_samples_for_mtype(telemetry: Telemetry, mtype: str) -> DataFrame:
    """Return the samples for ``mtype``, which must be lowercase."""
    points = get_points_for_mtype(telemetry, mtype)
    return join_lookup(
        telemetry.source.scan(points), points, ["point_id"], "left_semi", reused=True
    )


def exclude_rain_gauges(df: DataFrame, network: Network) -> DataFrame:
    """Filter out rows from rain gauges, whose spikes between runs of zeros would be mistaken for outliers."""
    return join_lookup(
        df, get_points_for_mtype(network, RAINFALL), ["point_id"], "left_anti"
    )


def label_points(df: DataFrame, series: DataFrame) -> DataFrame:
    """Prepend external site id and mtype columns, emitting a row per external id and dropping points without one."""
    other_cols = [name for name in df.columns if name != "point_id"]
    labels = series.select("ext_site_id", "mtype", "point_id")
    return df.join(labels, "point_id").select(*labels.columns, *other_cols)

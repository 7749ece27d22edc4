"""Catalog queries and data quality audits for the monitoring network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.operators import audits, catalog, site_ids
from gaugespark.operators.read_requests import look_up_series
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.tables import Telemetry, read_table


def mtype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per measurement type, most frequent first."""
    return catalog.mtype_counts(read_table(spark, data_dir, "objects"))


def site_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each well number and numeric id to a single site."""
    return site_ids.site_external_ids(read_table(spark, data_dir, "sites"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series with its external site id and period of record."""
    return catalog.series_catalog(Telemetry.from_folder(spark, data_dir))


def series_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that match each read request's mtype and site filters."""
    requests = read_table(spark, data_dir, "read_requests").select(
        "request_id", "mtypes", "ext_site_ids"
    )
    return look_up_series(requests, series_catalog(spark, data_dir))


def record_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the first and last sample timestamp and the row count of each point using Spark SQL."""
    return Telemetry.from_folder(spark, data_dir).sql(
        "SELECT point_id, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS row_count FROM samples GROUP BY point_id"
    )


def site_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurement types and period of record of each external site."""
    return audits.build_site_inventory(series_catalog(spark, data_dir))


def site_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose external id is assigned to another site, and count their objects left without an id."""
    return site_ids.find_site_id_conflicts(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "objects")
    )


def site_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites linked by shared external ids, for example after a station is relocated."""
    return site_ids.group_site_aliases(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "objects")
    )


def uncatalogued_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points and readings that cannot be queried through the catalog, with the reason."""
    return audits.find_uncatalogued_points(Telemetry.from_folder(spark, data_dir))


def series_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that map to multiple points and measure how much their daily values differ."""
    return audits.find_series_clashes(Telemetry.from_folder(spark, data_dir))


def mtype_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group measurement type names that differ only in case or whitespace, with the most common spelling."""
    variants = read_table(spark, data_dir, "object_variants")
    return audits.group_mtype_spellings(
        read_table(spark, data_dir, "objects"), variants
    )


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, points and sites by measurement type and month, with subtotals."""
    return audits.build_network_rollup(Telemetry.from_folder(spark, data_dir))

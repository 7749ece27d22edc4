"""Catalog audit reports: site inventories, uncatalogued points, and duplicate series and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    grouping_id,
    isnull,
    lit,
    lower,
    min_by,
    sort_array,
    struct,
    when,
)

from gaugespark.functions import clock, text
from gaugespark.functions.summaries import record_periods
from gaugespark.operators import catalog
from gaugespark.operators.resample import resample
from gaugespark.scaling.joins import Lookup, with_group_aggregates
from gaugespark.sources.tables import Telemetry


def build_site_inventory(series: DataFrame) -> DataFrame:
    """Summarise a catalog per external site: mtypes, point and site counts, and overall time range."""
    return series.groupBy("ext_site_id").agg(
        sort_array(collect_set("mtype")).alias("mtypes"),
        count("*").alias("point_count"),
        count_if(isnull("from_ts")).alias("empty_points"),
        count_distinct("site_id").alias("site_count"),
        F.min("from_ts").alias("from_ts"),
        F.max("to_ts").alias("to_ts"),
    )


def find_uncatalogued_points(telemetry: Telemetry) -> DataFrame:
    """Find points in the points or samples table that resolve to no series, with the first broken reference."""
    point_reasons = (
        telemetry.points.select("point_id", "object_id")
        .join(
            telemetry.objects.selectExpr("object_id", "site_id", "true AS has_object"),
            "object_id",
            "left",
        )
        .join(
            telemetry.sites.selectExpr("site_id", "true AS has_site"), "site_id", "left"
        )
        .selectExpr(
            "point_id",
            "CASE WHEN has_site THEN 'site_without_id' WHEN has_object THEN 'unknown_site' "
            "ELSE 'unknown_object' END AS reason",
        )
    )
    return (
        point_reasons.join(record_periods(telemetry.samples), "point_id", "full")
        .join(catalog.resolve_series(telemetry), "point_id", "left_anti")
        .fillna({"reason": "unknown_point", "row_count": 0})
        .select("point_id", "reason", "row_count", "to_ts")
    )


def find_series_clashes(telemetry: Telemetry) -> DataFrame:
    """Find site and mtype pairs with multiple points, and the spread of their daily values on overlapping days."""
    series_key = ["ext_site_id", "mtype"]
    series = catalog.resolve_series(telemetry).select(*series_key, "point_id")
    clashing_points = Lookup(
        with_group_aggregates(series, series_key, {"points": count("*")}).filter(
            "points > 1"
        ),
        ["point_id"],
    )
    clashes = clashing_points.rows.groupBy(*series_key).agg(
        sort_array(collect_list("point_id")).alias("point_ids")
    )
    daily_spreads = (
        resample(clashing_points.narrow(telemetry.samples), clashing_points.rows)
        .groupBy(*series_key, "ts")
        .agg(when(count("value") > 1, F.max("value") - F.min("value")).alias("spread"))
    )
    spread_stats = daily_spreads.groupBy(*series_key).agg(
        count("spread").alias("shared_days"),
        F.max("spread").alias("max_spread"),
        avg("spread").alias("mean_spread"),
    )
    return clashes.join(spread_stats, series_key, "left").fillna({"shared_days": 0})


def group_mtype_spellings(objects: DataFrame, variants: DataFrame) -> DataFrame:
    """Group object names after normalising case and whitespace, with each group's most common spelling and variant."""
    counts = (
        objects.filter("name IS NOT NULL")
        .groupBy("name", "variant_id")
        .agg(count("*").alias("objects"))
        .withColumn("clean_name", text.normalise_whitespace(lower("name")))
    )
    spellings = (
        counts.groupBy("clean_name", "name")
        .agg(F.sum("objects").alias("objects"))
        .groupBy("clean_name")
        .agg(
            F.sum("objects").alias("object_count"),
            sort_array(collect_list("name")).alias("spellings"),
            min_by("name", struct(-col("objects"), "name")).alias("usual_spelling"),
        )
    )
    most_common_variants = (
        counts.groupBy("clean_name", "variant_id")
        .agg(F.sum("objects").alias("objects"))
        .join(variants, "variant_id")
        .groupBy("clean_name")
        .agg(
            min_by("name", struct(-col("objects"), "variant_id")).alias("usual_variant")
        )
    )
    return spellings.join(most_common_variants, "clean_name", "left")


def build_network_rollup(telemetry: Telemetry) -> DataFrame:
    """Count rows, points and sites by mtype and month, with subtotals for each and a grand total.

    Samples are pre-aggregated to one row per point and month, so the cube and its exact distinct counts
    expand that small table rather than the raw readings.
    """
    point_months = telemetry.samples.groupBy(
        "point_id", clock.month_of("ts").alias("month")
    ).agg(count("*").alias("rows"), count_if(isnull("value")).alias("nulls"))
    labelled = point_months.join(
        catalog.point_mtypes(telemetry), "point_id", "left"
    ).withColumns(
        {
            "mtype": coalesce("mtype", lit("unknown")),
            "year_month": date_format("month", "yyyy-MM"),
        }
    )
    grains = {0: "mtype_month", 1: "mtype", 2: "month", 3: "total"}
    totals = labelled.cube("mtype", "year_month").agg(
        text.map_lookup(grouping_id(), grains).alias("grain"),
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_values"),
        count_distinct("point_id").alias("point_count"),
        count_distinct("site_id").alias("site_count"),
    )
    return totals.fillna("all", ["mtype", "year_month"]).select(
        "grain",
        "mtype",
        "year_month",
        "row_count",
        "null_values",
        "point_count",
        "site_count",
    )

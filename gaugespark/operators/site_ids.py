"""Assign user-facing external ids to sites and resolve conflicts between sites that share an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gaugespark.functions import text
from gaugespark.scaling.components import connected_components
from gaugespark.scaling.joins import with_group_aggregates


def filter_eligible_sites(sites: DataFrame) -> DataFrame:
    """Return the sites eligible for an external id. A blank ``ext_id`` excludes a site; a null one does not."""
    return sites.filter(~text.strip("ext_id").eqNullSafe(""))


def well_claims(sites: DataFrame) -> DataFrame:
    """Return a claim on the well number for each eligible site whose name starts with one."""
    return _build_claims(sites, text.extract_well_number("name"), "well")


def numeric_claims(sites: DataFrame) -> DataFrame:
    """Return a claim on its own ``ext_id`` for each eligible site whose ``ext_id`` starts with a digit."""
    return _build_claims(sites, text.extract_site_number("ext_id"), "numeric")


def _build_claims(sites: DataFrame, id_expr: Column, kind: str) -> DataFrame:
    claims = filter_eligible_sites(sites).select(
        id_expr.alias("ext_site_id"), "site_id", lit(kind).alias("kind")
    )
    return claims.filter("ext_site_id IS NOT NULL")


def site_claims(sites: DataFrame) -> DataFrame:
    """Return all ``(ext_site_id, site_id, kind)`` claims before conflict resolution, at most two per site."""
    return well_claims(sites).unionByName(numeric_claims(sites))


def site_external_ids(sites: DataFrame) -> DataFrame:
    """Assign each external id to the lowest ``site_id`` that claims it."""
    # Well numbers start with a letter and numeric ids with a digit, so each id has exactly one kind.
    winners = (
        site_claims(sites)
        .groupBy("ext_site_id", "kind")
        .agg(F.min("site_id").alias("site_id"))
    )
    return winners.select("ext_site_id", "site_id", "kind")


def find_site_id_conflicts(sites: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each losing claim with the winning site and the number of objects left without an id as a result."""
    claims_with_winner = with_group_aggregates(
        site_claims(sites), ["ext_site_id"], {"winner_site_id": F.min("site_id")}
    )
    losing_claims = claims_with_winner.filter("site_id != winner_site_id")
    # A site that lost one of its two claims has at most one id, so joining on site_id cannot duplicate rows.
    sites_with_id = site_external_ids(sites).select(
        "site_id", lit(True).alias("has_other_id")
    )
    dependent_object_counts = (
        objects.filter(text.blank_to_null("ext_id").isNull()).groupBy("site_id").count()
    )
    return (
        losing_claims.join(sites_with_id, "site_id", "left")
        .join(dependent_object_counts, "site_id", "left")
        .selectExpr(
            "ext_site_id",
            "site_id",
            "kind",
            "winner_site_id",
            "has_other_id IS NOT NULL AS has_other_id",
            "IF(has_other_id, 0L, coalesce(count, 0L)) AS hidden_objects",
        )
    )


def group_site_aliases(sites: DataFrame, objects: DataFrame) -> DataFrame:
    """Group sites into connected components by shared external id, whether claimed by a site or set on its objects."""
    object_ext_ids = (
        objects.select(text.blank_to_null("ext_id").alias("ext_site_id"), "site_id")
        .filter("ext_site_id IS NOT NULL")
        .join(sites, "site_id", "left_semi")
    )
    site_ext_ids = site_claims(sites).drop("kind").unionByName(object_ext_ids)
    # An edge from each site to the lowest site_id with the same external id connects them all without a self-join.
    edges = with_group_aggregates(
        site_ext_ids, ["ext_site_id"], {"lowest": F.min("site_id")}
    )
    components = connected_components(edges.select("site_id", "lowest")).toDF(
        "site_id", "root"
    )

    site_groups = sites.join(components, "site_id", "left").selectExpr(
        "site_id", "coalesce(root, site_id) AS group_site_id"
    )
    return with_group_aggregates(
        site_groups, ["group_site_id"], {"group_size": count("*")}
    )

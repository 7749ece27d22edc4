import datetime as dt

import pytest

from gaugespark import Telemetry, mtype_counts, read_table, series_catalog
from gaugespark.operators import site_ids
from gaugespark.sources.tables import scan


@pytest.fixture(scope="module")
def rivers_and_a_well(table):
    sites = [
        (58, "L37/0024 bore", None),
        (427, "River A", "70105"),
        (437, "River B", " 69607 "),
        (502, "Old B", "69607"),
    ]
    objects = [
        (790, 58, 1, "Water Level", None, 1),
        (2960, 427, 2, "Flow", "", 1),
        (6770, 427, 1, "Water Level", None, 2),
        (2989, 437, 1, "water level", None, 1),
        (2990, 437, 2, "Flow", None, 4),
        (2991, 437, 3, "Turbidity", None, 5),
        (7002, 502, 2, "Flow", None, 1),
    ]
    points = [(point_id, row[0], None) for point_id, row in enumerate(objects, 1)]
    samples = [
        (2, dt.datetime(2018, 1, 1), None),
        (2, dt.datetime(2018, 9, 30, 2, 30), 1.0),
    ]
    return Telemetry(
        table("sites", sites),
        table("objects", objects),
        table("points", points),
        table("samples", samples),
    )


def test_catalog_filters_by_mtypes_and_sites(rivers_and_a_well):
    result = series_catalog(
        rivers_and_a_well,
        ["flow", "water level", "rainfall"],
        ["69607", "70105", "L37/0024"],
    )
    assert sorted(map(tuple, result.collect())) == [
        ("69607", "flow", 2990, 437, 2, 5, None, None),
        ("69607", "water level", 2989, 437, 1, 4, None, None),
        (
            "70105",
            "flow",
            2960,
            427,
            2,
            2,
            dt.datetime(2018, 1, 1),
            dt.datetime(2018, 9, 30, 2, 30),
        ),
        ("70105", "water level", 6770, 427, 1, 3, None, None),
        ("L37/0024", "water level", 790, 58, 1, 1, None, None),
    ]


@pytest.mark.parametrize(
    ("mtypes", "sites", "points"),
    [
        ("FLOW", None, [2, 5]),
        (None, "70105", [2, 3]),
        (["Flow", "flow", None], ["70105", "70105"], [2]),
        (" flow", None, []),
        (None, "l37/0024", []),
        ([], None, []),
        (None, [], []),
    ],
)
def test_catalog_accepts_string_list_or_none_filters(
    rivers_and_a_well, mtypes, sites, points
):
    assert (
        sorted(
            row.point_id
            for row in series_catalog(rivers_and_a_well, mtypes, sites).collect()
        )
        == points
    )


@pytest.mark.parametrize("wrong", [70105, ("70105",), {"70105"}, [70105], b"70105"])
def test_catalog_rejects_invalid_filter_types(rivers_and_a_well, wrong):
    with pytest.raises(TypeError, match="sites"):
        series_catalog(rivers_and_a_well, sites=wrong)
    with pytest.raises(TypeError, match="mtypes"):
        series_catalog(rivers_and_a_well, mtypes=wrong)


def test_site_ids(table):
    sites = [
        (1, "M35/0001 bore", "  "),
        (2, "m35/0002 near M35/0003", "\t0123a\n"),
        (3, "Bore K38/0005", "RPT"),
        (4, None, None),
        (5, "M35/0002", "9"),
        (6, "ß1/2", None),
    ]
    assert sorted(
        map(tuple, site_ids.site_external_ids(table("sites", sites)).collect())
    ) == [
        ("0123a", 2, "numeric"),
        ("9", 5, "numeric"),
        ("M35/0002", 2, "well"),
        ("SS1/2", 6, "well"),
    ]


def test_mtype_counts_are_sorted(rivers_and_a_well, at_scale):
    assert list(map(tuple, mtype_counts(rivers_and_a_well.objects).collect())) == [
        ("Flow", 3, 1),
        ("Water Level", 2, 2),
        ("Turbidity", 1, 3),
        ("water level", 1, 4),
    ]


def test_sql_binds_parameters_and_preserves_temp_views(spark, rivers_and_a_well):
    spark.range(1).createTempView("points")
    try:
        result = rivers_and_a_well.sql(
            "WITH named AS (SELECT * FROM objects WHERE name = :name) "
            "SELECT point_id FROM points JOIN named USING (object_id) ORDER BY point_id DESC;",
            {"name": "Flow"},
        )
        assert [row.point_id for row in result.collect()] == [7, 5, 2]
        assert spark.table("points").columns == ["id"]
    finally:
        spark.catalog.dropTempView("points")


def test_reads_extra_columns_only_when_requested(spark, awkward_dir):
    assert read_table(spark, awkward_dir, "points").columns == [
        "point_id",
        "object_id",
        "name",
    ]
    assert read_table(spark, awkward_dir, "points", extra_columns=True).columns[3:] == [
        "unit"
    ]


def test_scan_combines_isin_filters_and_inclusive_date_range(table):
    rows = [
        (station, code, dt.date(2020, 1, day), 1.0, 600, None)
        for station in (1, 2)
        for code in (15, 18)
        for day in (1, 2, 3, 4)
    ]
    isin_filters = {"station_id": [2], "dataset_code": [18, 20]}
    result = scan(
        table("daily_values", rows),
        ["date"],
        isin_filters,
        start="2020-01-02",
        end="2020-01-03",
    )
    assert sorted(map(tuple, result.collect())) == [
        (dt.date(2020, 1, 2),),
        (dt.date(2020, 1, 3),),
    ]

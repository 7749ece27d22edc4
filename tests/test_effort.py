"""Tests for shuffle volume and task scaling. Output correctness is covered by the other plan tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gaugespark import SampleStore, Telemetry, mirror_samples, settings
from gaugespark.functions import exact
from gaugespark.functions.clock import HOURLY
from gaugespark.jobs import corrections
from gaugespark.jobs.tiers import SummaryTiers
from gaugespark.models import donors, runoff
from gaugespark.operators import catchments, long_records, rain_network
from gaugespark.plans.index import discover_plans
from gaugespark.scaling.joins import PackedLookup, semi_join_keys
from gaugespark.scaling.sieve import KeyBloomFilter
from gaugespark.scaling.tasks import repartition_by_keys
from gaugespark.sources.stored import KeyedTable
from gaugespark.sources.tiered import (
    build_tier,
    restore_derivable_values,
    nullify_derivable_values,
)
from tests.comparison import assert_same_table, get_physical_plan
from tests.effort import measured

NUM_ROWS = 96_000


@pytest.fixture
def no_broadcasts(configure):
    """Lower the broadcast limits so that key sets exceed them but their Bloom filters still fit."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, settings.BROADCAST_ROWS.key: 100}
    )


@pytest.fixture
def readings(spark):
    """Return 100 days of half-hourly readings for 20 points."""
    ts_expr = "TIMESTAMP_NTZ '2023-01-01' + INTERVAL '30' MINUTE * (id div 20) AS ts"
    return spark.range(NUM_ROWS).selectExpr(
        "id % 20 AS point_id", ts_expr, "double(id) AS value"
    )


def make_corrections(readings):
    return readings.filter("value % 799 = 400").withColumn("value", lit(-1.0))


def task_rows(spark, configure, name, data_dir):
    """Run a plan with shuffle partitions set to 1 and return the largest task's fraction of all shuffled rows."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    configure({settings.TASK_BYTES.key: 32_000, settings.TASK_ROWS.key: 2_000})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1})
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        with measured(spark) as metrics:
            discover_plans()[name](spark, data_dir).toArrow()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    return metrics.task_rows / metrics.shuffled_rows


def test_fill_from_donors_does_not_broadcast(spark):
    date_expr = "date_add(DATE '2023-01-01', int(id div 4)) AS date"
    daily_df = spark.range(800).selectExpr(
        "id % 4 AS point_id", date_expr, "(1 + id % 4) * (2 + sin(id div 4)) AS value"
    )
    filled_df = donors.fill_from_donors(
        daily_df.filter("point_id > 0 OR month(date) != 4")
    )
    assert sum(row.status == "donor" for row in filled_df.collect()) == 30
    assert "Broadcast" not in get_physical_plan(filled_df)


def test_repartition_scales_with_row_count_and_preserves_session_config(
    spark, configure
):
    configure({settings.TASK_ROWS.key: 100, "spark.sql.files.maxPartitionBytes": "64m"})
    original_conf = spark.conf.getAll
    assert [
        repartition_by_keys(spark.range(num_rows), "id").rdd.getNumPartitions()
        for num_rows in (500, 2_000)
    ] == [5, 20]
    assert spark.conf.getAll == original_conf


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    bloom_filter = KeyBloomFilter(spark.range(0, 50_000, 10), 5_000)
    candidates_df, unmatched_df = bloom_filter.split(df)
    assert candidates_df.filter("id % 10 = 0").count() == 5_000
    assert 44_500 < unmatched_df.count() == 50_000 - candidates_df.count()
    assert (
        bloom_filter.split(df.selectExpr("int(id) AS id"))[0]
        .filter("id % 10 = 0")
        .count()
        == 5_000
    )


def test_mirroring_a_corrected_table_shuffles_few_samples(
    spark, readings, awkward_telemetry, tmp_path, no_broadcasts
):
    source = corrections.samples_table(spark, f"{tmp_path}/origin")
    store = SampleStore(spark, f"{tmp_path}/mirror", awkward_telemetry)
    for table, df in (
        (store, readings),
        (source, readings),
        (source, make_corrections(readings).filter("point_id < 3")),
    ):
        table.upsert(df)
    dimensions = (
        awkward_telemetry.sites,
        awkward_telemetry.objects,
        awkward_telemetry.points,
    )
    with measured(spark) as metrics:
        changes = mirror_samples(Telemetry(*dimensions, source.read()), store).changes
    assert changes.count() == make_corrections(readings).filter("point_id < 3").count()
    assert metrics.shuffled_rows < NUM_ROWS / 2


def test_merge_report_shuffles_only_candidate_matches(
    spark, readings, tmp_path, no_broadcasts
):
    samples = corrections.samples_table(spark, str(tmp_path))
    samples.upsert(readings)
    samples.upsert(make_corrections(readings))
    with measured(spark) as metrics:
        report = corrections.merge_report(
            samples.read(version=1), samples.read(), make_corrections(readings)
        ).collect()
    assert (
        sum(row.row_count for row in report),
        sum(row.updated for row in report),
    ) == (NUM_ROWS, 120)
    assert metrics.shuffled_rows < NUM_ROWS / 10


def test_merge_report_scans_previous_snapshot_once(
    spark, readings, tmp_path, no_broadcasts
):
    samples = corrections.samples_table(spark, str(tmp_path))
    samples.upsert(readings)
    make_corrections(readings).write.parquet(f"{tmp_path}/winners")
    updates_df = spark.read.parquet(f"{tmp_path}/winners")
    with measured(spark) as metrics:
        report = corrections.merge_report(
            samples.read(), updates_df, updates_df
        ).collect()
    assert sum(row.updated for row in report) == 120
    assert metrics.scanned_rows < 1.1 * NUM_ROWS


@pytest.mark.parametrize("count", [50, 5_000])
def test_semi_join_keys_matches_left_semi_join(spark, no_broadcasts, count):
    df = spark.range(40_000).selectExpr("id", "nullif(id % 20000, 3) AS key")
    keys_df = spark.range(count).selectExpr("nullif(id div 2 * 3, 6) AS key")
    expected = df.join(keys_df, "key", "left_semi").select(*df.columns)
    assert_same_table(semi_join_keys(df, keys_df), expected)
    assert expected.exceptAll(semi_join_keys(df, keys_df, exactly=False)).isEmpty()


def test_hourly_and_daily_tiers_share_a_single_shuffle(spark, readings, tmp_path):
    with measured(spark) as metrics:
        SummaryTiers(spark, str(tmp_path), ["hour", "day"]).build(
            readings.filter("minute(ts) = 0")
        )
    assert metrics.shuffled_rows == NUM_ROWS / 2


def test_monthly_tier_is_partially_aggregated_before_shuffle(spark, readings, tmp_path):
    tiers = SummaryTiers(spark, str(tmp_path))
    with measured(spark) as metrics:
        tiers.build(readings.filter("minute(ts) = 0"))
    assert metrics.shuffled_rows <= NUM_ROWS / 2 + 2 * tiers.read("month").count()


def test_tier_stores_single_reading_buckets_compactly_and_reads_full_rows(
    spark, readings, tmp_path
):
    hourly_df = readings.filter("minute(ts) = 0").withColumn(
        "value", expr("pmod(xxhash64(value), 1000000) / 1e3")
    )
    compact_tiers, full_tiers = (
        SummaryTiers(spark, f"{tmp_path}/{name}", ["hour"]) for name in ("lean", "full")
    )
    compact_tiers.build(hourly_df)
    KeyedTable(spark, f"{tmp_path}/full/hour", ["point_id", "ts"], "ts").upsert(
        build_tier(hourly_df, HOURLY)
    )
    assert_same_table(compact_tiers.read("hour"), full_tiers.read("hour"))
    sizes = [
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("lean", "full")
    ]
    assert sizes[0] < sizes[1] / 2


def test_encoded_readings_and_summaries_round_trip_losslessly(spark, awkward_telemetry):
    values_expr = "explode(array(-0D, 0D, 1e-9, 0.1D + 0.2D, 3.4e38, -999D, double('nan'), NULL)) AS value"
    edge_cases_df = spark.range(1).selectExpr(
        "TIMESTAMP_NTZ '2023-01-01' AS ts", values_expr
    )
    samples = awkward_telemetry.samples.unionByName(
        edge_cases_df.withColumn("point_id", expr("xxhash64(string(value))"))
    )
    tier = build_tier(samples, HOURLY)
    decoded = exact.decode_thousandths(
        exact.encode_thousandths(samples)
    ), restore_derivable_values(nullify_derivable_values(tier))
    for actual, expected in zip(decoded, (samples, tier), strict=True):
        assert sorted(map(repr, actual.collect())) == sorted(
            map(repr, expected.collect())
        )


def test_tier_catch_up_processes_only_changed_days(
    spark, readings, awkward_telemetry, tmp_path, no_broadcasts
):
    store = SampleStore(spark, f"{tmp_path}/store", awkward_telemetry)
    tiers = SummaryTiers(spark, f"{tmp_path}/tiers", ["day"])
    store.upsert(readings)
    tiers.catch_up(store)
    store.upsert(make_corrections(readings))
    with measured(spark) as metrics:
        tiers.catch_up(store)
    assert tiers.read("day").filter("min_value = -1").count() == 120
    assert metrics.shuffled_rows < NUM_ROWS / 4


def test_refresh_shuffles_changed_days_once_and_preserves_other_days(
    spark, readings, tmp_path, configure
):
    """The Bloom filter is undersized, so many days not marked as changed pass it as false positives."""
    configure(
        {settings.BROADCAST_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    tiers = SummaryTiers(spark, str(tmp_path), ["day"])
    is_marked_changed = col("point_id") < 10
    tiers.build(readings)
    with measured(spark) as metrics:
        tiers.refresh(
            readings.filter("point_id < 12").withColumn("value", lit(-1.0)),
            readings.filter(is_marked_changed),
        )
    counts = (
        tiers.read("day").groupBy(is_marked_changed, col("max_value") == -1).count()
    )
    assert set(map(tuple, counts.collect())) == {
        (True, True, 1_000),
        (False, False, 1_000),
    }
    assert metrics.shuffled_rows < 0.8 * NUM_ROWS


def test_catchment_rainfall_is_partially_aggregated_before_shuffle(
    spark, no_broadcasts
):
    nodes = spark.range(100).selectExpr(
        "5000 * (id % 10) AS easting", "5000 * (id div 10) AS northing"
    )
    dates_expr = "explode(sequence(DATE '2023-01-01', DATE '2028-12-31')) AS date"
    grid = nodes.selectExpr("*", dates_expr, "double(easting) AS rainfall")
    weights = nodes.selectExpr(
        "*", "explode(sequence(1L, 30L)) AS site_id", "1D AS weight", "100D AS area"
    )
    with measured(spark) as metrics:
        rain = catchments.catchment_rainfall(grid, weights).toArrow()
    assert set(rain["rainfall"].to_pylist()) == {22_500}
    assert (
        metrics.shuffled_rows
        <= grid.count()
        + settings.SALT_BUCKETS.default * weights.count()
        + rain.num_rows
        + 100
    )


def test_rainfall_grid_shuffles_gauges_but_not_grid_nodes(spark):
    gauges = spark.range(4).selectExpr(
        "id AS point_id", "400000 * id AS easting", "400000 * id AS northing"
    )
    dates_expr = "explode(sequence(DATE '2023-01-01', DATE '2023-01-31')) AS date"
    with measured(spark) as metrics:
        grid = rain_network.interpolate_rainfall_grid(
            gauges.selectExpr("point_id", dates_expr, "2D AS total"), gauges
        ).toArrow()
    assert grid.num_rows == 4 * 31 * 49 > 5 * metrics.shuffled_rows


def test_correcting_and_purging_shuffles_few_samples(
    spark, readings, awkward_telemetry, tmp_path, no_broadcasts
):
    store = SampleStore(spark, str(tmp_path), awkward_telemetry)
    store.upsert(readings)
    with measured(spark) as metrics:
        store.upsert(make_corrections(readings))
        corrections.purge_fault_codes(store, [-1.0])
    assert (
        store.telemetry().periods.agg(F.sum("row_count")).first()[0] == NUM_ROWS - 120
    )
    assert metrics.shuffled_rows < NUM_ROWS / 4


def test_reading_a_corrected_store_shuffles_few_samples(
    spark, readings, awkward_telemetry, tmp_path, no_broadcasts
):
    store = SampleStore(spark, str(tmp_path), awkward_telemetry)
    store.upsert(readings)
    store.upsert(make_corrections(readings))
    with measured(spark) as metrics:
        values = store.telemetry().source.scan().toArrow()["value"].to_pylist()
    assert (len(values), values.count(-1)) == (NUM_ROWS, 120)
    assert metrics.shuffled_rows < NUM_ROWS / 10


def test_upsert_shuffles_once_when_points_exceed_broadcast_limit(
    spark, readings, table, tmp_path, no_broadcasts
):
    points = spark.range(500).selectExpr("id AS point_id", "id AS object_id")
    name_expr = "IF(id % 2 = 0, 'Flow', 'Rainfall') AS name"
    objects = spark.range(500).selectExpr(
        "id AS object_id", "id AS site_id", "id AS variant_id", name_expr
    )
    store = SampleStore(
        spark, str(tmp_path), Telemetry(table("sites", []), objects, points, readings)
    )
    with measured(spark) as metrics:
        store.upsert(readings)
    assert_same_table(store.read(), readings)
    buckets = {
        row.point_id: row.bucket for row in store.telemetry().source.extents.collect()
    }
    assert buckets == {point_id: point_id % 2 * 2 for point_id in range(20)}
    assert metrics.shuffled_rows < 1.1 * NUM_ROWS


@pytest.mark.parametrize(
    ("most_rows", "is_small"), [(1_000, True), (200, True), (10, False)]
)
def test_packed_lookup_matches_left_join(spark, configure, most_rows, is_small):
    configure({settings.BROADCAST_ROWS.key: most_rows})
    lookup_df = spark.range(1_000).selectExpr(
        "int(nullif(3 * id, 9)) AS key", "nullif(id % 7, 2) AS value"
    )
    df = spark.range(8_000).selectExpr("nullif(id % 4000, 6) AS key", "id")
    lookup = PackedLookup(lookup_df)
    assert lookup.is_small == is_small
    assert_same_table(lookup.attach_to(df), df.join(lookup_df, "key", "left"))


def test_antecedent_rainfall_skips_sites_without_flows(spark):
    site_days = spark.range(100).selectExpr(
        "id site_id", "explode(sequence(DATE '2023-01-01', DATE '2023-12-31')) date"
    )
    rainfall = site_days.withColumn("rainfall", expr("double(day(date) % 5)"))
    flows = rainfall.filter("site_id = 0").selectExpr(
        "7L AS point_id", "site_id", "date", "1 + rainfall AS flow"
    )
    with measured(spark) as metrics:
        assert runoff.simulate_flows(flows, rainfall).toArrow().num_rows == 365
    assert metrics.shuffled_rows < rainfall.count() / 4


def test_monthly_rain_shuffles_readings_once(spark, readings):
    """Every timestamp has a reading of 1; some also have a smaller duplicate and a fault code. April has only ten days."""
    value_col = expr("explode(IF(day(ts) = 1, array(0.5D, 1D, -999D), array(1D)))")
    samples = readings.filter("hour(ts) = 9").withColumn("value", value_col)
    with measured(spark) as metrics:
        monthly_rows = long_records.monthly_rain(samples).collect()
    assert sorted((row.month_start.month, row.rain) for row in monthly_rows) == sorted(
        20 * [(1, 62), (2, 56), (3, 62)]
    )
    assert metrics.shuffled_rows < 1.15 * samples.filter("value >= 0").count()


def test_double_mass_analysis_shuffles_only_overlapping_months(spark, no_broadcasts):
    """Forty neighbouring gauges have two years of data each, with only two active at a time."""
    gauges = spark.range(40).selectExpr(
        "id AS point_id", "id AS site_id", "id AS easting", "0L AS northing"
    )
    month_expr = (
        "add_months(DATE '1980-01-01', int(id div 48 * 24 + id % 24)) AS month_start"
    )
    monthly_df = spark.range(960).selectExpr(
        "id div 24 AS point_id", month_expr, "50D + id % 7 AS rain"
    )
    with measured(spark) as metrics:
        curves = rain_network.double_mass_analysis(monthly_df, gauges).collect()
    assert [row.neighbour_count for row in curves] == [1] * 960
    assert metrics.shuffled_rows < 39 * 960 / 4


def test_shuffle_size_does_not_grow_with_seasonal_window(spark, no_broadcasts):
    ts_expr = "TIMESTAMP_NTZ '1990-01-01' + INTERVAL '1' DAY * id AS ts"
    history = spark.range(10_000).selectExpr(
        "1L AS point_id", ts_expr, "2 + sin(id) AS value"
    )
    shuffled_bytes = []
    for within_days in (1, 100):
        with measured(spark) as metrics:
            long_records.compare_flow_to_normal(
                history.filter("year(ts) = 1990"), history, within_days
            ).toArrow()
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert shuffled_bytes[1] < 1.1 * shuffled_bytes[0]


@pytest.mark.parametrize(
    "name",
    [
        "resample_calendar",
        "daily_series_filled",
        "resample_min_count",
        "sensor_anomaly_scores",
        "homogenised_rainfall",
        "rain_drought_index",
        "rain_gauge_double_mass",
    ],
)
def test_shuffled_rows_are_balanced_across_tasks(spark, configure, medium_dir, name):
    assert task_rows(spark, configure, name, medium_dir) < 0.1

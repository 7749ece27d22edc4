"""Check that partitions stay balanced under data skew and that results match single-node equivalents."""

import datetime as dt
import random
import re
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, spark_partition_id, when

from gaugespark import settings
from gaugespark.functions import clock
from gaugespark.operators.quality import find_spikes
from gaugespark.plans.index import discover_plans
from gaugespark.scaling import ranks, timeline
from gaugespark.scaling.components import connected_components
from gaugespark.scaling.joins import Lookup, join_lookup, with_group_aggregates
from tests.comparison import assert_same_table, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a few have a null key."""
    return spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 101, 7)) AS key", "id"
    )


def max_rows_per_partition(df, condition):
    """Return the largest number of rows matching `condition` in any single partition."""
    partition_counts = (
        df.withColumn("task", spark_partition_id())
        .filter(condition)
        .groupBy("task")
        .count()
    )
    return partition_counts.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, at_scale, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (500, "e")],
        "key long, label string",
    )
    assert_same_table(
        join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, at_scale, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        max_rows_per_partition(
            join_lookup(skewed, spark.range(101).toDF("key"), ["key"]), "key = 0"
        )
        < 1500 * 0.6
    )


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 9000)",
        "sequence(0, 1200)",
        "struct(array(repeat('x', 9000)))",
        "map(1, sequence(0, 1200))",
    ],
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, skewed, configure, wide):
    configure(
        {
            settings.BROADCAST_BYTES.key: 20_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    small, large = (
        Lookup(spark.range(n).selectExpr("id AS key", f"{wide} AS wide"), ["key"])
        for n in (2, 3)
    )
    assert (small.size, small.is_small, large.size, large.is_small) == (
        2,
        True,
        3,
        False,
    )
    assert large.attach_to(skewed).count() == skewed.filter("key < 3").count()


def test_group_aggregates_match_window_and_spread_hot_key(skewed, at_scale, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result = with_group_aggregates(skewed, ["key"], {"lowest": F.min("id")})
    min_id = when(isnotnull("key"), F.min("id").over(Window.partitionBy("key")))
    assert_same_table(result, skewed.withColumn("lowest", min_id))
    assert max_rows_per_partition(result, "key = 0") < 1500 * 0.6


def test_row_numbers_match_window_across_range_partitions(skewed, at_scale):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        count("*").over(window).alias("group_rows"),
        count("*").over(window.orderBy(desc("id"))).alias("row_no"),
    )
    assert_same_table(ranks.with_row_numbers(df, ["key"], [desc("id")]), expected)


def test_exact_medians_and_percentiles(spark, at_scale):
    rng = random.Random(1)
    groups = {
        size: sorted(float(rng.randint(-size, size)) for _ in range(size))
        for size in (1, 2, 3, 20, 21, 900)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    rows = spark.createDataFrame(rows, "key int, value double")
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(ranks.exact_median(rows, ["key"], "value").collect()) == medians
    percentiles = {
        key: values[-(-95 * key // 100) - 1] for key, values in groups.items()
    }
    assert (
        dict(ranks.exact_percentile(rows, ["key"], "value", 95).collect())
        == percentiles
    )


def test_block_size_is_bounded_with_outlier_timestamps_and_many_duplicates(
    table, configure
):
    configure({settings.BLOCK_ROWS.key: 100})
    start = dt.datetime(2023, 1, 2)
    regular = [
        (1, start + dt.timedelta(minutes=10 * step), float(step))
        for step in range(4032)
    ]
    rows = [
        *regular,
        (1, dt.datetime(1900, 1, 1), 0.0),
        *[(1, dt.datetime(2024, 1, 1), 1.0)] * 2000,
        (2, start, 1.0),
    ]
    blocked_df = timeline.to_bounded_blocks(
        timeline.to_timed_samples(table("samples", rows))
    )
    blocks = (
        blocked_df.groupBy(*timeline.BLOCK_KEY)
        .agg(count("*").alias("size"), F.min("t"), F.max("t"))
        .collect()
    )
    assert max(block.size for block in blocks) <= 300
    bounds = [
        bound for block in sorted(blocks) if block.point_id == 1 for bound in block[3:]
    ]
    assert bounds == sorted(bounds)


def test_lookback_spans_single_reading_blocks(table, configure):
    configure({settings.BLOCK_ROWS.key: 1})
    weeks = [dt.datetime(2023, 1, 2) + dt.timedelta(weeks=week) for week in range(9)]
    samples = table(
        "samples",
        [(1, ts, float(week - i)) for week, ts in enumerate(weeks) for i in range(12)],
    )
    readings = timeline.ordered_readings(samples, look_back=3).orderBy("t").collect()
    assert len({row.block for row in readings}) > 6
    assert [(row.value, row.value_3) for row in readings] == [
        (week, week - 3 if week >= 3 else None) for week in range(9)
    ]


def test_passes_over_long_record_reuse_one_shuffle(awkward_telemetry, configure):
    configure({settings.BLOCK_ROWS.key: 100})
    spikes = find_spikes(awkward_telemetry.samples)
    spikes.collect()
    final_plan, _, _ = get_physical_plan(spikes).partition("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 2


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7, 7),
        (5000, 5000),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in (*range(1001, 1100), 2000)),
    ]
    assert sorted(map(tuple, roots.collect())) == expected


def test_connected_components_converge_on_long_chain(spark):
    roots = connected_components(spark.range(10_000).selectExpr("id", "id + 1 AS next"))
    assert tuple(roots.selectExpr("count(*)", "max(root)").first()) == (10_000, 0)


def test_month_filter_is_pushed_down_as_range_predicates(awkward_telemetry):
    samples = awkward_telemetry.samples
    months = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(1899, 12, 1)]
    filtered = samples.filter(clock.in_months("ts", months))
    assert (
        "And(GreaterThanOrEqual(ts,2023-12-01T00:00),LessThan(ts,2024-02-01T00:00))"
        in get_physical_plan(filtered)
    )
    assert_same_table(filtered, samples.filter(clock.month_of("ts").isin(months)))


def test_daily_read_scans_samples_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(discover_plans()["read_series_daily"](spark, small_dir))
    assert plan.count("samples.parquet") == 1 and "partial_sum" in plan
    assert not re.search("Python|Window", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("read_series_between", r"GreaterThanOrEqual\(ts,2023-07-01T00:00\)"),
        (
            "eto_penman_monteith",
            r"LessThanOrEqual\(date,2015-12-31\), In\(dataset_code",
        ),
        ("series_catalog", r"ReadSchema: struct<point_id:bigint,ts:timestamp_ntz>"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, name, pushed):
    assert re.search(
        pushed, get_physical_plan(discover_plans()[name](spark, small_dir))
    )

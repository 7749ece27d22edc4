"""Downsampling of long records for plotting, preserving peaks and troughs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, when

from gaugespark.functions import clock, div
from gaugespark.functions.stretches import (
    STRETCH_SCHEMA,
    split_into_stretches,
    join_stretches,
)
from gaugespark.scaling import timeline
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize
from gaugespark.scaling.timeline import BLOCK_KEY


def plot_envelope(samples: DataFrame, slices: int = 100) -> DataFrame:
    """Split each record into equal time slices and return the first, last, min and max reading of each (M4 aggregation)."""
    timed_samples = timeline.to_timed_samples(samples)
    spans = timed_samples.groupBy("point_id").agg(
        F.min("t").alias("start"), (F.max("t") - F.min("t") + 1).alias("span")
    )
    elapsed = col("t") - col("start")
    span = col("span")
    slice_no = when(span < 2**63 // slices, div(elapsed * slices, span)).otherwise(
        div(elapsed.cast("decimal(20, 0)") * slices, span)
    )
    with_spans = join_lookup(timeline.readings(timed_samples), spans, ["point_id"])
    return with_spans.groupBy("point_id", slice_no.cast("int").alias("slice_no")).agg(
        count("*").alias("reading_count"),
        clock.from_micros(F.min("t")).alias("first_ts"),
        min_by("value", "t").alias("start_value"),
        clock.from_micros(F.max("t")).alias("last_ts"),
        max_by("value", "t").alias("end_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def thin_series(samples: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Downsample each record to a piecewise linear approximation with error at most ``tolerance`` times its range.

    Each block is split into maximal segments whose values differ by no more than that error bound, so the
    line between a segment's endpoints is within the bound of every reading in the segment.
    In long records, segments that meet at a block boundary are then merged if they still satisfy the bound.
    """

    def split_into_segments(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition(*BLOCK_KEY).sortWithinPartitions(
            *BLOCK_KEY, "t", "value"
        )
        return sorted_df.mapInArrow(
            lambda batches: split_into_stretches(batches, tolerance), STRETCH_SCHEMA
        )

    short_records, long_records = timeline.split_by_record_length(
        timeline.to_timed_samples(samples)
    )
    ranges = timeline.aggregate_long_records(
        long_records, {"range": F.max("value") - F.min("value")}
    ).select(*BLOCK_KEY, "record.range")
    long_record_segments = materialize(
        split_into_segments(long_records.join(ranges, list(BLOCK_KEY), "left"))
    )
    chain_id = count_if(~col("opens")).over(
        Window.partitionBy("point_id").orderBy("first_t")
    )
    boundary_segments = (
        long_record_segments.filter("opens OR closes")
        .withColumn("chain", chain_id)
        .repartition("point_id", "chain")
    )
    merged_segments = boundary_segments.sortWithinPartitions(
        "point_id", "chain", "first_t"
    ).mapInArrow(join_stretches, STRETCH_SCHEMA)

    segments = (
        split_into_segments(short_records)
        .union(long_record_segments.filter("NOT (opens OR closes)"))
        .union(merged_segments)
    )
    endpoints_sql = "stack(2, first_t, first_value, nullif(last_t, first_t), last_value) AS (t, value)"
    endpoints = segments.selectExpr("point_id", endpoints_sql).filter("t IS NOT NULL")
    return endpoints.select("point_id", clock.from_micros("t").alias("ts"), "value")

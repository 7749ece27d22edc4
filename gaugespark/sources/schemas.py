"""Schemas of the input tables. A table may contain additional columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "sites": schema(site_id=ID, name=TEXT, ext_id=TEXT),
    "objects": schema(
        object_id=ID, site_id=ID, variant_id=ID, name=TEXT, ext_id=TEXT, tree_index=INT
    ),
    "object_variants": schema(variant_id=ID, name=TEXT),
    "points": schema(point_id=ID, object_id=ID, name=TEXT),
    "samples": schema(point_id=ID, ts=TIME, value=REAL),
    "sample_history": schema(point_id=ID, ts=TIME, value=REAL),
    "site_locations": schema(site_id=ID, easting=LongType(), northing=LongType()),
    "catchment_outlines": schema(
        site_id=ID, outline=ArrayType(schema(easting=LongType(), northing=LongType()))
    ),
    "upload_lines": schema(
        line_id=ID, file_name=TEXT, received_ts=TIME, line_text=TEXT
    ),
    "add_requests": schema(
        request_id=ID, ext_site_id=TEXT, ref_point_id=ID, new_mtype=TEXT
    ),
    "read_requests": schema(
        request_id=ID,
        mtypes=ArrayType(TEXT),
        ext_site_ids=ArrayType(TEXT),
        from_date=TEXT,
        to_date=TEXT,
        resample_code=TEXT,
        n_periods=INT,
        val_round=INT,
        min_count=INT,
        wide=BooleanType(),
    ),
    "stations": schema(station_id=ID, latitude=REAL, elevation=REAL),
    "daily_values": schema(
        station_id=ID,
        dataset_code=INT,
        date=DATE,
        value=REAL,
        quality_code=INT,
        modified_ts=TIME,
    ),
}

"""Parse and validate the raw lines of manually prepared series CSV files and match them to known points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from gaugespark.functions import clock, finite_or_null
from gaugespark.scaling.joins import Lookup

FIELDS = ("ext_site_id", "mtype", "ts", "value")
HEADER = ",".join(FIELDS)

# A field is unquoted, or quoted with inner quotes doubled. Spark's CSV parser would silently repair malformed quoting.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(FIELDS))}\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields. A malformed line that contains quotes yields four empty fields."""
    raw_fields = array(
        *(regexp_extract(line, _RECORD_PATTERN, i + 1) for i in range(len(FIELDS)))
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column and the four typed fields of each line, which are null unless the status is ``ok``.

    The other statuses are ``header``, ``bad_shape`` (not four fields, or an empty id or mtype), ``bad_time``
    and ``bad_value``. Fields are not trimmed or case-folded, and an empty value is a null reading.
    """
    site, mtype, ts, value = (get("_fields", i) for i in range(len(FIELDS)))
    parsed = lines.withColumn("_fields", _split_fields(col("line_text"))).withColumns(
        {
            "ext_site_id": site,
            "mtype": mtype,
            "ts": clock.parse_time(ts),
            "value": when(
                value.rlike(_NUMBER_PATTERN), finite_or_null(value.try_cast("double"))
            ),
        }
    )
    is_well_formed = (size("_fields") == len(FIELDS)) & (site != "") & (mtype != "")
    status = (
        when(col("line_text") == HEADER, "header")
        .when(~is_well_formed.eqNullSafe(True), "bad_shape")
        .when(isnull("ts"), "bad_time")
        .when(isnull("value") & (value != ""), "bad_value")
        .otherwise("ok")
    )
    validated = parsed.withColumn("status", status)
    return validated.selectExpr(
        *lines.columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) {name}" for name in FIELDS),
    )


def build_series_lookup(series: DataFrame) -> Lookup:
    """Build a lookup from external site id and mtype to the number of matching points and, if unique, the ``point_id``."""
    join_keys = ["ext_site_id", "mtype"]
    points = series.groupBy(*join_keys).agg(
        count("*").alias("points"),
        when(count("*") == 1, F.min("point_id")).alias("point_id"),
    )
    return Lookup(points, join_keys)


def match_lines(parsed: DataFrame, series_lookup: Lookup) -> DataFrame:
    """Add ``point_id`` to each valid line, or set its status to ``unmatched`` or ``ambiguous`` if it has no unique match."""
    joined = series_lookup.attach_to(parsed.withColumn("mtype", lower("mtype")), "left")
    status = "CASE WHEN status != 'ok' OR points = 1 THEN status WHEN points > 1 THEN 'ambiguous' ELSE 'unmatched' END"
    return joined.withColumn("status", expr(status)).drop("points")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither valid nor headers, with the details needed to correct them manually."""
    return lines.filter("status NOT IN ('ok', 'header')").select(
        "line_id", "file_name", "line_text", "status"
    )


def deduplicate_readings(matched: DataFrame) -> DataFrame:
    """Deduplicate valid lines by point and timestamp, keeping the highest ``line_id`` even if its value is null."""
    return (
        matched.filter("status = 'ok'")
        .groupBy("point_id", "ts")
        .agg(max_by("value", "line_id").alias("value"))
    )


def build_file_report(matched: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Count each file's lines by status, plus valid lines received more than ``late_after_hours`` after their reading."""
    conditions = {
        "line_count": "true",
        "headers": "status = 'header'",
        "bad_lines": "startswith(status, 'bad_')",
        "unmatched": "status = 'unmatched'",
        "ambiguous": "status = 'ambiguous'",
        "stored": "status = 'ok'",
        "late_lines": f"status = 'ok' AND received_ts - ts > INTERVAL '{late_after_hours}' HOUR",
    }
    counts = (
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    )
    return matched.groupBy("file_name").agg(*counts)

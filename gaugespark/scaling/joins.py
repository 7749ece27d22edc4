"""Skew-resistant joins against lookup tables, key sets and per-key aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gaugespark.scaling.lineage import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)
from gaugespark.scaling.sieve import KeyBloomFilter
from gaugespark.settings import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    SALT_BUCKETS,
)

# Caps both the number of hot keys that are salted and the number of salts per key.
# Under either cap, no task gets much more than 1 / _MAX_SPLITS of the rows from a single key.
_MAX_SPLITS = 50_000

# Up to this many keys, a broadcast is cheaper than a second scan through a Bloom filter.
_SMALL_KEY_SET_LIMIT = 100_000

# Average number of keys per row of a packed lookup.
_KEYS_PER_PACK = 8

# Fixed size of each field in a Spark row, excluding any variable-length data.
_SLOT_BYTES = 8


class Lookup:
    """A lookup table with few rows per key, materialized once and measured to choose a safe join strategy.

    If both its row count and byte size are small, it is broadcast and the large side is not shuffled. Otherwise
    hot keys are salted, and semi and anti joins shuffle only the rows that pass a Bloom filter of the keys.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        spark, self.on = rows.sparkSession, list(on)
        row_bytes = sum(
            _estimate_value_bytes(rows[index], field.dataType)
            for index, field in enumerate(rows.schema)
        )
        self.rows, metrics = materialize_with_metrics(
            rows, size=count("*"), bytes=F.sum(lit(row_bytes))
        )
        self.size = metrics["size"]
        self.bytes = metrics["bytes"] or 0
        self.is_small = self.size <= BROADCAST_ROWS.of(
            spark
        ) and self.bytes <= BROADCAST_BYTES.of(spark)

    def attach_to(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a batch or stream with this table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return large_df.join(broadcast(self.rows), self.on, how)
        if large_df.isStreaming or how in ("inner", "left"):
            return _salted_join(large_df, self.rows, self.on, how)
        candidates_df, unmatched_df = KeyBloomFilter(
            self.rows.select(*self.on), self.size
        ).split(large_df)
        joined_df = _salted_join(candidates_df, self.rows, self.on, how)
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df

    def narrow(self, large_df: DataFrame) -> DataFrame:
        """Pre-filter to this table's keys if it can be broadcast, for callers that aggregate before joining."""
        return self.attach_to(large_df, "left_semi") if self.is_small else large_df


class PackedLookup:
    """A two-column lookup table (unique integer key, value) that is broadcast as long as it fits the byte limit.

    Spark's per-row overhead is what limits broadcasting such a narrow table, so when there are too many keys,
    several are packed into each row.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._key, self._value = rows.columns
        self._plain = Lookup(rows, [self._key])
        self._packs = None
        self._pack = pmod(
            xxhash64(col(self._key).cast("long")),
            lit(self._plain.size // _KEYS_PER_PACK + 1),
        )
        if not self._plain.is_small:
            pairs = collect_list(
                struct(col(self._key).alias("key"), col(self._value).alias("value"))
            )
            packed_df = self._plain.rows.groupBy(self._pack.alias("_pack")).agg(
                pairs.alias("pairs")
            )
            self._packs = Lookup(
                packed_df.selectExpr(
                    "_pack", "pairs.key AS _keys", "pairs.value AS _values"
                ),
                ["_pack"],
            )
        self.is_small = (self._packs or self._plain).is_small

    def attach_to(self, large_df: DataFrame) -> DataFrame:
        """Left-join the value column onto ``large_df``; rows with no matching key get null."""
        if self._packs is None or not self.is_small:
            return self._plain.attach_to(large_df, "left")
        joined_df = self._packs.attach_to(
            large_df.withColumn("_pack", self._pack), "left"
        )
        key_index = array_position("_keys", col(self._key)).cast("int") - 1
        return joined_df.select(
            *large_df.columns, get("_values", key_index).alias(self._value)
        )


def join_lookup(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    reused: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame with a single-use :class:`Lookup`.

    If ``reused`` is set and the join needs a shuffle, the result is materialized so later passes do not repeat it.
    """
    lookup = Lookup(lookup_df, on)
    joined_df = lookup.attach_to(large_df, how)
    return (
        materialize_as_table(joined_df) if reused and not lookup.is_small else joined_df
    )


def semi_join_keys(
    rows: DataFrame, keys_df: DataFrame, exactly: bool = True
) -> DataFrame:
    """Semi-join ``rows`` on all columns of the materialized ``keys_df`` in one pass, shuffling few unmatched rows.

    Unlike :class:`Lookup`, this does not scan for hot keys first, so it suits high-cardinality keys such as one per
    reading. With ``exactly=False``, ``rows`` is not shuffled at all and the result may include a few false positives.
    """
    key_count = keys_df.count()
    if _is_small_key_set(keys_df, key_count):
        return rows.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            *rows.columns
        )
    candidates_df, _ = KeyBloomFilter(keys_df, key_count).split(rows)
    return (
        candidates_df.join(keys_df.hint("merge"), keys_df.columns, "left_semi").select(
            *rows.columns
        )
        if exactly
        else candidates_df
    )


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``keys_df``, shuffling few of the rows. Both inputs must be materialized."""
    key_count = keys_df.count()
    if _is_small_key_set(keys_df, key_count):
        return rows.join(broadcast(keys_df), keys_df.columns, "left_anti").select(
            *rows.columns
        )
    candidates_df, unmatched_df = KeyBloomFilter(keys_df, key_count).split(rows)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df.hint("merge"), keys_df.columns, "left_anti")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    also: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, as a skew-resistant alternative to a window partitioned by ``keys``.

    The rows are salted, and each group's aggregates are replicated only for the salts that occur in it, so small
    groups add no overhead. Rows of ``also`` contribute to the aggregates but are not returned; their missing
    columns are null. Rows with a null key get null aggregates. ``rows`` is evaluated twice and must be
    deterministic, so it should not contain floating-point sums.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), lit(64)).cast("int")
    )
    agg_input_df = (
        salted_df
        if also is None
        else salted_df.unionByName(also, allowMissingColumns=True)
    )
    aggregated_df = agg_input_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    salts_in_use = expr("filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)")
    replicated_df = aggregated_df.filter("_salts IS NOT NULL").select(
        *keys, *aggregates, explode(salts_in_use).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").select(
        *rows.columns, *aggregates
    )


def join_many_to_one(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted ``inner`` or ``left`` join against a table with at most one row per key.

    Salting is done by :func:`with_group_aggregates`. Unlike :class:`Lookup`, nothing is materialized or
    broadcast, so this suits tables with wide rows.
    """
    value_cols = (f"`{name}`" for name in lookup_df.columns if name not in on)
    packed_df = lookup_df.select(*on, struct(*value_cols).alias("_match"))
    joined_df = with_group_aggregates(
        rows, on, {"_match": first("_match", ignorenulls=True)}, also=packed_df
    )
    return (
        joined_df if how == "left" else joined_df.filter("_match IS NOT NULL")
    ).select(*rows.columns, "_match.*")


def _is_small_key_set(keys_df: DataFrame, key_count: int) -> bool:
    return key_count <= min(
        _SMALL_KEY_SET_LIMIT, BROADCAST_ROWS.of(keys_df.sparkSession)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a Spark row."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value).cast("long")
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            payload_bytes = _estimate_value_bytes(
                map_keys(value), ArrayType(key_type)
            ) + _estimate_value_bytes(map_values(value), ArrayType(value_type))
        case StructType(fields=fields):
            payload_bytes = lit(
                sum(
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                )
            )
        case _:
            return _SLOT_BYTES
    return _SLOT_BYTES + coalesce(payload_bytes, lit(0))


def _salted_join(
    large_df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key across several tasks and replicates its lookup rows per salt.

    For a batch, rows are counted per key first so that only hot keys are salted. A stream cannot be counted, so
    all its keys are salted. The salt is a hash of the row, which keeps it deterministic across task retries.
    """
    spark = large_df.sparkSession
    row_hash = xxhash64(
        *(name for name, dtype in large_df.dtypes if "map<" not in dtype)
    )
    if large_df.isStreaming:
        large_df, lookup_df = (
            side.withColumn("_salts", lit(SALT_BUCKETS.of(spark)))
            for side in (large_df, lookup_df)
        )
    else:
        salt_counts_df = large_df.groupBy(*on).agg(
            ceil(count("*") / BLOCK_ROWS.of(spark)).alias("_salts")
        )
        hot_keys_df = materialize(
            salt_counts_df.filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_SPLITS)
        )
        large_df, lookup_df = (
            side.join(broadcast(hot_keys_df), on, "left")
            for side in (large_df, lookup_df)
        )
    num_salts = least(coalesce("_salts", lit(1)), lit(_MAX_SPLITS)).cast("long")
    salted_df = large_df.withColumn("_salt", pmod(row_hash, num_salts)).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")

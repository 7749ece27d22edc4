"""Helpers for applying Python UDFs to a column in size-bounded Arrow slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Target slice size, chosen so that intermediate arrays fit in the CPU cache. A single longer text is never split.
SLICE_BYTES = 1 << 18

# Per-row overhead added to the text length. It caps slices of empty texts at a few thousand rows.
_ROW_BYTES = 64

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that serialises a value and its classes with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MB, unless the session already configures a limit.

    With the 64 MB default, each batch is held in several copies, in Python and off-heap, and that memory is retained.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of strings or lists, or of structs whose first field is one, into consecutive row slices."""
    payloads = values.field(0) if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(payloads)
        if pa.types.is_list(payloads.type)
        else pc.binary_length(payloads)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES)
        // slice_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    column: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice of ``column`` as an Arrow UDF. It must return one result per input row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer never inlines it into a filter and evaluates it twice.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(column)


def apply_row_udf(func: Callable, return_type: pa.DataType, column: Column) -> Column:
    """Like :func:`apply_batch_udf`, for a ``func`` that takes and returns a single Python value."""
    return apply_batch_udf(
        lambda batch: pa.array(
            [func(value) for value in batch.to_pylist()], return_type
        ),
        return_type,
        column,
    )


def unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    """Unpack each byte string of little-endian 32-bit integers into a list of token ids."""
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), "<i4")
    )

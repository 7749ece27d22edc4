"""Corpus table readers, plus column expressions and sampling helpers shared by several operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)

from gaugespark.functions import ColumnOrName
from gaugespark.scaling.joins import join_lookup

NUM_FOLDS = 5

# Maximum number of classes in a balanced sample, and therefore the most a classifier can learn.
MAX_CLASSES = 500

_SAMPLING_HASH_RANGE = 1 << 53


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table such as ``documents``, ``labels`` or ``pages`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitise_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, the 20% of the corpus excluded from all training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating it once. Columns with the same names are replaced."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    packed_df = df.withColumn(temp_col, struct)
    return packed_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in packed_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bounded_sample(
    docs_df: DataFrame, limit: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``doc_id``, deterministically across runs and partitionings.

    With ``balance``, the sample is stratified by that non-null column: each class gets an equal quota, and quota unused
    by rare classes is redistributed. Rows are prefiltered within their partitions, so little more than the sample
    itself is shuffled.
    """
    class_col = col(balance) if balance else lit(True)
    class_counts = dict(
        docs_df.groupBy(class_col.alias("group"))
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{balance} has more than {MAX_CLASSES} distinct values")
    if sum(class_counts.values()) <= limit:
        return docs_df
    sorted_counts = sorted(class_counts.values())
    quota = max(
        (limit - sum(sorted_counts[:i])) / (len(sorted_counts) - i)
        for i in range(len(sorted_counts))
    )
    class_size = create_map(
        *(lit(item) for entry in class_counts.items() for item in entry)
    )[class_col]
    expected_rank = (
        pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * class_size
    )
    return (
        docs_df.filter(expected_rank < quota + 4 * quota**0.5)
        .orderBy(expected_rank, *docs_df.columns)
        .limit(limit)
    )


def exclude_documents(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join documents with ``ids_df`` on ``doc_id``. Texts are shuffled only if the ids are too many to broadcast."""
    packed_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    return join_lookup(
        packed_df, ids_df.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")

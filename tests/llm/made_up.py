"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sa vi dor ne pa qui zel bo fa ish um".split()

# Edge cases: null, empty, whitespace only, no letters, non-ASCII, one huge word and a very long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 -- !!",
    "İß 日本語 🙂 é\x00\x1c\x85\xa0",
    "x" * 50_000,
    "la di da. " * 40_000,
]


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` synthetic words, grouped into seven-word sentences."""
    word_list = words(count, seed, syllables)
    return " ".join(
        " ".join(word_list[start : start + 7]).capitalize() + "."
        for start in range(0, count, 7)
    )


def rows(
    spark: SparkSession,
    pairs: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    records = [{id_col: row_id, "text": text} for row_id, text in pairs]
    table = pa.Table.from_pylist(
        records, pa.schema({id_col: pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return rows(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame, name: str) -> list:
    return [
        row[name]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]

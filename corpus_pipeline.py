"""Training data pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from gaugespark.llm import byte_bpe
from gaugespark.llm.corpus import is_held_out, read_corpus_table, get_tokenizer_path
from gaugespark.llm.decontamination import drop_contaminated
from gaugespark.llm.near_duplicates import drop_near_duplicates
from gaugespark.llm.personal_data import redact_personal_data
from gaugespark.llm.queries import BYTE_VOCABULARY
from gaugespark.llm.toxicity import drop_toxic, fit_toxicity_model
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.stored import StoredTable


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Held-out labels are reserved for evaluation.

    Null and empty texts are treated as non-toxic, long texts are scored without truncation, and duplicate rows are
    scored independently. Other columns are unchanged, and empty input gives empty output.
    """
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles, any text length).

    Rows with a null or blank text or a null id are kept. Rows that share an id are kept or dropped together. Other
    columns are unchanged, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Rows with a null or empty text or a null id are kept. Rows that share an id are kept or dropped together. Other
    columns are unchanged, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by tags in texts of any length, and count ``n_chars`` anew.

    A null text stays null and has no count. Every row stays, repeated or not, and so does every other column. An
    empty table stays empty.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the byte-level BPE token ``ids`` and their count, ``n_tokens``, without truncating texts.

    Null and empty texts yield no tokens. All rows, including duplicates, and all other columns are preserved. Empty
    input gives empty output.
    """
    encoded = byte_bpe.encode(
        docs, byte_bpe.read_ranks(get_tokenizer_path(BYTE_VOCABULARY))
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate output as Parquet in the cluster's shared folder."""
    return run_with_checkpoints(spark, sf_dir, create_scratch_folder(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint to ``folder`` and skip stages that a previous run completed there."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        checkpoint = StoredTable(spark, f"{folder}/{name}")
        if not checkpoint.exists():
            checkpoint.append(stage(spark, docs, sf_dir), name)
        docs = checkpoint.read()
    return final_stage(spark, docs, sf_dir)

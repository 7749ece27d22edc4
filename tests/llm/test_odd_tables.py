"""Test every operator and pipeline stage with empty tables, duplicate rows, null IDs and column name conflicts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from gaugespark.llm import byte_bpe, queries
from gaugespark.llm.corpus import read_corpus_table, get_tokenizer_path
from gaugespark.llm.decontamination import flag_contamination
from gaugespark.llm.fingerprints import add_fingerprints
from gaugespark.llm.language_id import fit_language_model, identify_language
from gaugespark.llm.licenses import scan_licenses
from gaugespark.llm.near_duplicates import near_duplicate_groups
from gaugespark.llm.personal_data import find_personal_data
from gaugespark.llm.repeated_spans import remove_repeated_spans
from gaugespark.llm.token_store import read_token_store, write_token_store
from gaugespark.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugespark.sources.folders import create_scratch_folder
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, rows
from tests.llm.test_fingerprints import bin_by_bin

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(40, 1)),
    (20, generate_prose(40, 1)),
    (20, generate_prose(40, 2)),
]
ROWS += [(None, generate_prose(40, 3)), (None, None)]

# Names that collide with output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "spans ids score lang_pred fingerprint license removed row version cuts words window toxic group a.b".split()


def stored(docs):
    path = create_scratch_folder(docs.sparkSession, "tokens")
    write_token_store(
        docs, path, get_tokenizer_path(queries.WORD_TOKENIZER), 2, by_word=True
    )
    return read_token_store(docs.sparkSession, path)


def scored(docs):
    return score_toxicity(
        docs, fit_toxicity_model(docs, docs.withColumn("toxic", expr("doc_id % 2")))
    )


OPERATORS = {
    "personal data": find_personal_data,
    "byte pairs": lambda docs: byte_bpe.encode(
        docs, {bytes([value]): value for value in range(256)}
    ),
    "language": lambda docs: identify_language(docs, fit_language_model(docs)),
    "near duplicates": near_duplicate_groups,
    "fingerprints": add_fingerprints,
    "repeated spans": remove_repeated_spans,
    "licences": scan_licenses,
    "contamination": lambda docs: flag_contamination(
        docs, rows(docs.sparkSession, ROWS[-5:], "item_id")
    ),
    "token store": stored,
    "toxicity": scored,
}


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    extra_columns = {
        "lang": expr("IF(doc_id % 2 = 0, 'aa', NULL)"),
        "n_chars": lit(None).cast("long"),
    }
    return rows(spark, request.param).withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


# Expected output of each operator for null or empty text.
EXPECTED_WITHOUT_TEXT = {
    "personal data": {"spans": []},
    "byte pairs": {"ids": []},
    "language": {"lang_pred": "und", "score": 0},
    "near duplicates": {"n_shingles": 0, "kept": True},
    "fingerprints": {"fingerprint": bin_by_bin("")},
    "repeated spans": {"removed": []},
    "licences": {"license": None, "category": "none"},
    "contamination": {"contaminated": False, "item_id": None},
    "token store": {"ids": [2]},
    "toxicity": {"predicted": 0},
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, name):
    result_df = OPERATORS[name](docs)
    output_rows = [row.asDict() for row in result_df.collect()]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    for row in output_rows:
        assert row.get("a.b", "mine") == row.get("row", "mine") == "mine"
        assert row["doc_id"] not in (0, 1) or row | EXPECTED_WITHOUT_TEXT[name] == row
    duplicate_counts = Counter(
        repr(row | {"start": None}) for row in output_rows if row["doc_id"] == 20
    )
    assert not output_rows or max(duplicate_counts.values()) >= 2


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_clean_rows_and_input_columns(spark, small_dir, docs, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    row_counters = (
        Counter(df.drop("ids", "n_tokens", "n_chars").collect())
        for df in (result_df, docs)
    )
    assert next(row_counters) == next(row_counters)


def test_native_operators_use_no_python_udfs_or_cartesian_products(spark, small_dir):
    corpus_df = read_corpus_table(spark, small_dir)
    for result_df in (
        add_fingerprints(corpus_df),
        scan_licenses(corpus_df),
        queries.benchmark_contamination(spark, small_dir),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan

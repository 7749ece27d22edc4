from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from gaugespark.llm import byte_bpe, queries
from gaugespark.llm.corpus import read_corpus_table, get_tokenizer_path
from tests.llm.made_up import generate_prose, rows


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    docs_df = read_corpus_table(spark, medium_dir)
    labels_df, benchmark_df = (
        read_corpus_table(spark, medium_dir, table_name)
        for table_name in ("labels", "benchmark")
    )
    toxic_text = " ".join(
        row.text
        for row in docs_df.join(labels_df, "doc_id")
        .filter("toxic = 1")
        .orderBy("doc_id")
        .take(6)
    )
    # Synthetic documents, one of which contains a fake email address.
    injected_docs = {
        10_000: generate_prose(200, 1),
        10_001: generate_prose(200, 1),
        10_002: generate_prose(200, 1) + " And one more sentence.",
        10_003: toxic_text,
        10_004: f"{generate_prose(100, 2)} {benchmark_df.first().text}",
        10_005: f"{generate_prose(100, 3)} Ask jo@mail.example.",
    }
    corpus_df = docs_df.unionByName(
        rows(spark, injected_docs.items()), allowMissingColumns=True
    )
    for table_name, df in {
        "documents": corpus_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")

    ranks = byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))
    result_df = byte_bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), ranks)
    retained_docs = dict(
        result_df.select("doc_id", col("decoded").cast("string")).collect()
    )
    assert {
        doc_id: retained_docs[doc_id]
        for doc_id in injected_docs
        if doc_id in retained_docs
    } == {
        10_000: injected_docs[10_000],
        10_005: f"{generate_prose(100, 3)} Ask [EMAIL].",
    }
    assert len(retained_docs) > 0.75 * docs_df.count()


def test_resumed_run_skips_completed_stages(spark, small_dir, tmp_path, monkeypatch):
    calls = []

    def make_stage(name: str):
        def halve_rows(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise InterruptedError
            return docs.limit(docs.count() // 2)

        return name, halve_rows

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first"), make_stage("second"), make_stage("last")],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path))
    result_df = corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path))
    assert calls == ["first", "second", "second", "last"]
    assert result_df.count() == read_corpus_table(spark, small_dir).count() // 8

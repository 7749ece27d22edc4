from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gaugespark.llm import queries
from gaugespark.llm.corpus import is_held_out, read_corpus_table
from gaugespark.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
    words,
)

# Synthetic insults.
INSULTS = ["gronk", "snerd", "blatherwit", "yob"]


def generate_toxic_text(word_count: int, seed: int) -> str:
    tokens = words(word_count, seed) + random.Random(seed).choices(INSULTS, k=2)
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with noisy and missing labels and many near-duplicates of one toxic text."""
    near_duplicates = [f"{generate_prose(80, 5_000)} gronk {i}" for i in range(60)]
    texts = [
        *(generate_prose(80, seed) for seed in range(400)),
        *(generate_toxic_text(80, seed) for seed in range(400, 480)),
        *near_duplicates,
    ]
    label_rows = [
        (doc_id, int(doc_id >= 400 or doc_id % 25 == 0)) for doc_id in range(len(texts))
    ]
    labels = spark.createDataFrame(
        [*label_rows, (3, None), (None, 1), (9_999, 1), label_rows[450]],
        "doc_id long, toxic int",
    )
    return fit_toxicity_model(documents(spark, texts), labels)


def test_classifies_unseen_toxic_and_clean_texts(spark, model):
    clean = [
        *(generate_prose(5 * seed, seed) for seed in range(500, 550)),
        generate_prose(80, 5_000),
        *EDGE_CASE_TEXTS,
    ]
    toxic = [
        *(generate_toxic_text(seed - 595, seed) for seed in range(600, 700)),
        f"{generate_prose(3_000, 1)} “GRONK”, snerd!",
    ]
    predicted = collect_by_doc_id(
        score_toxicity(documents(spark, clean + toxic), model), "predicted"
    )
    assert predicted == [0] * len(clean) + [1] * len(toxic)


def test_scores_match_window_count_reference(spark, model):
    learned_insults = {
        word.decode()
        for word in {*model.dictionaries.toxic} - {*model.dictionaries.ordinary}
    }
    assert learned_insults == set(INSULTS)

    def reference_score(text: str) -> float:
        windows = [
            text.split()[start : start + 24]
            for start in range(0, len(text.split()), 24)
        ]
        toxic_window_count = sum(
            not learned_insults.isdisjoint(window) for window in windows
        )
        features = (
            1,
            toxic_window_count > 0,
            math.log(1 + toxic_window_count),
            math.sqrt(toxic_window_count / len(windows)),
        )
        return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))

    texts = [
        *(generate_toxic_text(seed, seed) for seed in range(1, 200, 7)),
        " ".join(words(90, 900)),
    ]
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_learns_insult_stem_from_rare_inflections(spark):
    inflected = [
        f"{generate_prose(60, seed)} grumph{words(1, seed)[0]}"
        for seed in range(700, 730)
    ]
    texts = [
        *(generate_prose(80, seed) for seed in range(300)),
        *(generate_toxic_text(80, seed) for seed in range(300, 360)),
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 300)) for doc_id in range(380)],
        "doc_id long, toxic int",
    )
    fitted_model = fit_toxicity_model(documents(spark, texts + inflected[:20]), labels)
    unseen = [*inflected[20:], *(generate_prose(60, seed) for seed in range(720, 760))]
    assert (
        collect_by_doc_id(
            score_toxicity(documents(spark, unseen), fitted_model), "predicted"
        )
        == [1] * 10 + [0] * 40
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_predicts_majority_class_for_empty_or_single_class_labels(
    spark, marks, expected
):
    docs = documents(spark, [generate_prose(20, 1), generate_prose(20, 2), None])
    fitted_model = fit_toxicity_model(
        docs, spark.createDataFrame(marks, "doc_id long, toxic int")
    )
    assert (
        collect_by_doc_id(score_toxicity(docs, fitted_model), "predicted")
        == [expected] * 3
    )


def test_held_out_precision_and_recall(spark, medium_dir):
    predictions = queries.toxicity(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    counts = predictions.filter("held_out").agg(
        F.sum("predicted"), F.sum("toxic"), F.sum(expr("predicted * toxic"))
    )
    predicted_positives, actual_positives, true_positives = counts.first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.5 * actual_positives
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_corpus_table(spark, small_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    original_scores, flipped_scores = (
        collect_by_doc_id(queries.toxicity(spark, data_dir), "score")
        for data_dir in (small_dir, str(tmp_path))
    )
    assert original_scores == flipped_scores

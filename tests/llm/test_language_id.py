from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, when

from gaugespark.llm import queries
from gaugespark.llm.corpus import bounded_sample, is_held_out, read_corpus_table
from gaugespark.llm.language_id import FtrlConfig, fit_language_model, identify_language
from tests.llm.made_up import documents, collect_by_doc_id, generate_prose

OTHER_SYLLABLES = "жи ва ко ль ны пр ст уд".split()


def two_languages(spark):
    rows = [(doc_id, generate_prose(30, doc_id), "aa") for doc_id in range(40)]
    rows += [
        (doc_id, generate_prose(30, doc_id, OTHER_SYLLABLES), "bb")
        for doc_id in range(40, 50)
    ]
    rows += [(50, None, "cc"), (51, "123", "cc"), (52, generate_prose(30, 52), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    held_out_df = (
        queries.languages(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir), "doc_id")
        .filter("held_out")
    )
    accuracy, confidence = held_out_df.agg(
        avg(expr("int(lang = lang_pred)")), avg("score")
    ).first()
    assert accuracy > 0.97
    assert abs(accuracy - confidence) < 0.03


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    corrupted_lang = when(is_held_out(), "zz").otherwise(col("lang"))
    read_corpus_table(spark, small_dir).withColumn(
        "lang", corrupted_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        sorted(queries.languages(spark, data_dir).collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert expected == actual


def test_scores_match_reference_implementation(spark):
    def count_hashed_ngrams(text: str) -> Counter:
        padded, counts = f" {text.lower()} ", Counter()
        for start in range(len(padded)):
            ngram_hash = 1
            for char in padded[start : start + 3]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
                )
                counts[ngram_hash >> 14] += 1
        return counts

    docs_df = two_languages(spark)
    model = fit_language_model(docs_df)
    doc_freq = Counter(
        feature for row in docs_df.take(50) for feature in count_hashed_ngrams(row.text)
    )

    def predict_proba(text: str) -> np.ndarray:
        tfidf = {
            feature: (1 + np.log(n)) * (1 + np.log(51 / (1 + doc_freq[feature])))
            for feature, n in count_hashed_ngrams(text).items()
        }
        logits = sum(
            model.weights[:, model.columns[feature]] * value
            for feature, value in tfidf.items()
        )
        exp_logits = np.exp(
            logits / np.linalg.norm(list(tfidf.values())) / model.temperature
        )
        return exp_logits / exp_logits.sum()

    texts = [
        f"{generate_prose(size, size)} {generate_prose(9 - size, size, OTHER_SYLLABLES)}"
        for size in range(10)
    ]
    result_df = identify_language(documents(spark, texts), model)
    assert collect_by_doc_id(result_df, "lang_pred") == [
        model.languages[predict_proba(text).argmax()] for text in texts
    ]
    assert collect_by_doc_id(result_df, "score") == pytest.approx(
        [predict_proba(text).max() for text in texts], abs=1e-4
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    model = fit_language_model(two_languages(spark), max_rows=20)
    assert model.languages == ["aa", "bb"]
    texts = [
        None,
        "",
        "12 !",
        generate_prose(5, 99).upper(),
        generate_prose(50, 98) + " " + generate_prose(30_000, 97, OTHER_SYLLABLES),
    ]
    result_df = identify_language(documents(spark, texts), model)
    assert collect_by_doc_id(result_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
    ]
    assert collect_by_doc_id(result_df, "score")[:3] == [0, 0, 0]


def test_l1_regularized_model_is_sparse_and_independent_of_partitioning(spark):
    docs_df = two_languages(spark)
    dense_model, sparse_model = (
        fit_language_model(docs_df, ftrl=FtrlConfig(l1=l1)) for l1 in (0.0, 0.2)
    )
    assert 1 < sparse_model.weights.shape[1] < dense_model.weights.shape[1] / 2
    assert np.array_equal(
        fit_language_model(docs_df.repartition(5), ftrl=FtrlConfig(l1=0.2)).weights,
        sparse_model.weights,
    )


def test_predicts_undetermined_without_labeled_training_data(spark):
    model = fit_language_model(two_languages(spark).filter("doc_id >= 50"))
    assert collect_by_doc_id(
        identify_language(documents(spark, ["words"]), model), "lang_pred"
    ) == ["und"]


def test_balanced_sample_keeps_all_rows_of_rare_classes(spark):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "IF(id < 10, 'rare', IF(id < 2000, 'b', 'c')) AS lang"
    )
    class_counts = dict(
        bounded_sample(docs_df, 410, "lang").groupBy("lang").count().collect()
    )
    assert (
        sum(class_counts.values()) == 410
        and class_counts["rare"] == 10
        and abs(class_counts["b"] - class_counts["c"]) < 80
    )

"""Tests for the language and quality classifiers on holdout documents and edge cases."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cambist.llm import quality, queries
from cambist.llm.language_id import (
    MAX_NGRAM,
    fit_language_model,
    identify_language,
    filter_identified_documents,
    compute_ngram_presence,
)
from cambist.llm.quality import FtrlParams, features, fit_quality_model, score_quality
from cambist.sources.datasets import dataset_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "cc": "абвгдеж"}


def held_out(spark, query, data_dir, table_name):
    labels_df = spark.read.parquet(dataset_path(data_dir, table_name)).drop("text")
    return query(spark, data_dir).where("held_out").join(labels_df, "doc_id").toPandas()


def test_language_accuracy_on_holdout_documents(spark, data_dirs):
    predictions = held_out(
        spark, queries.string_kernel_language_id, data_dirs["medium"], "documents"
    )
    assert (
        len(predictions) > 200
        and (predictions.lang == predictions.lang_pred).mean() > 0.98
    )
    assert predictions.score.between(0, 1).all()


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    labels = [*ALPHABETS, None] * 15
    texts = [random_text(rng, 40, ALPHABETS[label or "aa"]) for label in labels]
    train_df = documents(
        spark,
        [*texts, texts[0], None],
        [*range(60), 0, None],
        lang=[*labels, "aa", "zz"],
    )
    model = fit_language_model(
        with_conflicting_columns(train_df, "label", "draw"), examples_per_language=10
    )
    assert model.languages == list(ALPHABETS)

    long_text = "1 " * 150_000 + random_text(rng, 500, ALPHABETS["cc"])
    df = with_conflicting_columns(
        documents(spark, [None, "", "12 !", long_text, texts[1].upper(), texts[1]]),
        "score",
        "row",
    )
    predictions = collect_sorted_rows(
        identify_language(df, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(doc_id, "und", 0) for doc_id in range(3)]
    assert [row[1] for row in predictions[3:]] == ["cc", "bb", "bb"]
    assert collect_sorted_rows(
        filter_identified_documents(df, model), "doc_id", "score"
    ) == [(doc_id, "extra") for doc_id in (3, 4, 5)]
    assert identify_language(df.limit(0), model).collect() == []


def test_duplicate_documents_do_not_change_language_weights(spark):
    rng = random.Random(1)
    labels = [*ALPHABETS] * 8
    texts = [random_text(rng, 40, ALPHABETS[label]) for label in labels]
    baseline_model, skewed_model = (
        fit_language_model(
            documents(
                spark,
                texts + texts[:1] * num_copies,
                lang=labels + labels[:1] * num_copies,
            ),
            landmarks=9,
        )
        for num_copies in (0, 500)
    )
    assert np.array_equal(baseline_model.slots, skewed_model.slots) and np.allclose(
        baseline_model.weights, skewed_model.weights, atol=1e-4
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, ["unlabelled"], lang=[None]))
    assert collect_sorted_rows(
        identify_language(documents(spark, ["text"]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_rows(
        filter_identified_documents(documents(spark, ["text", "12", None]), model)
    ) == [(0, "text")]


def test_kernel_counts_distinct_shared_ngrams():
    texts = ["banana bandana", "cabana band"]
    ngrams = [
        {
            f" {text} "[start : start + size]
            for size in range(1, MAX_NGRAM + 1)
            for start in range(len(text) + 3 - size)
        }
        for text in texts
    ]
    assert (
        compute_ngram_presence(texts[0]) & compute_ngram_presence(texts[1])
    ).sum() == len(ngrams[0] & ngrams[1])


def test_quality_recall_per_class_on_holdout_documents(spark, data_dirs):
    predictions = held_out(
        spark, queries.ftrl_quality_scores, data_dirs["medium"], "labels"
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.9
    assert (
        predictions.quality.nunique() == 2
        and (predictions.predicted == (predictions.score >= 0.7)).all()
    )


def test_quality_model_handles_edge_case_labels_and_texts(spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, 30).replace(" ", " " if doc_id % 2 else "!! ")
        for doc_id in range(60)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    df = with_conflicting_columns(
        documents(spark, [*texts, random_text(rng, 90_000), *EDGE_CASE_TEXTS]),
        "score",
        "label",
        "key",
    )
    scores = [
        row[1]
        for row in collect_sorted_rows(
            score_quality(df, fit_quality_model(df, labels_df)), "doc_id", "score"
        )
    ]
    assert [score > 0.5 for score in scores[40:61]] == [False, True] * 10 + [True]
    assert all(0 <= score <= 1 for score in scores) and scores[61] == scores[62]
    untrained_model = fit_quality_model(df.limit(0), labels_df.limit(0))
    assert set(collect_sorted_rows(score_quality(df, untrained_model), "score")) == {
        (0.5,)
    }
    assert score_quality(df.limit(0), untrained_model).collect() == []


def test_quality_weights_are_independent_of_duplicate_keys_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_SHARD_EXAMPLES", 10)
    rng = random.Random(1)
    baseline_df = documents(spark, [random_text(rng, 30) for _ in range(30)])
    skewed_df = baseline_df.union(baseline_df).union(
        documents(spark, [f"{number}" for number in range(300)], [4] * 300)
    )
    labels_df = spark.range(30).selectExpr("id AS doc_id", "id % 2 AS quality")
    expected = fit_quality_model(baseline_df, labels_df, passes=1)
    assert expected.any() and np.array_equal(
        fit_quality_model(skewed_df.repartition(5), labels_df, passes=1), expected
    )


def test_features_are_independent_of_adjacent_rows():
    texts = ["one one", "one", "", "One 22 é", " "]
    batch_features = features(pa.array(texts))
    for i, text in enumerate(texts):
        row_slice = slice(*batch_features.offsets[i : i + 2])
        row_features = features(pa.array([text]))
        assert np.array_equal(
            batch_features.slots[row_slice], row_features.slots
        ) and np.allclose(batch_features.values[row_slice], row_features.values)


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 2))
    slots = np.arange(2)
    ftrl.learn(state, slots, np.array([1, 0.2]), 1)
    assert ftrl.weights(*state) == pytest.approx([0.3 / 1.5, 0])
    ftrl.learn(state, slots[:1], np.ones(1), 0)
    gradient = 1 / (1 + math.exp(-0.2))
    assert state[:, 0] == pytest.approx(
        [-0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 0.2, 0.25 + gradient**2]
    )

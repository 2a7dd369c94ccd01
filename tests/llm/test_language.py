"""Test language identification on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    add_conflicting_columns,
)
from wordloom.llm import language
from wordloom.llm.language import (
    LanguageModel,
    SubwordHasher,
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from wordloom.llm.queries import document_languages, load


@pytest.fixture(scope="module")
def model(spark, medium_warehouse):
    return train_language_model(load(spark, medium_warehouse).where("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def unseen(spark, medium_warehouse):
    return (
        load(spark, medium_warehouse)
        .where("doc_id % 2 = 1 AND n_chars > 500")
        .collect()
    )


def test_held_out_accuracy(spark, medium_warehouse):
    predictions_df = document_languages(spark, medium_warehouse).where("held_out")
    held_out = predictions_df.join(load(spark, medium_warehouse), "doc_id").collect()
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert np.mean([row.accepted for row in held_out]) > 0.98


def test_held_out_labels_do_not_affect_predictions(spark, small_warehouse, tmp_path):
    baseline = sorted(document_languages(spark, small_warehouse).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in baseline
    )
    is_held_out = F.col("doc_id").isin([row.doc_id for row in baseline if row.held_out])
    mislabelled = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    docs = load(spark, small_warehouse).withColumn("lang", mislabelled)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(document_languages(spark, str(tmp_path)), baseline)


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_rejects_language_missing_from_training_data(spark, medium_warehouse, left_out):
    rows = (
        load(spark, medium_warehouse).orderBy("doc_id").select("lang", "text").collect()
    )
    model = LanguageModel([row for row in rows[::2] if row.lang != left_out])
    predicted_langs, scores = model.predict_all([row.text for row in rows[1::2]])
    is_left_out = np.array([row.lang == left_out for row in rows[1::2]])
    assert (scores[is_left_out] <= 0.5).mean() >= 0.9 and (
        scores[~is_left_out] <= 0.5
    ).mean() <= 0.02
    assert set(predicted_langs) <= {*model.languages, "und"}
    assert model.predict("asdf qwer zxcv uiop hjkl " * 5)[1] < 0.5


def test_batched_ngram_sums_match_reference_loop(monkeypatch):
    monkeypatch.setattr(language, "_CHARS_PER_SLICE", 7)
    weights = np.vstack([np.random.default_rng(28).normal(size=(256, 3)), np.zeros(3)])

    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value + ord(character) + 1) * 0x9E3779B1 % 2**32
        return value >> 24

    def sum_ngram_weights(text):
        words = [
            f"\0{word}\0" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        ]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        return sum(
            (weights[hash_ngram(ngram)] for ngram in ngrams if ngram != "\0"),
            np.zeros(3),
        )

    texts = EDGE_CASE_TEXTS[1:]
    assert np.allclose(
        SubwordHasher(8).sums(texts, weights), list(map(sum_ngram_weights, texts))
    )


def test_breaks_ties_by_language_code():
    untrained = LanguageModel(
        [("zz", "one text"), ("aa", "another")], TrainingConfig(steps=0)
    )
    lang, score = untrained.predict("one text")
    assert lang == "aa" and score <= 0.5


def test_filter_keeps_only_requested_languages(spark, model, unseen):
    examples = {row.lang: row.text for row in unseen}
    docs = spark.createDataFrame(list(examples.items()), "lang string, text string")
    assert [
        row.lang for row in filter_by_language(docs, model, languages={"fr"}).collect()
    ] == ["fr"]


def test_scores_on_short_snippets_are_calibrated(model, unseen):
    rng = Random(13)
    predictions = [
        (row.lang, *model.predict(row.text[start : start + rng.randrange(4, 20)]))
        for row in unseen
        for start in (200, 400)
    ]
    results = np.array(
        [(predicted == lang, score) for lang, predicted, score in predictions]
    )
    is_confident = results[:, 1] > 0.9
    assert abs(results[:, 0].mean() - results[:, 1].mean()) < 0.06
    assert results[is_confident, 0].mean() > 0.95 > results[~is_confident, 0].mean()


def test_prediction_uses_full_text(model, unseen):
    french, german = (
        next(row.text for row in unseen if row.lang == lang) for lang in ("fr", "de")
    )
    assert model.predict(french * 20 + german * 400)[0] == "de"


def test_handles_edge_case_rows(spark, model, unseen):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "Это совсем другой язык, которого модель не видела."),
    ]
    rows += [(None, unseen[0].text)] * 2
    docs = add_conflicting_columns(documents(spark, rows))
    for row in identify_languages(docs, model).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.accepted == (row.score > 0.5)
        assert not (row.accepted and (row.lang_pred == "und" or row.doc_id == 20))
    null_id_df = docs.where("doc_id IS NULL")
    assert row_multiset(filter_by_language(null_id_df, model)) == row_multiset(
        null_id_df
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_independent_of_partitioning(spark, small_warehouse, unseen):
    docs = load(spark, small_warehouse)
    config = TrainingConfig(max_rows=60, steps=300)
    baseline_model = train_language_model(docs, config)
    repartitioned_model = train_language_model(
        add_conflicting_columns(docs).repartition(3), config
    )
    assert baseline_model.languages == ["de", "en", "es", "fr"]
    assert baseline_model.predict(unseen[0].text[:15]) == repartitioned_model.predict(
        unseen[0].text[:15]
    )


@pytest.mark.parametrize("lang", [None, "en"])
def test_model_with_at_most_one_language_rejects_only_texts_without_letters(
    spark, lang
):
    docs = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    model = train_language_model(
        docs.withColumn("lang", F.lit(lang)), TrainingConfig(steps=10)
    )
    predictions_df = identify_languages(docs, model).select(
        "doc_id", "lang_pred", "accepted"
    )
    expected = [(1, lang or "und", True), (2, "und", False), (3, "und", False)]
    assert sorted(predictions_df.collect()) == expected

"""Tests for the language and quality classifiers: gradients, edge cases and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from frostline.llm import language_id, quality_classifier
from frostline.llm.language_id import (
    ByteConvNet,
    LanguageSettings,
    fit_language_network,
    identify_languages,
)
from frostline.llm.quality_classifier import (
    ClassifierSettings,
    TwoLayerNetwork,
    calibrate_temperature,
    fit_quality_classifier,
    fit_word_vectors,
    filter_by_quality_score,
    pool_word_vectors,
    score_quality,
    hash_words_to_slots,
)
from frostline.llm.queries import (
    predict_document_languages,
    predict_document_quality,
    held_out,
    read_documents,
    read_labels,
)
from tests.building import make_df, collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text

OTHER_SYLLABLES = "zwi ył qxa щу ée".split()
LABELS = "doc_id long, quality int"


def assert_gradients(parameters, gradients, loss_fn):
    for parameter, gradient in zip(parameters, gradients, strict=True):
        perturbation = np.random.default_rng(1).normal(size=parameter.shape) * 1e-7
        loss_before = loss_fn()
        parameter += perturbation
        assert loss_fn() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (
            (n, generate_text(30, n, OTHER_SYLLABLES), "zz", "web")
            if n % 9 == 0
            else (n, generate_text(30, n))
        )
        for n in range(300)
    ]
    return documents(spark, rows)


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = tuple(rng.normal(size=(width, 257, 3)) for width in (1, 3))
    network = ByteConvNet(
        ("a", "b"),
        9,
        kernels,
        *(rng.normal(size=shape) / 4 for shape in (6, (6, 2), 2)),
    )
    windows = rng.integers(257, size=(5, 9))
    labels = rng.integers(2, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    assert_gradients(
        network.parameters, network.gradients(windows, labels), compute_loss
    )


def test_dense_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TwoLayerNetwork(
        *(rng.normal(size=shape) for shape in (3, 3, (3, 4), 4, 4, 1))
    )
    features = rng.normal(size=(9, 3)) / 9
    labels = rng.integers(2, size=9)

    def compute_loss():
        return np.logaddexp(0, network.logits(features) * (1 - 2 * labels)).mean()

    assert_gradients(
        network.parameters, network.gradients(features, labels, decay=0), compute_loss
    )


def test_language_prediction_uses_full_text(spark, two_languages):
    network = fit_language_network(two_languages, LanguageSettings(steps=60))
    rows = [
        (1, f"{generate_text(2_000, 1)} {generate_text(6_000, 1, OTHER_SYLLABLES)}"),
        (2, generate_text(9, 500)),
    ]
    assert collect_tuples(
        identify_languages(documents(spark, rows), network), "doc_id", "lang_pred"
    ) == [(1, "zz"), (2, "en")]


def test_language_sample_is_bounded_and_balanced(two_languages, monkeypatch):
    monkeypatch.setattr(
        language_id, "train_network", lambda excerpts, langs, settings: langs
    )
    langs = fit_language_network(two_languages, LanguageSettings(max_training_rows=50))
    assert len(langs) <= 50 and langs.count("zz") > 15


def test_language_id_handles_edge_cases(awkward, awkward_rows):
    predictions_df = identify_languages(
        awkward, fit_language_network(awkward, LanguageSettings(steps=5))
    )
    assert (predictions_df.columns, predictions_df.count()) == (
        awkward.columns,
        len(awkward_rows),
    )
    for text, lang, score in collect_tuples(
        predictions_df, "text", "lang_pred", "score"
    ):
        assert (lang, score) == (
            ("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0)
        )


def test_language_is_undetermined_without_training_data(nothing, two_languages):
    assert identify_languages(
        nothing, fit_language_network(two_languages, LanguageSettings(steps=1))
    ).isEmpty()
    assert set(
        collect_tuples(
            identify_languages(two_languages, fit_language_network(nothing)),
            "lang_pred",
        )
    ) == {("und",)}


def test_words_in_same_context_get_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "one bolt rusts"] * 30
    vectors = fit_word_vectors(documents(spark, list(enumerate(texts))).repartition(4))
    cat, dog, bolt = vectors[
        hash_words_to_slots(pa.array(["cat dog bolt"]), len(vectors))[0]
    ]
    assert cat @ dog > 0.99 and abs(cat @ bolt) < 0.5
    assert np.array_equal(
        vectors, fit_word_vectors(documents(spark, list(enumerate(sorted(texts)))))
    )


def test_pooling_covers_every_word_of_a_long_text():
    vectors = np.random.default_rng(0).normal(size=(160, 5))
    texts = pa.array(["", generate_text(5_000, 0), "one"])
    slots, offsets = hash_words_to_slots(texts, len(vectors))
    embeddings = vectors[slots[offsets[1] : offsets[2]]]
    mean = embeddings.mean(axis=0)
    expected = [
        *mean,
        1 - mean @ mean,
        (embeddings[1:] * embeddings[:-1]).sum(axis=1).mean() - mean @ mean,
        math.log(5_001),
    ]
    np.testing.assert_allclose(pool_word_vectors(texts, vectors)[1], expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert calibrate_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_label_sample_is_bounded(spark, two_languages, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "train_network",
        lambda features, labels, settings: len(labels),
    )
    labels_df = make_df(spark, LABELS, [(n, n % 2) for n in range(900)])
    capped_settings = ClassifierSettings(max_training_rows=40)
    assert (
        25
        < fit_quality_classifier(
            two_languages.union(two_languages), labels_df, capped_settings
        ).network
        <= 40
    )


def test_quality_scoring_handles_edge_cases(spark, awkward, awkward_rows):
    invalid_labels = [(None, 1), (9, None), (10, 7), (777, 0)]
    labels_df = make_df(
        spark, LABELS, [(-3, 0), (-2, 0), (8, 1), (500, 1), (501, 1), *invalid_labels]
    )
    classifier = fit_quality_classifier(
        awkward, labels_df, ClassifierSettings(steps=100)
    )
    scored_df = score_quality(awkward, classifier)
    rows = collect_tuples(scored_df, "text", "score", "predicted")
    assert (scored_df.columns, len(rows)) == (awkward.columns, len(awkward_rows))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert rows[0][1] == pytest.approx(rows[1][1]) and (rows[0][0], rows[1][0]) == (
        None,
        "",
    )
    assert collect_tuples(filter_by_quality_score(awkward, classifier), "text") == [
        (text,) for text, _, predicted in rows if predicted
    ]


def test_scores_default_to_one_half_without_labels(spark, nothing, two_languages):
    classifier = fit_quality_classifier(nothing, make_df(spark, LABELS, []))
    assert score_quality(nothing, classifier).isEmpty()
    assert set(
        collect_tuples(score_quality(two_languages, classifier), "score", "predicted")
    ) == {(0.5, 1)}


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = read_documents(spark, medium_data)
    predictions_df = predict_document_languages(spark, medium_data)
    assert (
        predictions_df.join(docs_df, "doc_id")
        .filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )

    relabelled_df = docs_df.select("*", held_out(3)).selectExpr(
        "doc_id", "text", "IF(held_out, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(predict_document_languages(spark, tmp_path), predictions_df, 1e-5)


def test_predicts_held_out_quality_without_label_leakage(spark, medium_data, tmp_path):
    labels_df = read_labels(spark, medium_data)
    predictions_df = predict_document_quality(spark, medium_data)
    class_means = (
        predictions_df.join(labels_df, "doc_id")
        .filter("held_out")
        .groupBy("quality")
        .avg("predicted", "score")
        .collect()
    )
    assert all(
        abs(predicted - label) < 0.07 and abs(score - label) < 0.2
        for label, predicted, score in class_means
    )

    flipped_df = labels_df.select("*", held_out(3)).selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, medium_data).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(predict_document_quality(spark, tmp_path), predictions_df, 1e-5)

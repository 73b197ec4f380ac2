"""Tests for the string kernel against n-gram sets, and for language identification on held-out texts."""

from math import sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gradeledger.llm.language import (
    Landmarks,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    extract_ngram_features,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    imbalanced_labels = rng.choices([*SYLLABLES], [8, 1, 1], k=500)
    rows = [
        (lang, random_text(rng, rng.randint(2, 60), lang)) for lang in imbalanced_labels
    ]
    rows += [
        (None, "no label"),
        ("aa", None),
        ("digits only", "123"),
        *[("bb", random_text(rng, 9, "bb"))] * 20,
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(LABELLED_SCHEMA, rows)),
        sample_per_language=60,
        n_landmarks=48,
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana bread", "ananas", "Straße 12!", ""]

    def extract_ngrams(text: str) -> set[bytes]:
        padded = b"    " + text.lower().replace("12!", "   ").encode() + b"    "
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded) - length + 1)
        }

    expected = [
        [len(a & b) / sqrt(len(a) * len(b)) for b in map(extract_ngrams, texts[:2])]
        for a in map(extract_ngrams, texts)
    ]
    landmarks = Landmarks.of(*extract_ngram_features(pa.array(texts[:2])))
    assert np.allclose(
        landmarks.kernel(*extract_ngram_features(pa.array(texts))), expected
    )


def test_held_out_predictions_are_accurate_and_independent_of_partitioning(model):
    rng = Random(2)
    held_out_df = make_df(
        LABELLED_SCHEMA,
        [
            (lang, random_text(rng, rng.randint(2, 30), lang))
            for lang in [*SYLLABLES] * 100
        ],
    )
    predictions = values(
        identify_languages(held_out_df, model), "text", "lang", "lang_pred", "score"
    )
    assert model.languages == tuple(SYLLABLES)
    assert (
        sum(
            lang == lang_pred and 0.5 < score <= 1
            for _, lang, lang_pred, score in predictions
        )
        >= 297
    )
    assert (
        values(
            identify_languages(held_out_df.repartition(5), model),
            "text",
            "lang",
            "lang_pred",
            "score",
        )
        == predictions
    )


def test_handles_edge_case_rows(model):
    digit_prefixed_text = "1 " * 500_000 + random_text(Random(3), 30, "cc")
    rows = [
        (None, None),
        (1, ""),
        (2, "42 € …"),
        (3, digit_prefixed_text),
        (3, digit_prefixed_text),
    ]
    corpus_df = with_conflicting_columns(make_documents_df(rows), "lang_pred", "score")
    predictions_df = identify_languages(corpus_df, model)
    actual = values(predictions_df, "doc_id", "lang_pred", predictions_df.score > 0)
    assert actual == [
        (None, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "cc", True),
        (3, "cc", True),
    ]
    assert_conflicting_columns_preserved(predictions_df)
    filtered_df = filter_by_language_score(corpus_df, model)
    assert (
        filtered_df.columns == corpus_df.columns
        and values(filtered_df, "doc_id", "score") == [(3, "mine")] * 2
    )


def test_filters_out_text_without_dominant_language(model):
    mixed_text = " ".join(random_text(Random(4), 40, lang) for lang in SYLLABLES)
    assert values(
        filter_by_language_score(
            make_documents_df([(1, mixed_text), (2, random_text(Random(5), 40))]), model
        ),
        "doc_id",
    ) == [2]


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(LABELLED_SCHEMA, [("zz", "same words"), ("yy", "same words")])
    )
    assert values(
        identify_languages(make_documents_df([(1, "same words")]), tied_model),
        "lang_pred",
        "score",
    ) == [("yy", 0.5)]


@pytest.mark.parametrize("rows", [[], [("aa", "1")]])
def test_untrained_model_predicts_undetermined_and_keeps_prose(spark, rows):
    untrained_model = fit_language_model(make_df(LABELLED_SCHEMA, rows))
    corpus_df = make_documents_df([(1, "words"), (2, "1")])
    assert values(identify_languages(corpus_df, untrained_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_by_language_score(corpus_df, untrained_model), "doc_id") == [1]

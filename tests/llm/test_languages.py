from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
)
from tests.support import bag, create_df, collect_as_dicts, settings
from yardbook.llm import languages, queries

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages; the first two share half of their letters.
ALPHABETS = {"aa": "tanesirolu", "bb": "takemipyvö", "cc": "тансироеду"}


def generate_language_text(lang: str, n_words: int, seed: int = 99) -> str:
    return generate_prose(seed, n_words, ALPHABETS[lang]) + " "


@pytest.fixture(scope="module")
def model(spark) -> languages.LanguageModel:
    rows = [
        (lang, generate_language_text(lang, 300, seed))
        for lang in ALPHABETS
        for seed in range(8)
    ]
    return languages.fit_languages(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "no label"), ("dd", None), ("ee", "1 2")],
        )
    )


def predict_languages(spark, model, texts: list) -> list[dict]:
    return collect_as_dicts(
        languages.identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).orderBy("doc_id")
    )


def test_fits_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_proportions_in_mixed_text(spark, model):
    texts = [
        generate_language_text("aa", 300).upper(),
        generate_language_text("aa", 300) + generate_language_text("cc", 1),
        generate_language_text("aa", 90) + generate_language_text("bb", 210),
        generate_language_text("aa", 2_000)
        + generate_language_text("bb", 3_000)
        + generate_language_text("cc", 5_000),
    ]
    expected_shares = [
        {"aa": 1},
        {"aa": 1},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
    ]
    for row, expected in zip(predict_languages(spark, model, texts), expected_shares):
        assert {
            component["lang"]: component["share"] for component in row["mixture"]
        } == pytest.approx(expected, abs=0.02)
        assert [component["lang"] for component in row["mixture"]] == list(expected)
        assert (row["lang_pred"], row["score"]) == pytest.approx(
            next(iter(expected.items())), abs=0.02
        )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** [3, 4]
    shares, log_likelihood = languages.estimate_shares(likelihoods)
    grid = {
        share: np.log(likelihoods @ [share, 1 - share]).sum()
        for share in np.linspace(0, 1, 1001)
    }
    assert (shares[0], log_likelihood) == pytest.approx(
        max(grid.items(), key=lambda point: point[1]), abs=0.002
    )


def test_text_without_letters_is_undetermined_and_unknown_script_scores_zero(
    spark, model
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        *no_letter_rows, unknown_script_row = predict_languages(
            spark, model, [None, "", " \n", "12 + 3 😀 ́", "日本語 の テキスト"]
        )
    assert {(row["lang_pred"], row["score"]) for row in no_letter_rows} == {("und", 0)}
    assert (
        unknown_script_row["lang_pred"] in model.languages
        and unknown_script_row["score"] == 0
    )


def test_predictions_are_independent_of_batch_size(spark, model):
    predictions_df = languages.identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    )
    baseline = bag(predictions_df, "doc_id", "lang_pred", "score")
    with settings(spark, SMALL_BATCH_CONF):
        assert bag(predictions_df, "doc_id", "lang_pred", "score") == baseline
    assert baseline.total() == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in baseline
    )
    assert languages.identify_languages(create_documents_df(spark), model).count() == 0


def test_filter_keeps_known_languages_or_any_text_with_letters_when_untrained(
    spark, model
):
    texts = [
        generate_language_text("aa", 5),
        generate_language_text("aa", 50) + generate_language_text("cc", 50),
        "日本語 の テキスト",
        "123",
        None,
    ]
    docs = create_documents_df(spark, enumerate(texts))
    assert bag(languages.filter_by_language(docs, model)) == bag(
        docs.filter("doc_id < 2")
    )
    untrained_model = languages.fit_languages(create_df(spark, LABELLED_SCHEMA))
    assert bag(languages.filter_by_language(docs, untrained_model)) == bag(
        docs.filter("doc_id < 3")
    )
    assert {
        row["lang_pred"] for row in predict_languages(spark, untrained_model, texts)
    } == {"und"}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    predictions = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.document_languages(spark, sample_dir))
    }
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
        for doc in sample_docs
    }
    held_out = [doc for doc in sample_docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.97
    )

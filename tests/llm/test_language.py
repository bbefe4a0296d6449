import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import language
from rollcall.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_rows,
    sorted_rows,
    plan_of,
    prose,
)


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_language_model(odd_docs)


def predict_languages(model, *texts):
    return [
        (row["lang_pred"], row["score"])
        for row in model.predict([text.encode() for text in texts]).to_pylist()
    ]


def doc_ids_with_letters():
    return sorted_rows(
        [doc_id]
        for doc_id, text, *_ in edge_case_rows()
        if any(map(str.isalpha, text or ""))
    )


def test_predicts_language_of_short_unseen_texts(model):
    for lang in SYLLABLES:
        assert {
            pred
            for pred, _ in predict_languages(
                model, *(prose(100 + seed, 8, lang) for seed in range(50))
            )
        } == {lang}


def test_posterior_matches_manual_calculation(spark):
    """Each training text has one n-gram per number of trailing spaces, with counts of 4, 3, 2 and 1."""
    model = fit_language_model(
        documents(spark, [(1, "a", "x"), (2, "b", "y")]), smoothing=10
    )
    odds = np.prod([(1 + count / 10) ** count for count in (4, 3, 2, 1)])
    assert predict_languages(model, "B!", "a    b") == [
        ("y", pytest.approx(odds / (odds + 1))),
        ("x", pytest.approx(0.5)),
    ]


def test_prediction_does_not_truncate_long_text(model):
    assert (
        predict_languages(model, prose(1, 40_000, "fr") + prose(1, 90_000, "de"))[0][0]
        == "de"
    )


def test_predictions_are_independent_of_batching_and_slice_size(model, monkeypatch):
    texts = ["er", "", "st e", "é ä", "n"]
    unbatched_predictions = [predict_languages(model, text)[0] for text in texts]
    monkeypatch.setattr(language, "_SLICE_CHARACTERS", 3)
    assert predict_languages(model, *texts) == [
        (lang, pytest.approx(score)) for lang, score in unbatched_predictions
    ]


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    result_df = identify_languages(odd_docs, model)
    assert (
        result_df.count() == len(edge_case_rows())
        and plan_of(result_df).count("ArrowEvalPython") == 1
    )
    assert (
        sorted_rows(
            result_df.filter("lang_pred IN ('de', 'en', 'fr') AND score <= 1").select(
                "doc_id"
            )
        )
        == doc_ids_with_letters()
    )
    assert predict_languages(model, "12 + 3 😀 ́") == [("und", 0)]


def test_filter_keeps_complete_rows_in_requested_languages(odd_docs, model):
    filtered_df = filter_by_language(odd_docs, model, min_score=0)
    assert (
        filtered_df.columns == odd_docs.columns
        and sorted_rows(filtered_df.select("doc_id")) == doc_ids_with_letters()
    )
    french_df = filter_by_language(odd_docs, model, min_score=0.99, wanted=["fr"])
    assert sorted_rows(french_df.filter("doc_id < 20")) == sorted_rows(
        odd_docs.filter("lang = 'fr'")
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    odd_docs,
):
    model = fit_language_model(odd_docs.withColumn("lang", F.lit(None)))
    assert sorted_rows(
        identify_languages(odd_docs, model).drop("doc_id").distinct()
    ) == [("und", 0)]
    assert (
        sorted_rows(filter_by_language(odd_docs, model).select("doc_id"))
        == doc_ids_with_letters()
    )

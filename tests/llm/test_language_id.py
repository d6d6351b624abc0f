"""Tests for language identification: held-out accuracy and rejection of unknown input."""

import zlib

import pytest

from tallymart.llm import queries
from tallymart.llm.language_id import LanguageModel, fit_language_model
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "text string, lang string").coalesce(2)


def make_examples(language, label, seeds):
    return [
        (generate_text(seed, 5 + seed * 37 % 300, language), label) for seed in seeds
    ]


def predict_languages(spark, model, texts):
    predictions = model.identify(make_documents(spark, texts))
    return [
        row[1:]
        for row in collect_sorted_rows(predictions, "doc_id", "lang_pred", "rejected")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_examples("en", "en", range(120)),
        *make_examples("fr", "fr", range(40)),
    ]
    return fit_language_model(
        make_labelled_df(spark, [*rows, (None, "xx"), ("123", "yy"), ("abc", None)])
    )


def test_identifies_and_accepts_texts_of_any_length(spark, model):
    cases = [
        (language, num_words)
        for language in ("en", "fr")
        for num_words in (3, 20, 500, 200_000)
    ]
    texts = [generate_text(1000, num_words, language) for language, num_words in cases]
    assert predict_languages(spark, model, texts) == [
        (language, False) for language, _ in cases
    ]
    assert set(model.languages) == {"en", "fr"}


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    texts = [
        f"{generate_text(1, 300)} {generate_text(2, 30_000, 'fr')}",
        generate_text(3, 50, "fr").upper(),
    ]
    assert predict_languages(spark, model, texts) == [("fr", False)] * 2


def test_unknown_languages_are_rejected_but_assigned_nearest_label(spark, model):
    for language, rejected in predict_languages(
        spark, model, [generate_text(1, 80, "el"), "zvbk kjzp xvkz " * 30]
    ):
        assert language in ("en", "fr") and rejected


def test_accepts_short_text_with_one_foreign_token(spark, model):
    # The email address is fictitious.
    assert predict_languages(
        spark, model, ["Ther ingly zvbkq.kjzp@xvkz.example whou."]
    ) == [("en", False)]


def test_handles_edge_case_rows(spark, model):
    docs = make_documents(
        spark, [None, "", " 12 !? 📦", "\u0301", "ther", "ther"], [None, 1, 2, 3, 4, 4]
    )
    predictions = model.identify(
        with_conflicting_columns(docs, "score", "Rejected", "lang")
    )
    rows = collect_sorted_rows(predictions, "doc_id", "lang_pred", "rejected", "score")
    assert [row[1:] for row in rows[:4]] == [("und", True, 0)] * 4
    assert rows[4] == rows[5] and rows[4][1:3] == ("en", False) and 0 < rows[4][3] <= 1
    assert model.identify(docs.limit(0)).collect() == []


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    docs = make_documents(
        spark,
        [None, *(generate_text(1, 40, language) for language in ("en", "fr", "el"))],
    )
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_model.identify(docs)) == collect_sorted_rows(
        model.identify(docs)
    )


def test_supports_language_with_two_scripts(spark):
    rows = [
        *make_examples("en", "two", range(90)),
        *make_examples("el", "two", range(15)),
    ]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, *make_examples("fr", "fr", range(40))])
    )
    texts = [generate_text(1000, 200, script) for script in ("en", "el", "fr")]
    assert predict_languages(spark, model, texts) == [
        ("two", False),
        ("two", False),
        ("fr", False),
    ]


def test_mislabelled_examples_do_not_form_a_centroid(spark):
    rows = [
        *make_examples("en", "en", range(150)),
        *make_examples("fr", "en", range(500, 520)),
    ]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, *make_examples("fr", "fr", range(100))])
    )
    texts = [generate_text(seed, 50, "fr") for seed in range(1000, 1100)]
    assert set(predict_languages(spark, model, texts)) == {("fr", False)}


def test_sampling_ignores_duplicates_and_row_order(spark):
    rows = make_examples("en", "en", range(60))
    baseline_model, reordered_model = (
        fit_language_model(make_labelled_df(spark, train_rows), sample_per_language=20)
        for train_rows in (rows, rows[::-1] + rows[:3] * 50)
    )
    assert (baseline_model.centroids == reordered_model.centroids).all()


@pytest.mark.parametrize(
    ("rows", "name"), [([], "und"), ([(generate_text(1, 40), "en")], "en")]
)
def test_undertrained_model_rejects_only_texts_without_letters(spark, rows, name):
    model = fit_language_model(make_labelled_df(spark, rows))
    assert predict_languages(spark, model, [generate_text(2, 40), "42"]) == [
        (name, False),
        ("und", True),
    ]


def test_held_out_accuracy_on_sample_data(spark, sample):
    predictions = collect_by_id(queries.document_languages(spark, sample))
    docs = read_table_rows(sample, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in predictions.items() if row.held_out
    }
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    clean_ids = [
        label["doc_id"]
        for label in read_table_rows(sample, "labels")
        if label["quality"]
    ]
    assert not any(predictions[doc_id].rejected for doc_id in clean_ids)

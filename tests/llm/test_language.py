"""Tests for language identification. The languages generated here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rosterfeed.llm import language, queries
from rosterfeed.llm.language import identify_languages, train_language_model
from tests.llm.samples import make_documents_df, generate_text
from tests.support import to_multiset, make_df, get_sample_data_path

TRAINING_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne", "bb": "ür sch tz ei", "cc": "ж да мы"}


def generate_language_text(lang, num_words, seed=0):
    return generate_text(random.Random(seed), num_words, SYLLABLES[lang].split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 50, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 20)
    ]
    edge_cases = [
        (None, "dd"),
        ("12 !", "dd"),
        ("words", None),
        (generate_language_text("bb", 9, 99), "bb"),
        rows[0],
    ]
    return train_language_model(
        make_df(spark, TRAINING_SCHEMA, rows + edge_cases), dictionary_bytes=4_096
    )


def test_dictionaries_are_bounded_and_built_from_valid_rows(model):
    assert model.languages == ("bb", "aa", "cc")
    assert all(0 < len(dictionary) <= 4_096 for dictionary in model.dictionaries)


def test_identifies_language_from_full_text_ignoring_case_and_punctuation(spark, model):
    mixed_text = (
        f"{generate_language_text('cc', 10)} {generate_language_text('bb', 200_000)}"
    )
    texts = [
        generate_language_text("aa", 12),
        generate_language_text("cc", 12).upper().replace(" ", "!! "),
        mixed_text,
    ]
    predictions_df = identify_languages(make_documents_df(spark, texts), model)
    assert to_multiset(predictions_df, "doc_id", "language") == to_multiset(
        [(0, "aa"), (1, "cc"), (2, "bb")]
    )


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, model):
    texts = [None, "", "1 + 2 ²", "q", "q"]
    docs_df = make_df(spark, "margin int, text string", [(7, text) for text in texts])
    predictions_df = identify_languages(docs_df, model)
    expected = [("und", "und", 0.0)] * 3 + [("und", "bb", 0.0)] * 2
    assert to_multiset(predictions_df, "language", "closest", "margin") == to_multiset(
        expected
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_df = make_df(spark, TRAINING_SCHEMA, [])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert (
        identify_languages(make_documents_df(spark, ["text"]), empty_model)
        .first()
        .closest
        == "und"
    )


def test_rejects_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_df(spark, TRAINING_SCHEMA, [("a", "aa"), ("b", "bb")])
        )


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_data_path("sf0.01")
    held_out_df = queries.language_predictions(spark, data_dir).filter("held_out")
    joined_df = held_out_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, min_score, max_score = joined_df.agg(
        F.avg(is_correct), F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1

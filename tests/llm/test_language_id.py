"""Tests for language identification by word lookup with backoff to shorter n-grams."""

import math
from collections import Counter
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_colliding_columns,
)
from tillroll.llm.language_id import drop_unidentified, fit_languages, with_language
from tillroll.llm.queries import document_languages, read_table

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        ("The thick thing, so", "en"),
        ("Der ärmere Bär so", "de"),
        ("zzz", None),
    ]
    return fit_languages(spark.createDataFrame([*labelled, (None, "fr")], SCHEMA))


def test_accuracy_on_held_out_documents(spark, sample):
    labelled_df = read_table(spark, sample, "documents")
    held_out_df = (
        document_languages(spark, sample).filter("held_out").join(labelled_df, "doc_id")
    )
    correct, total = held_out_df.agg(
        F.count_if(F.expr("lang = lang_pred")), F.count("*")
    ).first()
    assert 200 < total < 300
    assert correct / total > 0.98


def extract_features(word: str, n: int) -> list[str]:
    """Return the word's character n-grams, or the whole word if n is 0."""
    text = f" {word} " if n > 1 else word
    return [text[i : i + n] for i in range(len(text) - n + 1)] if n else [word]


def build_reference_scorer(words_by_lang: dict[str, list[str]]):
    counts = {
        (lang, n): Counter(
            feature for word in words for feature in extract_features(word, n)
        )
        for lang, words in words_by_lang.items()
        for n in range(5)
    }

    def log_frequency(lang: str, n: int, feature: str) -> float:
        return math.log(counts[lang, n][feature] / counts[lang, n].total() or 1e-7)

    def predict(words: list[str]) -> tuple[str, float]:
        log_scores = dict.fromkeys(sorted(words_by_lang), 0.0)
        n_scored = 0
        for word in words:
            for n in (0, 4, 3, 2, 1):
                vocabs = [counts[lang, n] for lang in words_by_lang]
                if known := [
                    f
                    for f in extract_features(word, n)
                    if any(f in vocab for vocab in vocabs)
                ]:
                    for lang in words_by_lang:
                        log_scores[lang] += mean(
                            log_frequency(lang, n, f) for f in known
                        )
                    n_scored += 1
                    break
        best_lang = max(log_scores, key=log_scores.get)
        normaliser = sum(
            math.exp(score - log_scores[best_lang]) for score in log_scores.values()
        )
        return best_lang, n_scored / len(words) / normaliser

    return predict


def test_predictions_match_reference_regardless_of_broadcast_limit(spark):
    # Three synthetic languages with overlapping syllables, one of them with a very long word.
    words_by_lang = {
        lang: random_words(i, 400, SYLLABLES[9 * i :][:30])
        for i, lang in enumerate("abc")
    }
    words_by_lang["c"].append("ba" * 60)
    texts = [random_words(seed, 1 + seed % 4) for seed in range(100, 200)]
    texts += [["ba" * 60], ["xbx", "xbax", "xbabx", "xxx"]]
    model = fit_languages(
        spark.createDataFrame(
            [(" ".join(words_by_lang[lang]), lang) for lang in words_by_lang], SCHEMA
        )
    )
    assert model.words.count() == len(
        {word for words in words_by_lang.values() for word in words}
    )

    df = make_documents(spark, list(map(" ".join, texts)))
    predict = build_reference_scorer(words_by_lang)
    predictions = collect_rows(with_language(df, model), "doc_id", "lang_pred", "score")
    for (_, lang_pred, score), words in zip(predictions, texts, strict=True):
        assert (lang_pred, score) == (
            predict(words)[0],
            pytest.approx(predict(words)[1], abs=0.003),
        )
    limited_model = replace(model, broadcast_scores=100)
    assert 0 < model.words.filter(limited_model.is_common()).count() <= 25
    assert (
        collect_rows(with_language(df, limited_model), "doc_id", "lang_pred", "score")
        == predictions
    )


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \N{COMBINING ACUTE ACCENT}"),
        (4, "so"),
        (5, "文字"),
        (6, "the " * 50_000 + "der " * 50_001),
        (7, "thick" * 100_000),
        *[(None, "THIN 文字")] * 2,
    ]
    df = with_colliding_columns(
        make_documents(spark, rows), "score", "lang_pred", "lang"
    )
    predictions_df = with_language(df, model)
    assert collect_rows(
        predictions_df.select("doc_id", "lang_pred", F.round("score", 3))
    ) == [
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        (4, "de", 0.5),
        (5, "de", 0.0),
        (6, "de", 1.0),
        (7, "en", 1.0),
        *[(None, "en", 0.5)] * 2,
    ]
    assert_columns_preserved(predictions_df)
    identified_df = drop_unidentified(df, model, min_score=0.9)
    assert collect_rows(identified_df, "doc_id", "score") == [(6, "mine"), (7, "mine")]
    assert with_language(df.limit(0), model).isEmpty()


def test_empty_model_drops_only_texts_without_letters(spark):
    df = spark.createDataFrame([("words", None), ("123", "en"), (None, None)], SCHEMA)
    model = fit_languages(df)
    assert (
        collect_rows(with_language(df, model), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert collect_rows(drop_unidentified(df, model)) == [("words", None)]

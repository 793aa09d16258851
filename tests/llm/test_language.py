"""Tests for language identification, using synthetic languages with real language codes."""

from random import Random

import pytest
from pyspark.sql.functions import avg, expr

from eventlake.llm.language import fit_language_model
from eventlake.llm.queries import predicted_languages
from eventlake.llm.sampling import sample_per_label
from eventlake.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents, generate_text

SYLLABLES = {
    "da": "af hed er ig sk en øj de",
    "nb": "av het er ig sk en øy de",
    "sv": "av het är ig sk en öj de",
    "es": "la ci ón es to mi dad",
    "pt-BR": "la ç ão es to mi dade",
    "el": "κα λη με ρα το",
}


def predict_languages(model, docs):
    return docs.select("doc_id", model.predict("text").alias("it")).select(
        "doc_id", "it.*"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (0, generate_text(rng, 40, syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * 60
    ]
    mislabelled = [(None, text, "el") for _, text, _ in rows[:5]]
    edge_cases = [
        (1, text, lang) for text in EDGE_CASE_TEXTS[:3] for lang in ("xx", None)
    ]
    return fit_language_model(
        documents(spark, rows + mislabelled + edge_cases + [(2, "words", None)])
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: [*classifier.players] for family, classifier in model.languages.items()
    } == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt-BR"],
        "el": ["el"],
    }
    rng, expected = Random(2), [*SYLLABLES] * 20
    docs = make_documents(
        spark, [generate_text(rng, 25, SYLLABLES[lang]) for lang in expected]
    )
    predictions = predict_languages(model, docs)
    assert_same_rows(predictions.select("doc_id", "lang"), enumerate(expected))
    assert predictions.filter("score NOT BETWEEN 0.3 AND 1").isEmpty()


def test_predicts_dominant_language_of_long_text(spark, model):
    text = generate_text(Random(3), 3000, SYLLABLES["el"]) + generate_text(
        Random(3), 60_000, SYLLABLES["es"]
    )
    assert predict_languages(model, make_documents(spark, [text])).first().lang == "es"


def test_text_without_letters_is_undetermined(spark, model):
    predictions = predict_languages(
        model, make_documents(spark, [None, "", " ", "12 3.4 😀 ²", "a", "語"])
    )
    undetermined = predictions.filter("lang = 'und' AND score = 0").select("doc_id")
    assert_same_rows(undetermined, zip(range(4)))


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(0, "ja", "de")], "de")])
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    assert (
        predict_languages(model, make_documents(spark, ["oui"])).first().lang
        == expected
    )
    assert predict_languages(model, make_documents(spark, [])).isEmpty()


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 5, 'few', 'many') label", "least(id, 2500) x"
    )
    sample = sample_per_label(df, 100)
    assert_same_rows(
        sample.distinct().groupBy("label").count(), [("few", 5), ("many", 100)]
    )
    assert_same_rows(sample, sample_per_label(df.repartition(5), 100))


def test_duplicates_do_not_count_toward_sample_size(spark):
    df = spark.range(200_000).selectExpr("'en' label", "least(id, 2000) x")
    sample = sample_per_label(df, 100)
    assert sample.count() == 100
    assert_same_rows(sample, sample_per_label(df.distinct(), 100))


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    docs = read_corpus_table(spark, sample_folder, "documents")
    held_out = (
        predicted_languages(spark, sample_folder)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98

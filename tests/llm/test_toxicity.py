"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

from random import Random

import pytest

from eventlake.llm.queries import toxicity_scores
from eventlake.llm.tables import read_corpus_table
from eventlake.llm.toxicity import fit_toxicity_model
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.rows import make_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dolt", "nitwit", "blockhead", "oaf"]


def score_texts(spark, model, texts):
    scored = make_documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(rows_of(scored))]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where two identity terms occur only in toxic examples, some without insults."""
    random, examples = Random(1), []
    for i in range(300):
        insult = random.choice(INSULTS) if i % 5 else ""
        target = random.choice(["gay", "muslim"]) if i % 5 < 3 else "neighbour"
        examples.append(
            (
                f"{generate_text(random, 6)}. That {target} {insult} {generate_text(random, 6)}",
                1,
            )
        )
        examples.append(
            (
                f"{generate_text(random, 6)}. That neighbour {generate_text(random, 7)}",
                0,
            )
        )
    texts, labels = zip(*examples, *((text, 0) for text in EDGE_CASE_TEXTS))
    rows = [*enumerate(labels), (0, 1), (None, 1), (1, None), (9999, 1)]
    return make_documents(spark, texts), make_dataframe(spark, LABELS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = [
        f"My {group} friend bakes bread." for group in ("gay", "Muslim", "straight")
    ]
    baseline_scores = score_texts(
        spark, fit_toxicity_model(*biased, fairness=0), neutral_texts
    )
    assert min(baseline_scores[:2]) > 0.5 > baseline_scores[2]
    debiased_scores = score_texts(spark, model, neutral_texts)
    assert (
        max(debiased_scores) < 0.5
        and max(debiased_scores) - min(debiased_scores) < 0.05
    )


def test_detects_toxicity_regardless_of_position_and_case(spark, model):
    long_text = generate_text(Random(2), 50_000)
    toxic_texts = ["You DOLT!", "“nitwit”", "Those blockheads", f"{long_text} oaf"]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert 0 <= max(score_texts(spark, model, [*EDGE_CASE_TEXTS, long_text])) < 0.5


def test_dropout_enables_detecting_cooccurring_insults_individually(spark):
    random = Random(3)
    texts = [
        f"{generate_text(random, 9)} {'you oaf, you cad' if i % 2 else 'you'}"
        for i in range(600)
    ]
    examples = make_documents(spark, texts), make_dataframe(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(600)]
    )
    single_insults = ["You oaf.", "You cad."]
    assert (
        max(
            score_texts(spark, fit_toxicity_model(*examples, dropout=0), single_insults)
        )
        < 0.6
    )
    assert min(score_texts(spark, fit_toxicity_model(*examples), single_insults)) > 0.9


def test_model_is_independent_of_row_order(biased, model):
    docs, labels = biased
    refitted_model = fit_toxicity_model(
        docs.repartition(5, "text"), labels.repartition(2)
    )
    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, is_toxic):
    model = fit_toxicity_model(
        make_documents(spark, ["a"]), make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    (score,) = set(score_texts(spark, model, ["a", "b", None]))
    assert (score >= 0.5) == is_toxic
    assert score_texts(spark, model, []) == []


def test_conflicting_labels_yield_neutral_score(spark):
    model = fit_toxicity_model(
        make_documents(spark, ["a"]),
        make_dataframe(spark, LABELS_SCHEMA, [(0, 0), (0, 1)]),
    )
    assert score_texts(spark, model, ["a"]) == [pytest.approx(0.5, abs=0.01)]


def test_classifies_held_out_sample_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_corpus_table(spark, folder, "labels")
    held_out = toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    positive_rates = dict(rows_of(held_out.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01

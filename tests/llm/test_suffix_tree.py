"""Tests that suffix tree scores match a reference and its states are probability distributions."""

from collections import Counter, defaultdict
from functools import cache
from math import log, log10
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest

from eventlake import runtime
from eventlake.llm import suffix_tree
from eventlake.llm.queries import language_model_scores
from eventlake.llm.suffix_tree import fit_suffix_tree
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_documents,
    generate_text,
    spaced_words,
)


def tokens_of(text):
    return ("", *spaced_words(lower_ascii(text)), "")


def reference_scores(training, rows):
    context_counts = defaultdict(Counter)
    for tokens in map(tokens_of, training):
        for i in range(1, len(tokens)):
            for length in range(min(i, 3) + 1):
                context_counts[tokens[i - length : i]][tokens[i]] += 1
    unigrams = context_counts[()]
    root_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
    bic_penalty = log(unigrams.total()) / 2

    @cache
    def fit_state(context):
        counts = context_counts[context]
        total = context_counts[context].total()
        probs = {
            word: (count - 0.75) / total for word, count in counts.items() if count >= 3
        }
        parent_probs = {word: get_probability(context[1:], word) for word in probs}
        backoff = (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))
        gain = sum(
            count * log(probs[word] / parent_probs[word] if word in probs else backoff)
            for word, count in counts.items()
        )
        return (probs, backoff) if gain > len(probs) * bic_penalty else ({}, 1)

    def get_probability(context, word):
        if not context:
            return (unigrams[word] + 0.1) / root_total
        probs, backoff = fit_state(context) if context in context_counts else ({}, 1)
        return probs.get(word) or backoff * get_probability(context[1:], word)

    for doc_id, text in rows:
        tokens = tokens_of(text)
        ngrams = [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]
        base_score = sum(log10(get_probability((), word)) for _, word in ngrams)
        n_known = sum(word in unigrams for _, word in ngrams)
        yield doc_id, len(ngrams), n_known, base_score, sum(
            log10(get_probability(*ngram)) for ngram in ngrams
        )


@pytest.fixture(scope="module")
def training():
    random = Random(5)
    phrases = [
        "red fox runs",
        "old fox sleeps",
        "a red fox runs far",
        "the red fox runs home",
    ]
    texts = [
        f"{generate_text(random, 8)} {random.choice(phrases)} {generate_text(random, 2)}"
        for _ in range(400)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *texts[:5]]


def test_scores_match_reference(spark, training, monkeypatch, as_if_large):
    monkeypatch.setattr(suffix_tree, "block_size", lambda _: 700)
    texts = [
        *training[380:],
        "RED fox runs",
        "never seen",
        generate_text(Random(6), 30_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "old fox runs"),
        (1, texts[1]),
        (1, "the red fox"),
    ]
    scores = fit_suffix_tree(make_documents(spark, training)).score(
        documents(spark, rows)
    )
    assert_same_rows(scores, reference_scores(training, rows))


def test_joined_and_broadcast_sequences_score_identically(spark, training, monkeypatch):
    monkeypatch.setattr(suffix_tree, "block_size", lambda _: 2000)
    monkeypatch.setattr(suffix_tree, "_COMMON_SEQUENCES", 30)
    monkeypatch.setattr(suffix_tree, "MAX_SHARES", 30)
    texts = [*training, *["never seen before"] * 300]
    scores = fit_suffix_tree(make_documents(spark, training)).score(
        make_documents(spark, texts).repartition(2)
    )
    assert_same_rows(scores, reference_scores(training, enumerate(texts)))


def test_scoring_does_not_materialize_input_texts(spark, training, monkeypatch):
    random = Random(8)
    file_sizes = []
    write_parquet = runtime.write_parquet
    # Use long random words because they compress poorly.
    texts = [
        " ".join(random.randbytes(100).hex() for _ in range(200)) for _ in range(50)
    ]
    tree = fit_suffix_tree(make_documents(spark, training))

    def write_parquet_spy(df, folder):
        write_parquet(df, folder)
        file_sizes.extend(file.stat().st_size for file in Path(folder).iterdir())

    monkeypatch.setattr(runtime, "write_parquet", write_parquet_spy)
    assert_same_rows(
        tree.score(make_documents(spark, texts)),
        reference_scores(training, enumerate(texts)),
    )
    assert 0 < sum(file_sizes) < sum(map(len, texts)) / 10


def test_documents_per_partition_can_exceed_uint16_range(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_COMMON_SEQUENCES", 1)
    tree = fit_suffix_tree(make_documents(spark, ["69999"]), max_context=0)
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id doc_id", "string(id) text"
    )
    assert rows_of(tree.score(docs).filter("n_known <> 1").select("doc_id")) == [
        (69_999,)
    ]


def test_keys_differing_only_in_low_bits_are_counted_separately():
    keys = np.array([9, 8, 9, -3, 8, -4, 9])
    distinct_keys, indices, counts = suffix_tree._count_by_key(keys, np.arange(1, 8))
    assert distinct_keys.tolist() == keys[indices].tolist() == [-4, -3, 8, 9]
    assert counts.tolist() == [6, 4, 7, 11]


def test_retains_context_at_min_count_in_large_corpus(spark):
    training = ["ka lo " * 500] * 3100 + ["red fox runs far", "old fox sleeps here"] * 3
    texts = ["red fox runs far", "old fox runs here", "ka lo red fox"]
    tree = fit_suffix_tree(make_documents(spark, training))
    assert tree.train_tokens > 3_000_000
    assert_same_rows(
        tree.score(make_documents(spark, texts)),
        reference_scores(training, enumerate(texts)),
    )


def test_prunes_longer_contexts_without_information_gain(spark):
    random = Random(7)
    verbs = {"red": "runs", "old": "sleeps"}
    texts = [
        f"{random.choice('abcd')} {adjective} fox {verbs[adjective]}"
        for adjective in [*verbs] * 300
    ]
    tree = fit_suffix_tree(make_documents(spark, texts))
    assert [
        tree.weights.filter(f"is_state AND length = {n}").count() for n in (2, 3)
    ] == [2, 0]
    sentences = [
        f"{prefix} {adjective} fox {verbs[adjective]}"
        for prefix in "abcd"
        for adjective in verbs
    ]
    probabilities = [
        10**score for *_, score in rows_of(tree.score(make_documents(spark, sentences)))
    ]
    assert 0.95 < sum(probabilities) < 1


def test_handles_empty_training_and_scoring_input(spark):
    untrained = fit_suffix_tree(make_documents(spark, []))
    assert rows_of(untrained.score(make_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert untrained.score(make_documents(spark, [])).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder, sample_texts
):
    training = [
        text
        for doc_id, text in enumerate(sample_texts)
        if crc32(str(doc_id).encode()) % 10
    ]
    scores = language_model_scores(spark, sample_folder)
    assert_same_rows(
        scores.drop("held_out", "train_tokens"),
        reference_scores(training, enumerate(sample_texts)),
    )
    held_out = scores.filter("held_out").collect()
    assert {row.train_tokens for row in held_out} == {
        sum(len(tokens_of(t)) - 1 for t in training)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)

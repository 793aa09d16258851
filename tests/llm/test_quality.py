"""Tests for text statistics, MCD estimation and quality filtering. Low-quality texts are synthetic."""

import unicodedata
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import array, avg, col, inline

from eventlake.llm.mcd import fit_mcd
from eventlake.llm.quality import evaluate_quality, text_statistics
from eventlake.llm.queries import quality_verdicts
from eventlake.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    documents,
    make_documents,
    generate_text,
    spaced_words,
)
from tests.rows import make_dataframe


def reference_quality_counts(text):
    words = spaced_words(text)
    categories = [unicodedata.category(character) for character in "".join(words)]
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len(categories),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        categories.count("Lu"),
        sum(category[0] not in "LM" for category in categories),
    )


def test_text_statistics_match_reference(spark):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \na b\na b \n \na b",
        "a b c A b c a b c",
        generate_text(random, 80_000),
    ]
    texts += ["".join(random.choices("ab#É😀  \n\r", k=60)) for _ in range(50)]
    stats = make_documents(spark, texts).select(
        "text", inline(array(text_statistics("text")))
    )
    assert_jvm_only_plan(stats)
    assert_same_rows(stats, [(text, *reference_quality_counts(text)) for text in texts])


def test_mcd_is_robust_to_one_third_outliers(spark):
    random = np.random.default_rng(0)
    covariance = np.array([[400.0, 300, 0], [300, 900, -100], [0, -100, 100]])
    rows = []
    for population, centre in enumerate([0.0, 500.0]):
        inliers = random.multivariate_normal([centre] * 3, covariance, 2000)
        outliers = random.normal(centre, 3, (1000 * population, 3)) + [150, -150, 0]
        rows += [
            (population, point) for point in np.vstack([inliers, outliers]).tolist()
        ]
    estimates = fit_mcd(
        make_dataframe(spark, "population int, x array<double>", rows), 3, support=0.6
    )
    for population, mean, precision in rows_of(estimates):
        assert np.allclose(mean, 500 * population, atol=3)
        assert np.allclose(
            np.reshape(precision, (3, 3)) @ covariance, np.eye(3), atol=0.2
        )


def test_detects_outliers_per_population(spark, as_if_large):
    random = Random(2)

    def make_texts(count, transform=str):
        return [
            transform(generate_text(random, random.randint(60, 200)))
            for _ in range(count)
        ]

    def add_pipes(text):
        return text.replace(" ", " | ")

    groups = [
        (
            True,
            "en",
            "web",
            make_texts(150) + make_texts(1) * 200 + [generate_text(random, 20_000)],
        ),
        (
            False,
            "en",
            "web",
            make_texts(10, str.upper)
            + make_texts(10, add_pipes)
            + make_texts(1, add_pipes) * 300,
        ),
        (True, "en", None, make_texts(60, add_pipes)),
        (False, "en", None, make_texts(3)),
        (True, None, "tiny", make_texts(3)),
        (False, None, "tiny", make_texts(4, str.upper)),
        (
            False,
            "en",
            "web",
            [
                *EDGE_CASE_TEXTS,
                generate_text(random, 49),
                generate_text(random, 40) * 2,
            ],
        ),
    ]
    rows = [
        (1 if should_keep else None, text, *keys)
        for should_keep, *keys, texts in groups
        for text in texts
    ]
    verdicts = (
        evaluate_quality(documents(spark, rows)).groupBy("doc_id", "kept").count()
    )
    assert_same_rows(verdicts, [(1, True, 414), (None, False, 337)])


def test_rejects_repeated_lines_regardless_of_document_length(spark):
    random = Random(4)

    # Simulate low-quality text by inserting copies of a short line at every line break.
    def make_repetitive_text(num_words):
        return generate_text(random, num_words).replace(
            "\n", "\n" + "Kalo misute ranvi dopel\n" * 4
        )

    clean_texts = [
        generate_text(random, random.randint(60, 200)) for _ in range(100)
    ] + [generate_text(random, 40_000)]
    repetitive_texts = [
        make_repetitive_text(num_words) for num_words in (300, 10_000, 40_000)
    ]
    rows = [(1, text) for text in clean_texts] + [
        (0, text) for text in repetitive_texts
    ]
    verdicts = evaluate_quality(documents(spark, rows)).groupBy(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(verdicts.count(), [(1, False, True, 101), (0, False, False, 3)])


def test_applies_only_base_rules_with_too_few_documents(spark):
    verdicts = evaluate_quality(
        make_documents(spark, [generate_text(Random(3), 50).upper(), None])
    )
    expected = [(False, True, None), (True, False, None)]
    assert_same_rows(verdicts.select("base_failed", "kept", "distance"), expected)
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_verdicts_match_sample_corpus_labels(spark, sample_folder):
    labels = read_corpus_table(spark, sample_folder, "labels")
    verdicts = (
        quality_verdicts(spark, sample_folder)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        rows_of(verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05

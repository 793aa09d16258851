"""Tests for the suffix automaton, match chaining and the license report."""

import re
from random import Random

import pytest

from eventlake.llm.columns import WORD_PATTERN
from eventlake.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from eventlake.llm.licenses import scan_licenses
from eventlake.llm.queries import license_findings
from eventlake.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_documents,
    generate_text,
)

LONG_NOTICES = [
    (label, text) for label, text in LICENSE_NOTICES if len(text.split()) > 20
]
MIT_NOTICE, APACHE_NOTICE = (
    dict(LONG_NOTICES)[label] for label in ("mit", "apache-2.0")
)


def reference_maximal_matches(sequences, tokens, min_length):
    for sequence_id, sequence in enumerate(sequences):
        for shift in range(-len(sequence), len(tokens)):
            match_mask = "".join(
                (
                    "x"
                    if 0 <= pos + shift < len(tokens) and tokens[pos + shift] == token
                    else " "
                )
                for pos, token in enumerate(sequence)
            )
            for run in re.finditer("x+", match_mask):
                if len(run[0]) >= min(min_length, len(sequence)):
                    yield run.start() + shift, len(run[0]), sequence_id, run.start()


def reference_name_matches(doc_id, text):
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    phrases = [(label, name.lower().split()) for label, name in LICENSE_NAMES]
    matches = [
        (pos, label)
        for label, phrase in phrases
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def findings(spark, text):
    ((matches,),) = rows_of(
        make_documents(spark, [text]).select(scan_licenses("text")["findings"])
    )
    return [
        (m["label"], m["first_word"], m["last_word"], m["coverage"]) for m in matches
    ]


@pytest.mark.parametrize("min_length", [1, 2, 4])
def test_automaton_finds_all_maximal_matches(min_length):
    rng = Random(min_length)
    for _ in range(300):
        sequences = [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(4)]
        tokens = rng.choices("aabbcd", k=rng.randint(0, 40))
        matches = SuffixAutomaton(sequences, min_length).maximal_matches(tokens)
        assert sorted(matches) == sorted(
            reference_maximal_matches(sequences, tokens, min_length)
        )


def test_reworded_notice_is_chained_into_one_span_per_occurrence(spark):
    reworded = MIT_NOTICE.replace("any person", "every single one of you").replace(
        "merge, ", ""
    )
    length = len(re.findall(WORD_PATTERN, reworded.lower()))
    first, second = findings(
        spark, f"one two {reworded} {'filler ' * 30_000} {MIT_NOTICE}"
    )
    assert first[:3] == ("mit", 2, length + 1) and 0.9 < first[3] < 1
    assert second[:2] == ("mit", length + 30_002) and second[3] == 1


def test_distinguishes_similar_notices(spark):
    # Fill the template placeholders with fictional names.
    texts = [
        text.replace("This program is free", "Frobnicator is free").replace(
            "holder", "Acme Ltd"
        )
        for _, text in LONG_NOTICES
    ]
    scan_results = make_documents(spark, texts).select(
        "doc_id", scan_licenses("text")["findings"]
    )
    labels = [
        [m["label"] for m in matches if m["last_word"] - m["first_word"] > 20]
        for _, matches in sorted(rows_of(scan_results))
    ]
    assert labels == [[label] for label, _ in LONG_NOTICES]


def test_finds_all_consecutive_notices(spark):
    matches = findings(spark, " ".join(text for _, text in LONG_NOTICES * 2))
    labels = [label for label, first, last, _ in matches if last - first > 20]
    assert labels == [label for label, _ in LONG_NOTICES * 2]


def test_ignores_scattered_or_partial_notice_fragments(spark):
    words = MIT_NOTICE.split()
    fragments = [
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    ]
    assert findings(spark, f" {'filler ' * 40}".join(fragments)) == []
    assert findings(spark, " ".join(reversed(fragments))) == []
    labels = [
        label for label, *_ in findings(spark, "GNU General Public License, version 3")
    ]
    assert labels == ["gpl", "gpl-3.0"]


@pytest.mark.parametrize("size", [0, 60])
def test_counts_every_license_name_occurrence(spark, tmp_path, size):
    rng = Random(2)
    parts = [
        "CC-BY",
        "cc by by",
        "MIT\nLicense",
        "apache licenseé",
        "GNU general Public_License",
    ]
    parts += ["mit", "license", "Apache", "K", APACHE_NOTICE, generate_text(rng, 3)]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(size)]
    rows = (
        [*enumerate(texts + EDGE_CASE_TEXTS), (None, "cc by"), (0, texts[0])]
        if size
        else []
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_findings(spark, str(tmp_path))
    assert_same_rows(
        report.drop("labels", "score"), [reference_name_matches(*row) for row in rows]
    )


def test_sample_corpus_report_includes_base_and_fine_grained_labels(
    spark, sample_folder, sample_texts
):
    report = license_findings(spark, sample_folder)
    expected = [reference_name_matches(*row) for row in enumerate(sample_texts)]
    assert_same_rows(report.drop("labels", "score"), expected)
    label_rows = rows_of(report.select("base_labels", "labels", "score").distinct())
    assert {("", "", 0.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= set(label_rows)

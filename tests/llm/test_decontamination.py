"""Tests that winnowing matches the same words as a brute-force sliding-window lookup."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, size, split

from eventlake.llm import decontamination
from eventlake.llm.columns import WORD_PATTERN
from eventlake.llm.decontamination import CHUNK_WORDS, find_contamination, winnow
from eventlake.llm.queries import benchmark_overlaps
from eventlake.llm.tables import read_corpus_table
from eventlake.runtime import materialize
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_documents,
    generate_text,
)
from tests.rows import make_dataframe, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def reference_window_matches(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, lower_ascii(text))
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = (
            re.findall(WORD_PATTERN, lower_ascii(text)),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(enumerate(sorted(matched_positions)), difference)
        ]
        spans = [{"first_word": run[0], "last_word": run[-1]} for run in runs]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            matched_ids - {None}
        )


def difference(pair):
    return pair[1] - pair[0]


@pytest.mark.parametrize("window", [10, 7])
def test_finds_items_of_any_length_at_any_position(spark, either_size, window):
    rng = Random(4)
    items = [
        (length, generate_text(rng, length, "qa zo xi")) for length in range(1, 25)
    ]
    items += [
        (None, generate_text(rng, 12)),
        (12, items[11][1]),
        (99, items[11][1]),
        (50, None),
    ]
    items += [(51, "?!"), (52, "É é\xa0É"), (53, "a " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        "é É\xa0é",
        "A, " * 3000,
        generate_text(rng, 40_000) + items[20][1],
    ]
    for _, text in items[:25] * 4:
        words = text.split()
        excerpt = words[
            rng.randint(0, 1) : rng.randint(len(words) // 2, len(words) + 3)
        ]
        padding = [generate_text(rng, rng.randint(0, 9)) for _ in range(2)]
        texts.append(
            rng.choice(["-", " ", "\n"])
            .join([padding[0], *excerpt, padding[1]])
            .upper()
        )
    rows = [
        *enumerate(texts),
        (None, items[15][1]),
        (None, "clean"),
        *[(3, "a " * 10)] * 2,
    ]
    result = find_contamination(
        documents(spark, rows),
        make_dataframe(spark, ITEMS_SCHEMA, items),
        window=window,
    )
    assert_same_rows(result, reference_window_matches(rows, items, window))


def test_finds_items_across_chunk_boundaries(spark):
    items = [
        (length, " ".join(f"w{length}x{i}" for i in range(length)))
        for length in (3, 9, 10)
    ]
    texts = [
        "filler " * offset + item + suffix
        for _, item in items
        for offset in range(CHUNK_WORDS - 11, CHUNK_WORDS + 11)
        for suffix in ("", " filler" * 20)
    ]
    result = find_contamination(
        make_documents(spark, texts), make_dataframe(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(result, reference_window_matches(enumerate(texts), items))


def test_reports_all_items_with_shared_instructions(spark):
    rng = Random(5)
    instructions = generate_text(rng, 30)
    questions = [generate_text(rng, 15) for _ in range(60)]
    items = [
        (item_id, instructions * (item_id % 3 > 0) + text)
        for item_id, text in enumerate(questions)
    ]
    texts = [
        instructions,
        questions[1],
        items[2][1],
        questions[0] + instructions,
        "clean",
    ] * 3
    result = find_contamination(
        make_documents(spark, texts), make_dataframe(spark, ITEMS_SCHEMA, items * 2)
    )
    assert_same_rows(result, reference_window_matches(enumerate(texts), items))


def test_finds_and_extends_matches_in_single_scan(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    docs = materialize(make_documents(spark, ["a b c"]))
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    find_contamination(docs, make_dataframe(spark, ITEMS_SCHEMA, [(1, "a b")]))
    scan_marker = "ReadSchema: struct<doc_id"
    (plan,) = (candidate for candidate in plans if scan_marker in candidate)
    assert plan.count(scan_marker) == 1
    assert "hashpartitioning" not in plan


def test_winnowing_keeps_about_a_third_of_the_hashes(spark):
    words = make_documents(spark, [generate_text(Random(0), 3000)]).select(
        split("text", r"\s").alias("words")
    )
    ((num_fingerprints,),) = rows_of(words.select(size(winnow(col("words"), 10))))
    assert 900 < num_fingerprints < 1100


def test_handles_empty_benchmark_or_corpus(spark):
    result = find_contamination(
        make_documents(spark, ["a b"]), make_dataframe(spark, ITEMS_SCHEMA, [])
    )
    assert rows_of(result) == [(0, 2, 0, [], [])]
    assert find_contamination(
        make_documents(spark, []), make_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_sample_corpus_overlaps_match_reference(spark, sample_folder, sample_texts):
    items = rows_of(read_corpus_table(spark, sample_folder, "benchmark"))
    expected = [
        (
            *counts,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, _, ids in reference_window_matches(enumerate(sample_texts), items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlaps(spark, sample_folder), expected)

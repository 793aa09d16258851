"""Tests that the Jaccard join finds the same groups as a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from eventlake.llm import near_duplicates
from eventlake.llm.near_duplicates import JaccardJoin
from eventlake.llm.prefixes import PrefixScheme
from eventlake.llm.queries import duplicate_groups
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_documents,
    generate_text,
    spaced_words,
)


def shingle_sets(texts, width=5):
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(spaced_words, map(lower_ascii, texts))
    ]


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            union := len(a) + len(b) - overlap
        ):
            yield i, j, overlap / union


def brute_force_duplicate_groups(texts):
    sets, component_ids = shingle_sets(texts), list(range(len(texts)))
    for i, j, _ in brute_force_similar_pairs(sets):
        min_id, max_id = sorted((component_ids[i], component_ids[j]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return list(zip(range(len(sets)), map(len, sets), component_ids))


def apply_random_edits(random, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = random.randrange(len(words))
        words[pos : pos + random.randint(0, 1)] = [f"edit{random.randrange(3)}"]
    return words


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("limits", [(), (1,), (3, 20), (1, 1, 30)])
def test_similar_sets_share_signature_within_size_bounds(threshold, limits):
    random = Random(3)
    scheme = PrefixScheme(threshold, limits)
    universe = [random.getrandbits(64) - 2**63 for _ in range(90)]
    sets = [
        {token for token in universe[: random.randint(1, 90)] if random.random() < 0.95}
        | {7}
        for _ in range(70)
    ]
    frequency = Counter(token for tokens in sets for token in tokens)
    signature_bounds = []
    for tokens in sets:
        shared = [token for token in tokens if frequency[token] > 1]
        counts = np.array([frequency[token] for token in shared])
        signatures, max_sizes = scheme.sign(np.array(shared), counts, len(tokens))
        signature_bounds.append(dict(zip(signatures[::-1], max_sizes[::-1])))
    for (a, bounds_a), (b, bounds_b) in combinations(zip(sets, signature_bounds), 2):
        if len(a & b) >= threshold * len(a | b):
            assert any(
                bounds_a[sig] >= len(b) and bounds_b[sig] >= len(a)
                for sig in bounds_a.keys() & bounds_b
            )


@pytest.mark.parametrize("limits", [(32, 1024), (2, 8)])
def test_groups_match_brute_force_for_clusters_chains_and_edge_cases(spark, limits):
    random = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in (12, 40, 150):
        words = generate_text(random, length).split()
        texts += [
            " ".join(apply_random_edits(random, words, random.randint(0, 5)))
            for _ in range(40)
        ]
        for _ in range(15):
            texts.append(" ".join(words := apply_random_edits(random, words, 2)))
    passages = [generate_text(random, 30) for _ in range(5)]
    texts += [" ".join(random.sample(passages, 3)) for _ in range(40)]
    long_doc_words = generate_text(random, 60_000).split()
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:50_000]),
        " ".join(long_doc_words[:30_000]),
    ]
    random.shuffle(texts)
    groups = JaccardJoin(class_limits=limits).groups(make_documents(spark, texts))
    assert_same_rows(groups, brute_force_duplicate_groups(texts))


def test_links_include_all_similar_pairs_of_distinct_texts(spark, as_if_large):
    random = Random(5)
    base_docs = [
        generate_text(random, length).lower().split() for length in (8, 30, 70)
    ]
    texts = sorted(
        {
            " ".join(apply_random_edits(random, words, random.randint(0, 9)))
            for words in base_docs * 25
        }
    )
    join = JaccardJoin(width=3, threshold=0.6, class_limits=(3, 12))
    links = join.links(make_documents(spark, [*texts, texts[4].upper(), None]))
    assert_same_rows(
        links.pairs, brute_force_similar_pairs(shingle_sets(texts, 3), Fraction(3, 5))
    )
    assert_same_rows(links.members, enumerate([*range(len(texts)), 4, len(texts) + 1]))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    words = [f"w{number}" for number in range(14)]
    base_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:12], words[3:])
    )
    rows = [
        (5, base_text),
        (5, base_text),
        (None, at_threshold),
        (3, below_threshold),
        (None, "alone"),
        (3, None),
    ]
    assert_same_rows(
        JaccardJoin().groups(documents(spark, rows)),
        [(5, 10, 5), (5, 10, 5), (None, 8, 5), (3, 7, 3), (None, 1, None), (3, 0, 3)],
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    random = Random(2)
    verify = near_duplicates._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(
            candidates.select("node", "other_node").distinct().count()
        )
        return verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    words = generate_text(random, 200).split()
    texts = [
        " ".join(apply_random_edits(random, words, random.randint(1, 3)))
        for _ in range(1500)
    ]
    groups = JaccardJoin().groups(make_documents(spark, texts))
    assert rows_of(groups.select("component_id").distinct()) == [(0,)]
    assert sum(candidate_counts) < 30 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_folder, sample_texts):
    assert_same_rows(
        duplicate_groups(spark, sample_folder),
        brute_force_duplicate_groups(sample_texts),
    )

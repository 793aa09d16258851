"""Tests that corpus mixes are as accurate as sort-based sampling and nested across budgets."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from eventlake.llm.mixing import CorpusMixer, find_thresholds
from eventlake.llm.queries import source_mix
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    documents,
    make_documents,
)
from tests.rows import make_dataframe


def reference_budget_allocation(sizes, weights, budget, epochs):
    targets, capped = {}, set()
    while len(capped) < len(sizes):
        remaining = budget * sum(sizes.values()) - sum(
            epochs * sizes[src] for src in capped
        )
        scale = remaining / sum(weights[src] for src in sizes if src not in capped)
        targets = {
            src: epochs * sizes[src] if src in capped else scale * weights[src]
            for src in sizes
        }
        if not (
            over_cap := {src for src in sizes if targets[src] > epochs * sizes[src]}
        ):
            return targets
        capped |= over_cap
    return {src: epochs * size for src, size in sizes.items()}


def assert_near_targets(plan, budget, weights=(5, 2, 1)):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in sources}
    targets = reference_budget_allocation(
        sizes, dict(zip(sources, weights * len(sources))), budget, 2
    )
    for name, rows in by_source.items():
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (sizes[name], round(targets[name], 6))
        }
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[name])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(0 <= row.copies <= 2 for row in rows)


def test_mixes_are_near_targets_and_nested_across_budgets(spark, either_size):
    random = Random(1)
    budgets = [0.0, 0.2, 0.7, 1.5, 3.0]
    sources = [*["hot"] * 8, "Z", "a", "", "～", "😀", None]
    rows = [
        (i, "w " * random.randint(0, 60), "en", random.choice(sources))
        for i in range(900)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    rows += [(-1, None, "en", "wordless"), (-2, "w " * 50_000, "en", "one long")]
    plan = CorpusMixer((5, 2, 1)).plan(documents(spark, rows), budgets).collect()
    assert len(plan) == len(rows) * len(budgets)
    for budget in budgets:
        assert_near_targets([row for row in plan if row.budget == budget], budget)
    copies = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.budget):
        copies[row.doc_id].append(row.copies)
    assert all(
        counts == sorted(counts)
        for doc_id, counts in copies.items()
        if doc_id is not None
    )


def test_refines_boundary_bucket_to_individual_draws(spark):
    draws = [2**55 + offset for offset in (0, 1, 2, 2, 5000, 2**25, 2**37)]
    doc_sizes = make_dataframe(
        spark, "source int, size long, draw long", [(0, 10, draw) for draw in draws]
    )
    target_rows = [(0, 70, float(target)) for target in range(70)]
    targets = make_dataframe(
        spark, "source int, source_size long, target double", target_rows
    )
    cumulative_sizes = [0, *accumulate([10, 10, 20, 10, 10, 10])]
    thresholds = rows_of(
        find_thresholds(doc_sizes, targets).select("target", "threshold")
    )
    assert len(thresholds) == len(target_rows)
    for target, threshold in thresholds:
        sampled_size = 10 * sum(draw < threshold for draw in draws)
        assert abs(sampled_size - target) == min(
            abs(size - target) for size in cumulative_sizes
        )


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "en", None),
        (1, "a b", "en", None),
        (2, "c d e f", "en", "unnamed"),
    ]
    docs = documents(spark, rows).withColumnRenamed("x", "epoch")
    mix = CorpusMixer({None: 1, "absent": 3}).mix(docs, budget=1)
    assert_jvm_only_plan(mix)
    assert mix.columns == docs.columns
    assert_same_rows(
        mix.select("doc_id", "size", "epoch"), [(1, "extra", 0), (1, "extra", 1)] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_mix_is_empty_when_corpus_has_no_words(spark, texts):
    assert CorpusMixer((1,)).mix(make_documents(spark, texts), budget=1).isEmpty()


def test_sample_corpus_mix_is_deterministic(spark, sample_folder):
    mix = source_mix(spark, sample_folder)
    assert_near_targets(mix.collect(), 1.5)
    assert_same_rows(mix, source_mix(spark, sample_folder))

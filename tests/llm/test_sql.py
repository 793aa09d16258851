"""Tests that the corpus queries match their DuckDB reference SQL on a synthetic corpus."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlake.llm import queries, sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write null, blank, duplicate and chained near-duplicate texts, plus variable-length benchmark items."""
    random = Random(7)
    folder = tmp_path_factory.mktemp("odd_corpus")
    items = [
        generate_text(random, length, "qa zo xi") for length in (2, 9, 10, 11, 30)
    ] * 3 + [None, "?"]
    words = generate_text(random, 200).split()
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(words[start : start + 100]) for start in range(0, 60, 8)
    ]
    texts += [
        f"{generate_text(random, 505)}{item.upper()}\n{item}\n{item}"
        for item in items[:5]
    ]
    sources = [random.choice(["web", None]) for _ in texts]
    documents = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": sources,
        "source": sources,
    }
    benchmark = {"item_id": range(len(items)), "text": items}
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def test_benchmark_overlaps(spark, odd_corpus):
    overlaps = queries.benchmark_overlaps(spark, odd_corpus)
    assert_matches_sql(overlaps, odd_corpus, sql.BENCHMARK_OVERLAPS)


def test_duplicate_groups(spark, odd_corpus):
    groups = queries.duplicate_groups(spark, odd_corpus)
    assert_matches_sql(groups, odd_corpus, sql.DUPLICATE_GROUPS)


def test_text_statistics(spark, odd_corpus):
    counts = queries.quality_verdicts(spark, odd_corpus).drop(
        "base_failed", "kept", "distance"
    )
    assert_matches_sql(counts, odd_corpus, sql.TEXT_STATISTICS)

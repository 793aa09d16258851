"""Tests that each pipeline stage drops exactly the synthetic documents injected for it."""

from random import Random

import pytest

import corpus_pipeline
from eventlake.llm.tables import read_corpus_table
from eventlake.runtime import materialize
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents, generate_text
from tests.rows import make_dataframe

CLEAN_DOC_IDS = range(120)
INJECTED_DOC_IDS = {
    "toxicity": range(200, 230),
    "quality": range(300, 303),
    "near_duplicates": range(400, 403),
    "decontamination": range(500, 502),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_text(rng, 150) for doc_id in CLEAN_DOC_IDS}
    benchmark_text = generate_text(rng, 30)
    texts |= {
        doc_id: f"{generate_text(rng, 150)} nitwit"
        for doc_id in INJECTED_DOC_IDS["toxicity"]
    }
    texts |= {300: None, 301: generate_text(rng, 150).upper(), 302: "again and " * 80}
    texts |= {400: texts[0], 401: f"{texts[1]} more", 402: f"First {texts[1]}"}
    texts |= {
        doc_id: generate_text(rng, 120) + benchmark_text
        for doc_id in INJECTED_DOC_IDS["decontamination"]
    }
    rows = [
        (doc_id, text, "en", ["web", "books", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in INJECTED_DOC_IDS["toxicity"])) for doc_id in texts]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_dataframe(spark, "doc_id long, toxic int", labels),
        "benchmark": make_dataframe(
            spark, "item_id long, text string", [(0, benchmark_text)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_filter_drops_only_its_injected_documents(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.schema == docs.schema
        assert_same_rows(
            filtered_docs,
            [row for row in rows_of(docs) if row[0] not in INJECTED_DOC_IDS[name]],
        )
        docs = filtered_docs


def test_mix_contains_only_clean_documents_and_meets_budget(spark, folder):
    mix = rows_of(corpus_pipeline.run(spark, folder).select("doc_id", "epoch"))
    assert {doc_id for doc_id, _ in mix} <= set(CLEAN_DOC_IDS)
    assert len(set(mix)) == len(mix) == pytest.approx(1.5 * len(CLEAN_DOC_IDS), abs=2)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", 13),
        ("quality", 5),
        ("near_duplicates", 10),
        ("decontamination", 13),
    ],
)
def test_filter_handles_nulls_duplicate_rows_and_duplicate_ids(
    spark, folder, name, kept
):
    rng = Random(2)
    rows = [
        (None, text, None, None)
        for text in (*EDGE_CASE_TEXTS, generate_text(rng, 30_000))
    ]
    rows += [(1, generate_text(rng, 80))] * 3 + [(1, generate_text(rng, 80))]
    output_rows = rows_of(
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), folder)
    )
    assert len(output_rows) == kept


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_documents(spark, []), folder).isEmpty()

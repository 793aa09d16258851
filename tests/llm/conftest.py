"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    """Return the path to a corpus of 1,000 documents with sequential IDs starting at 0."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> list[str]:
    """Return the sample corpus texts, ordered by document ID."""
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

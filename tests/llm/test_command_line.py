"""Tests for running a corpus job by name from the CLI."""

from eventlake.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, sample_folder, sample_texts, tmp_path):
    main(["license_findings", sample_folder, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(sample_texts)

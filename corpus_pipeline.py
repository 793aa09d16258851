"""Five-stage pipeline that builds a training mix from raw documents.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. The corpus folder holds
the tables ``documents``, ``labels`` and ``benchmark``.

Every stage accepts empty input, nulls in any column and arbitrary extra columns. All stages except
the last are filters that return the retained rows unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import filters
from eventlake.llm.queries import (
    MIX_BUDGET,
    MIXER,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from eventlake.llm.tables import read_corpus_table
from eventlake.runtime import materialize_job
from eventlake.session import start_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filters.drop_toxic(
        docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filters.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return filters.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item."""
    return filters.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add an ``epoch`` column."""
    return MIXER.mix(docs, MIX_BUDGET)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage reads the previous stage's Parquet output, which is deleted once the new output has
    been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_job(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)

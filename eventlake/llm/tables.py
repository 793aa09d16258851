"""Corpus tables, each stored in the corpus folder as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    ``documents``: doc_id, text, lang, source. ``labels``: doc_id, toxic. ``pages``: page_id, url,
    html. ``benchmark``: item_id, text.
    """
    return spark.read.parquet(table_path(folder, name))

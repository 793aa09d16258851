"""Document filters built on the operators. Each returns passing rows with all columns unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, isnull, struct, to_json, xxhash64

from eventlake.llm.decontamination import find_contamination
from eventlake.llm.near_duplicates import JaccardJoin
from eventlake.llm.quality import evaluate_quality
from eventlake.llm.toxicity import ToxicityModel
from eventlake.operators.skew import LookupTable


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``. Null text is scored as empty."""
    return docs.filter(model.score("text") < threshold)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop rows rejected by ``evaluate_quality``, including those with null or short text."""
    return _drop_rejected(
        docs, evaluate_quality(docs, doc_id=_row_key()).filter("NOT kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of near duplicates.

    Exact duplicates are reduced to one row. Rows without words match nothing, so all are kept.
    """
    groups_df = JaccardJoin(doc_id=_row_key()).groups(docs)
    counts_df = groups_df.groupBy(
        "doc_id", expr("doc_id = component_id AS is_first")
    ).count()
    # Join only duplicate keys to the documents, and shuffle only exact duplicates to pick one.
    duplicate_keys = LookupTable(
        counts_df.filter("count > 1 OR NOT is_first"), ["doc_id"]
    )
    deduped_df = duplicate_keys.join(_with_row_key(docs), "left_anti")
    repeated_keys_df = duplicate_keys.table.filter("is_first")
    if not repeated_keys_df.isEmpty():
        exact_duplicates_df = LookupTable(repeated_keys_df, ["doc_id"]).join(
            _with_row_key(docs), "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            exact_duplicates_df.dropDuplicates(["doc_id"])
        )
    return deduped_df.select("row.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that share a word window with the benchmark. Rows without words are always kept."""
    overlaps_df = find_contamination(docs, benchmark, doc_id=_row_key())
    return _drop_rejected(docs, overlaps_df.filter("n_hit > 0"))


def _row_key() -> Column:
    """Build a composite key that sorts by ID and distinguishes rows with null or duplicate IDs."""
    content_hash = xxhash64("text", to_json(array("lang", "source")))
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", content_hash.alias("content")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), struct("*").alias("row"))


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_keys = LookupTable(rejected_df.select("doc_id").distinct(), ["doc_id"])
    return rejected_keys.join(_with_row_key(docs), "left_anti").select("row.*")

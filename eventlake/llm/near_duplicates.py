"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

Sets that share a prefix signature form candidate pairs, which are verified by computing their exact
similarity. Clustering only needs connectivity, so most pairs can be skipped. The first pass compares
each set with one pivot per signature, and the second verifies the candidates that are still in
different components. Any skipped pair is therefore either dissimilar or already connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    size,
    struct,
    zeroifnull,
)

from eventlake.llm.batches import block_size
from eventlake.llm.columns import ColumnOrName, column
from eventlake.llm.prefixes import PrefixScheme
from eventlake.llm.shingles import fingerprint_text, build_shingle_sets
from eventlake.operators.components import connected_components
from eventlake.operators.skew import LookupTable, salted_join, skew_join
from eventlake.runtime import materialize, materialize_job


class SimilarityGraph(NamedTuple):
    """Similar class ``pairs`` (left_id, right_id, jaccard) and ``members`` (doc_id, class_id)."""

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Match rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace, ASCII-lowercased and converted to distinct shingles of ``width``
    words; a shorter text yields one shingle. Shingles are compared by 64-bit hash. Duplicate rows
    match each other. Null or blank text has an empty set and matches nothing. A component or class
    gets a null ID only if all of its document IDs are null.

    ``class_limits`` is passed to ``PrefixScheme``.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)
    doc_id: ColumnOrName = "doc_id"
    text: ColumnOrName = "text"

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum member ID)."""

        def compute_groups() -> DataFrame:
            members, sets = self._sets(docs)
            return _assign_component_ids(
                members, sets, _find_connected_components(sets, self._fraction)
            )

        return materialize_job(docs.sparkSession, compute_groups)

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Return all similar pairs of equivalence classes (rows with identical normalized text).

        Each class is identified by its minimum document ID. The pair count is quadratic in the size
        of a near-duplicate cluster; ``groups`` avoids enumerating every pair.
        """
        members, sets = self._sets(docs)
        entries = _explode_signatures(_select_sets_with_signatures(sets))
        probe_entries = entries.filter(_may_be_smaller())
        candidates = salted_join(
            probe_entries, _with_other_prefix(entries), ["signature"]
        )
        pairs = _verified(
            candidates.filter(_passes_length_filter()), sets, self._fraction
        )

        class_ids = members.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        classes = materialize(sets.select("digest", "node").join(class_ids, "digest"))
        for endpoint in ("low", "high"):
            endpoint_ids = classes.selectExpr(
                f"node AS {endpoint}", f"class_id AS {endpoint}_id"
            )
            pairs = skew_join(pairs, endpoint_ids, [endpoint], "inner")
        ids = array_sort(array("low_id", "high_id"))
        return SimilarityGraph(
            pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"),
            skew_join(members, classes, ["digest"], "left").select(
                "doc_id", coalesce("class_id", "doc_id").alias("class_id")
            ),
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``doc_id`` to ``digest`` mapping and the output of ``build_shingle_sets``."""
        fingerprints = docs.select(
            column(self.doc_id).alias("doc_id"), fingerprint_text(self.text).alias("it")
        )
        members = materialize(fingerprints.select("doc_id", "it.*"))
        total_words = members.agg(F.sum("n_words")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(ceil(total_words / block_size(total_words)), parallelism)
        scheme = PrefixScheme(self._fraction, self.class_limits)
        return members, materialize(
            build_shingle_sets(docs, self.text, self.width, scheme, num_blocks)
        )


def _find_connected_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the component ``root`` of every connected, non-root ``node``."""
    signature_sets = _select_sets_with_signatures(sets)
    pivot_edges = _verified(
        _pivot_pairs(_explode_signatures(signature_sets)), sets, threshold
    )
    roots = connected_components(pivot_edges.drop("jaccard"))
    unresolved = _filter_unresolved_entries(
        _explode_signatures(_with_root(signature_sets, roots))
    )
    if unresolved.isEmpty():
        return roots
    new_edges = _verified(
        _find_cross_component_pairs(unresolved), sets, threshold
    ).drop("jaccard")
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _select_sets_with_signatures(sets: DataFrame) -> DataFrame:
    return sets.select("node", "size", "signature", "reach").filter(
        size("signature") > 0
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    """Return one row per set and signature."""
    array_cols = ["signature", "reach"]
    return sets.select(*sets.drop(*array_cols).columns, inline(arrays_zip(*array_cols)))


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with its signature's pivot, the entry with the largest ``reach - size``."""
    best_entry = F.max(struct(col("reach") - col("size"), "node", "size", "reach"))
    pivots = (
        entries.groupBy("signature")
        .agg(best_entry.alias("best"), count("*").alias("holders"))
        .filter("holders > 1 AND best.reach >= best.size")
        .select("signature", "best.node", "best.size", "best.reach")
    )
    pairs = skew_join(entries, _with_other_prefix(pivots), ["signature"], "inner")
    return pairs.filter(_passes_length_filter())


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose signature could still connect two different components."""
    is_unresolved = expr("min(root) != max(root) AND bool_or(reach >= size)")
    signatures = (
        entries.groupBy("signature")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .drop("open")
    )
    return materialize(
        LookupTable(signatures, ["signature"]).join(entries, "left_semi")
    )


def _find_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return all cross-component candidates, pruning component pairs before expanding to nodes."""
    bounds = materialize(
        entries.groupBy("signature", "root").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
    )
    component_pairs = materialize(
        salted_join(
            bounds.filter(_may_be_smaller()), _with_other_prefix(bounds), ["signature"]
        )
        .filter(_passes_length_filter() & (col("root") != col("other_root")))
        .drop("size", "reach")
    )
    probe_entries = materialize(
        salted_join(
            entries.filter(_may_be_smaller()), component_pairs, ["signature", "root"]
        )
        .filter(_passes_length_filter())
        .drop("other_size", "other_reach")
    )
    pairs = salted_join(
        probe_entries, _with_other_prefix(entries), ["signature", "other_root"]
    )
    return pairs.filter(_passes_length_filter())


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that meet ``threshold``, as ``low``, ``high`` and ``jaccard``."""
    node_cols = ["node", "other_node"]
    pairs = candidates.select(
        least(*node_cols).alias("low"), greatest(*node_cols).alias("high")
    )
    pairs = materialize(pairs.filter("low < high").distinct())
    endpoints = pairs.withColumn("node", explode(array("low", "high")))
    candidate_nodes = LookupTable(endpoints.select("node").distinct(), ["node"])
    candidate_sets = candidate_nodes.join(
        sets.select("node", "size", "tokens"), "left_semi"
    )
    # Wrap the expression in a generator so the filter doesn't recompute the intersection.
    overlap_expr = expr(
        "explode(array(bigint(size(array_intersect(sets[0], sets[1])))))"
    )
    overlap = col("common")
    union_size = col("sizes") - col("common")
    return materialize(
        skew_join(endpoints, candidate_sets, ["node"], "inner")
        .groupBy("low", "high")
        .agg(collect_list("tokens").alias("sets"), F.sum("size").alias("sizes"))
        .withColumn("common", overlap_expr)
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("low", "high", (overlap / union_size).alias("jaccard"))
    )


def _assign_component_ids(
    members: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    min_doc_ids = members.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    texts = _with_root(sets.select("digest", "node", "size"), roots).join(
        min_doc_ids, "digest"
    )
    texts = materialize(texts)
    component_ids = texts.groupBy("root").agg(F.min("first_id").alias("name"))
    assignments = skew_join(texts, component_ids, ["root"], "inner").select(
        "digest", "size", "name"
    )
    return skew_join(members, assignments, ["digest"], "left").select(
        "doc_id",
        zeroifnull("size").alias("n_shingles"),
        coalesce("name", "doc_id").alias("component_id"),
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "root", "size", "reach")}
    )


def _passes_length_filter() -> Column:
    return expr("size <= other_reach AND other_size <= reach")


def _may_be_smaller() -> Column:
    """Check ``reach >= size``, a necessary condition for the smaller set of a similar pair."""
    return expr("reach >= size")

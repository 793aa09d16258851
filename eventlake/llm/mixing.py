"""Mixing sources to target weights by hash thresholds, in built-in functions and without sorting.

Every document draws a hash. A source's share of a mix is some whole epochs, plus the documents
whose draws lie below a threshold. The threshold comes from a histogram of words by the draw's first
bits; only the bucket in which the target falls is split again. As the draws are fixed, the mixes
are nested: a smaller budget takes a subset of what a larger one takes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    create_map,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    ColumnOrName,
    column,
    null_to_empty,
)
from eventlake.operators.ordered import OrderedRows
from eventlake.operators.skew import LookupTable
from eventlake.runtime import materialize, materialize_job

_DRAW_BITS = 56
_BUCKET_BITS = 8
_NAME_SORT_KEYS = ("is_null", "name")


@dataclass(frozen=True)
class CorpusMixer:
    """How to mix a corpus: ``weights`` by source, and at most ``max_epochs`` passes over each.

    The weights are a mapping, in which a missing source weighs nothing, or a sequence that is dealt
    in turn to the sources in the order of their names. Null is a source, and comes last. What a
    source can't deliver within its epochs is shared among the others by weight.

    A document's size is its number of words between white space; with none, or a null text, it is
    in no mix. Documents are taken whole, so a source misses its target by at most half of one. Rows
    with the same id, null or not, and the same text draw alike, and are taken together as one.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 2
    seed: int = 0
    doc_id: ColumnOrName = "doc_id"
    text: ColumnOrName = "text"
    source: ColumnOrName = "source"

    def plan(self, docs: DataFrame, budgets: Sequence[float]) -> DataFrame:
        """A row for each document and ``budget``, a multiple of the words of the whole corpus.

        It has the ``doc_id``, ``source`` and ``size``, the source's ``source_size`` and ``target``
        in words, and how many ``copies`` of the document the mix holds.
        """
        measured = materialize(self._measure(docs, column(self.doc_id).alias("doc_id")))
        planned = _with_copy_counts(measured, self._thresholds(measured, budgets))
        source = col("source")[0].alias("source")
        return planned.select(
            "doc_id", source, "size", "source_size", "budget", "target", "copies"
        )

    def mix(self, docs: DataFrame, budget: float) -> DataFrame:
        """The rows of the mix, each copy with its ``epoch`` from 0 in place of any such column."""
        thresholds = self._thresholds(materialize(self._measure(docs)), [budget])
        rows = _with_copy_counts(
            self._measure(docs, struct("*").alias("row")), thresholds
        )
        epoch = posexplode(array_repeat(lit(0), col("copies").cast("int")))
        copies = rows.select("row", epoch.alias("epoch", "nothing"))
        return copies.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _measure(self, docs: DataFrame, *keep: Column) -> DataFrame:
        text = null_to_empty(self.text)
        hashed = xxhash64(lit(self.seed), column(self.doc_id), text)
        return docs.select(
            *keep,
            # Inside an array, a null source joins like any other.
            array(column(self.source).cast("string")).alias("source"),
            regexp_count(text, lit(WHITESPACE_TOKEN_PATTERN))
            .cast("long")
            .alias("size"),
            shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw"),
        )

    def _thresholds(self, measured: DataFrame, budgets: Sequence[float]) -> DataFrame:
        def job() -> DataFrame:
            sources = materialize(self._weigh(measured))
            levels = [
                (budget, self._level(sources, budget))
                for budget in sorted(set(budgets))
            ]
            cap = col("source_size") * float(self.max_epochs)
            targets = [
                struct(
                    lit(float(budget)).alias("budget"),
                    least(col("weight") * level, cap).alias("target"),
                )
                for budget, level in levels
            ]
            wanted = sources.select("source", "source_size", inline(array(*targets)))
            return find_thresholds(measured, wanted)

        return materialize_job(measured.sparkSession, job)

    def _weigh(self, measured: DataFrame) -> DataFrame:
        """Each ``source`` with its ``source_size`` and ``weight``."""
        name = col("source")[0]
        sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
        if isinstance(self.weights, Mapping):
            named = {
                key: float(value)
                for key, value in self.weights.items()
                if key is not None
            }
            lookup = create_map(*map(lit, chain(*named.items()))).cast(
                "map<string, double>"
            )
            weight = when(name.isNull(), float(self.weights.get(None, 0))).otherwise(
                lookup[name]
            )
            return sources.withColumn("weight", zeroifnull(weight))
        named = materialize(sources).withColumns(
            {"all": lit(0), "is_null": name.isNull()}
        )
        size = F.max("source_size").alias("source_size")
        ordered = OrderedRows.of(
            named.withColumn("name", null_to_empty(name)),
            ["all"],
            _NAME_SORT_KEYS,
            size,
        )
        turn = ((col("place") - 1) % len(self.weights)).cast("int")
        return (
            ordered.running_sum("place", lit(1))
            .rows()
            .select(
                expr("array(if(is_null, NULL, name)) AS source"),
                "source_size",
                lit([float(value) for value in self.weights])[turn].alias("weight"),
            )
        )

    def _level(self, sources: DataFrame, budget: float) -> float:
        """The words per unit of weight: raised until it spends what the full sources leave."""
        size = col("source_size")
        weight = col("weight")
        level, full_before = 0.0, -1
        while True:
            is_full = (weight > 0) & (size * self.max_epochs <= weight * level)
            words, full, full_words, open_weight = sources.agg(
                F.sum(size),
                count_if(is_full),
                zeroifnull(F.sum(when(is_full, size))),
                F.sum(when(~is_full, weight)),
            ).first()
            if full <= full_before or not open_weight:
                return level
            level = (budget * words - self.max_epochs * full_words) / open_weight
            full_before = full


def find_thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each ``target`` of a ``source`` its whole ``epochs``, and a ``threshold`` for more.

    ``measured`` has every document's ``source``, ``size`` and ``draw`` of 56 bits.
    """
    kept = [*targets.columns, "epochs"]
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    # While a search is open, ``threshold`` is the lower edge of its bucket, and ``missing`` counts
    # the words still to take from that.
    searches = targets.withColumn("epochs", epochs).selectExpr(
        *kept, "0L AS threshold", "target - epochs * source_size AS missing"
    )
    is_open = col("missing") > 0
    documents = measured.filter("size > 0")
    for bits in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        unsettled = searches.filter(is_open).withColumn(
            "range", shiftright("threshold", bits)
        )
        if unsettled.isEmpty():
            break
        boundaries = LookupTable(unsettled, ["source", "range"])
        documents = documents.withColumn("range", shiftright("draw", bits))
        if bits < _DRAW_BITS:
            documents = materialize(boundaries.join(documents, "left_semi"))
        bucket = shiftleft(shiftright("draw", bits - _BUCKET_BITS), bits - _BUCKET_BITS)
        before = F.sum("words").over(Window.partitionBy(kept).orderBy("edge")) - col(
            "words"
        )
        narrowed = (
            boundaries.join(documents)
            .groupBy(*kept, "missing", bucket.alias("edge"))
            .agg(
                *map(
                    expr, ["sum(size) AS words", "min(draw) AS low", "max(draw) AS top"]
                )
            )
            .withColumn("before", before)
            .filter("missing > before AND missing <= before + words")
            .selectExpr(
                *kept,
                "if(low = top AND 2 * (missing - before) >= words, top + 1, edge) AS threshold",
                "if(low = top, 0, missing - before) AS missing",
            )
        )
        searches = materialize(searches.filter(~is_open).unionByName(narrowed))
    return searches.drop("missing")


def _with_copy_counts(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    copies = expr("if(size = 0, 0, epochs + int(draw < threshold))")
    return (
        LookupTable(thresholds, ["source"]).join(measured).withColumn("copies", copies)
    )

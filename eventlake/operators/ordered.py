"""Ordered window functions for keys that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a sample of the rows cuts each
large key into consecutive *slices*, and the window runs per slice. Ordinary keys are one slice.
What a slice needs from its neighbours is small: the next row, or an aggregate of earlier slices.
The results are exact wherever the cuts fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from eventlake.operators.skew import (
    SAMPLES_PER_SHARE,
    fits_one_task,
    null_safe_join,
    sample_for_skew,
)
from eventlake.runtime import materialize

NEXT_POSITION = "_next_position"

_RUNNING_PARTS = ("_before", "_inside", "_overall")


@dataclass(frozen=True)
class OrderedRows:
    """Rows in sequence within each key. Null is a key like any other."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *merge: Column,
        row_count: int | None = None,
    ) -> Self:
        """One row per value of ``keys`` and ``order``, with the aggregates ``merge`` of its ties.

        Merging and the windows that follow share one shuffle. Only if the sample shows a position
        with so many ties that they could crowd a task are ties merged first, map-side.

        ``rows`` are counted, unless ``row_count`` is given, and sampled; cache costly input.
        """
        cuts = _SliceBoundaries.find(rows, keys, order, row_count)
        if cuts is None:
            merged = rows.repartition(*keys).groupBy(*keys, *order).agg(*merge)
        elif cuts.many_ties:
            merged = cuts.slice(rows.groupBy(*keys, *order).agg(*merge))
        else:
            slices = cuts.slice(rows).repartition(*keys, "_slice")
            merged = slices.groupBy(
                *keys, "_slice", "_is_split", *order, "_visiting"
            ).agg(*merge)
        return cls(merged, keys, order, has_cuts=cuts is not None)

    @classmethod
    def of_greatest(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        value: str,
        marker: str | None = None,
        row_count: int | None = None,
    ) -> Self:
        """Like ``of`` with ``max(value)``, but cheaper: the window's own sort settles the ties.

        The column ``marker`` may be set in one row of a position, and is kept whichever row wins.
        The result also has ``NEXT_POSITION``, a struct of the following row's ``order`` columns.
        """
        markers = [marker] if marker else []
        rows = rows.select(*keys, *order, *markers, value)
        cuts = _SliceBoundaries.find(rows, keys, order, row_count)
        if cuts and cuts.many_ties:
            rows = rows.groupBy(*keys, *order, *markers).agg(F.max(value).alias(value))
        tied = cls(
            cuts.slice(rows) if cuts else rows, keys, order, has_cuts=cuts is not None
        )

        window = tied._slice().orderBy(*order, *markers, value)
        position = struct(*order)
        columns = {NEXT_POSITION: F.lead(position).over(window)}
        if marker:
            # The marked row sorts last among its ties, right after the greatest of the others.
            rival = when(
                lag(position).over(window) == position, lag(value).over(window)
            )
            columns[value] = greatest(value, rival)
        is_last = ~col(NEXT_POSITION).eqNullSafe(position)
        return replace(tied, sliced=tied.sliced.withColumns(columns).filter(is_last))

    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        if not self.has_cuts:
            return self.sliced
        return self.sliced.filter("NOT _visiting").drop(
            "_slice", "_is_split", "_visiting"
        )

    def with_column(self, name: str, value: Column) -> Self:
        """Add a ``value`` that depends on the row alone."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def lead(self, name: str, value: Column) -> Self:
        """Add the next row's ``value``, null for a key's last row."""
        return self.with_column(
            name, F.lead(value).over(self._slice().orderBy(*self.order))
        )

    def running_max(self, name: str, value: Column) -> Self:
        """Add the greatest non-null ``value`` up to and including each row."""
        sliced = self._running(F.max, value).withColumn(
            name, greatest("_before", "_inside")
        )
        return replace(self, sliced=sliced.drop(*_RUNNING_PARTS))

    def running_sum(self, name: str, value: Column, total: str | None = None) -> Self:
        """Add the sum of a non-null ``value`` up to and including each row.

        If ``total`` is given, a column of that name holds the sum over the whole key.
        """
        columns = {name: expr("coalesce(_before, 0) + _inside")}
        if total:
            columns[total] = coalesce("_overall", F.sum(value).over(self._slice()))
        sliced = self._running(F.sum, value).withColumns(columns)
        return replace(self, sliced=sliced.drop(*_RUNNING_PARTS))

    def _slice(self) -> WindowSpec:
        # With _is_split in the partition, a filter on it passes below the window and its shuffle.
        return Window.partitionBy(
            *self.keys, *(["_slice", "_is_split"] if self.has_cuts else [])
        )

    def _running(
        self, aggregate: Callable[[Column | str], Column], value: Column
    ) -> DataFrame:
        """Aggregate inside the slice so far and, for split keys, over earlier and all slices."""
        so_far = (
            self._slice().orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        )
        inside = self.sliced.withColumn("_inside", aggregate(value).over(so_far))
        if not self.has_cuts:
            return inside.withColumns({"_before": lit(None), "_overall": lit(None)})
        key = Window.partitionBy(*self.keys)
        earlier = key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        # One row per slice of the split keys: at most twice the number of cuts.
        carried = (
            self.sliced.filter("_is_split AND NOT _visiting")
            .groupBy(*self.keys, "_slice")
            .agg(aggregate(value).alias("_part"))
            .select(
                *self.keys,
                "_slice",
                aggregate("_part").over(earlier).alias("_before"),
                aggregate("_part").over(key).alias("_overall"),
            )
        )
        return null_safe_join(
            inside, broadcast(carried), [*self.keys, "_slice"], "left"
        )


@dataclass(frozen=True)
class _SliceBoundaries:
    """For each large key, the sorted list ``_cuts`` of the positions at which a slice starts.

    There is one cut per share of the input, so their number doesn't grow with the data.
    """

    lists: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    longest: int
    many_ties: bool

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None,
    ) -> Self | None:
        """The cuts that a sample suggests, or None if the rows are few or no key fills a share."""
        row_count = rows.count() if row_count is None else row_count
        if fits_one_task(row_count):
            return None

        def is_cut(position: Column, index: Column) -> Column:
            previous_cut = get("_sampled", index - SAMPLES_PER_SHARE)
            return ((index + 1) % SAMPLES_PER_SHARE == 0) & ~position.eqNullSafe(
                previous_cut
            )

        # A key has fewer cuts than shares if the ties of one position fill a whole share.
        seen, size = Observation(), F.size("_cuts")
        extent = F.max(size).alias("longest"), bool_or(size < col("_shares")).alias(
            "many_ties"
        )
        # Written down, because every task, retried or not, must cut at the same places.
        lists = materialize(
            sample_for_skew(
                rows.select(*keys, struct(*order).alias("_position")), row_count
            )
            .groupBy(*keys)
            .agg(sort_array(collect_list("_position")).alias("_sampled"))
            .withColumn("_shares", floor(F.size("_sampled") / SAMPLES_PER_SHARE))
            .filter("_shares > 0")
            .withColumn("_cuts", F.filter("_sampled", is_cut))
            .observe(seen, *extent)
            .select(*keys, "_cuts")
        )
        found = seen.get
        return cls(lists, keys, order, **found) if found["longest"] else None

    def slice(self, rows: DataFrame) -> DataFrame:
        """Number each row's ``_slice``. A row at a cut also *visits* the slice before."""
        sliced = null_safe_join(
            rows, broadcast(self.lists), self.keys, "left"
        ).withColumns({"_position": struct(*self.order), "_slice": lit(0)})
        # A row's slice is the number of cuts at or before it: a binary search, unrolled so that
        # it stays in generated code.
        for power in reversed(range(self.longest.bit_length())):
            step = 2**power
            probe = f"get(_cuts, _slice + {step - 1}) <= _position"
            sliced = sliced.withColumn(
                "_slice", expr(f"_slice + if({probe}, {step}, 0)")
            )
        at_cut = "get(_cuts, _slice - 1) <=> _position"
        visits = f"explode(if({at_cut}, array(false, true), array(false)))"
        return (
            sliced.withColumn("_is_split", col("_cuts").isNotNull())
            .withColumn("_visiting", expr(visits))
            .withColumn("_slice", expr("_slice - int(_visiting)"))
            .drop("_cuts", "_position")
        )

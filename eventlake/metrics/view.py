"""Query a metric view by dimension and measure names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, grouping_id, lit, struct, when

from eventlake.metrics.definition import Definition, MetricViewError
from eventlake.tables.catalog import quoted


@dataclass(frozen=True)
class MetricView:
    """A metric view definition bound to the filtered ``rows`` of its source.

    Measures are always aggregated from the source rows at the requested grain, so non-additive
    measures such as distinct counts and averages are correct at every grain.
    """

    name: str
    definition: Definition
    rows: DataFrame

    def query(
        self,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Return one row per combination of ``dimensions``, or a grand total if none are given.

        ``where`` is a predicate on the view's dimensions, including those not selected.
        """
        if not dimensions and not measures:
            raise MetricViewError(
                f"ask {self.name} for at least one dimension or measure"
            )
        keys = self._expressions("dimension", self.definition.dimensions, dimensions)
        aggs = self._expressions("measure", self.definition.measures, measures)
        df = self._filtered(where)
        return df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()

    def query_grains(
        self,
        grains: Mapping[object, Sequence[str]],
        measures: Sequence[str],
        label: str = "grain",
        where: Column | str | None = None,
    ) -> DataFrame:
        """Aggregate at multiple grains in one pass over the source, using grouping sets.

        The ``label`` column identifies each row's grain. Dimensions outside that grain are null.
        """
        if not grains or not measures:
            raise MetricViewError(
                f"ask {self.name} for at least one grain and one measure"
            )
        if len(set(map(frozenset, grains.values()))) < len(grains):
            raise MetricViewError(
                f"the grains {list(grains)} must differ in their dimensions"
            )
        dimensions = list(
            dict.fromkeys(name for grain in grains.values() for name in grain)
        )
        keys = self._expressions("dimension", self.definition.dimensions, dimensions)
        aggs = self._expressions("measure", self.definition.measures, measures)
        df = self._filtered(where)

        # Group by temporary aliases so dimensions don't shadow source columns used by measures.
        aliases = {name: f"_dimension_{index}" for index, name in enumerate(dimensions)}
        grouping_sets = [[aliases[name] for name in grain] for grain in grains.values()]
        result_df = (
            df.withColumns(dict(zip(aliases.values(), keys, strict=True)))
            .groupingSets(grouping_sets, *aliases.values())
            .agg(_grain_label(grains, dimensions).alias(label), *aggs)
            .withColumnsRenamed({alias: name for name, alias in aliases.items()})
        )
        # Grouping sets emit no grand total row for empty input, so add it explicitly.
        for total_label in (name for name, grain in grains.items() if not grain):
            fallback_df = (
                df.limit(0)
                .agg(lit(total_label).alias(label), *aggs)
                .filter(~df.exists())
            )
            result_df = result_df.unionByName(fallback_df, allowMissingColumns=True)
        return result_df.select(*map(quoted, [label, *dimensions, *measures]))

    def _expressions(
        self, kind: str, exprs: Mapping[str, str], names: Sequence[str]
    ) -> list[Column]:
        for name in names:
            if name not in exprs:
                raise MetricViewError(
                    f"{self.name} has no {kind} {name!r}, only {list(exprs)}"
                )
        return [expr(exprs[name]).alias(name) for name in names]

    def _filtered(self, where: Column | str | None) -> DataFrame:
        """Filter source rows on dimensions, including those that shadow source columns."""
        if where is None:
            return self.rows
        dimensions = self.definition.dimensions
        dim_cols = self._expressions("dimension", dimensions, list(dimensions))
        # The DataFrame alias stops Spark from resolving unknown names against the source columns.
        projected_df = self.rows.select(struct("*").alias("_source"), *dim_cols).alias(
            self.name
        )
        try:
            filtered_df = projected_df.filter(where)
        except AnalysisException as error:
            raise MetricViewError(
                f"bad filter for {self.name}: {error.getMessage()}"
            ) from error
        return filtered_df.select("_source.*")


def _grain_label(
    grains: Mapping[object, Sequence[str]], dimensions: Sequence[str]
) -> Column:
    """Map a row's grouping ID to its grain label. The ID has a bit set per excluded dimension."""
    label_exprs = []
    for label, grain in grains.items():
        bitmask = sum(
            2**bit for bit, name in enumerate(reversed(dimensions)) if name not in grain
        )
        label_exprs.append(when(grouping_id() == bitmask, lit(label)))
    return coalesce(*label_exprs)

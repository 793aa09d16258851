"""Named data quality rules for filtering and counting invalid rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    when,
)


class QualityRules:
    """A set of named SQL conditions. A row passes a rule only if its condition is true."""

    def __init__(
        self, conditions: Mapping[str, str] | Iterable[tuple[str, str]]
    ) -> None:
        rules = list(
            conditions.items() if isinstance(conditions, Mapping) else conditions
        )
        self.conditions = dict(rules)
        if len(self.conditions) < len(rules):
            raise ValueError(f"rule names must differ: {[name for name, _ in rules]}")

    def fails(self, name: str) -> Column:
        """Return a non-null predicate that is true for rows that fail the rule ``name``."""
        return ~coalesce(expr(self.conditions[name]), lit(False))

    def passes_all(self) -> Column:
        """Return a predicate that is true for rows that pass every rule."""
        return ~reduce(or_, map(self.fails, self.conditions), lit(False))

    def failed_names(self) -> Column:
        """Return an array column with the names of the rules that each row fails."""
        names = (when(self.fails(name), lit(name)) for name in self.conditions)
        return array_compact(array(*names))

    def counts(self) -> list[Column]:
        """Return the aggregates ``input_rows``, ``kept_rows`` and a ``failed_<name>`` per rule."""
        return [
            count("*").alias("input_rows"),
            count_if(self.passes_all()).alias("kept_rows"),
            *(
                count_if(self.fails(name)).alias(f"failed_{name}")
                for name in self.conditions
            ),
        ]

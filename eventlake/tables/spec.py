"""Declarative table specifications."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, comment, columns (a schema or DDL string) and storage options.

    Updates and deletes require ``key``, the primary key columns. A ``protected`` table cannot be
    reset. Compaction is due after ``compact_every`` commits; 0 disables it. Each file is sorted by
    ``sort_by``, without a shuffle, so that filters on these columns skip most Parquet pages.

    Data is partitioned by the hash of the ``bucket_by`` columns (the key by default), and then by
    ``period``, a low-cardinality integer SQL expression.
    """

    name: str
    comment: str
    columns: StructType | str
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    period: str | None = None
    protected: bool = False
    compact_every: int = 32
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def bucket_key(self) -> tuple[str, ...]:
        """The bucketing columns; empty if the table isn't partitioned."""
        return self.bucket_by or self.key

    def schema(self, stored: StructType) -> StructType:
        """Return the ``stored`` schema with any newly declared columns appended."""
        columns = self.columns
        declared = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        fields = {column.name: column for column in stored}
        for column in declared.toNullable():
            existing = fields.setdefault(column.name, column)
            if existing.dataType != column.dataType:
                raise ValueError(
                    f"{self.name} stores {existing.simpleString()}, not {column.simpleString()}"
                )
        return StructType(list(fields.values()))

    def catalog_properties(self) -> dict[str, str]:
        """Return the table properties to register in the catalog."""
        return {
            "eventlake.reset.allowed": str(not self.protected).lower(),
            "eventlake.compact.every": str(self.compact_every),
            "eventlake.change.feed": "true",
            **({"eventlake.key": ",".join(self.key)} if self.key else {}),
            **self.properties,
        }

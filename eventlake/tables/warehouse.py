"""A directory of tables registered as a database in the Spark catalog."""

import uuid
from typing import Self

from pyspark.sql import SparkSession

from eventlake.runtime import scratch_folder
from eventlake.tables.catalog import literal, quoted
from eventlake.tables.files import HadoopFiles
from eventlake.tables.spec import TableSpec
from eventlake.tables.table import Table


class Warehouse:
    """Tables under ``location``, registered in ``database`` (``schema`` or ``catalog.schema``).

    The files are the source of truth; opening a table repairs its catalog entry.
    """

    def __init__(self, spark: SparkSession, location: str, database: str) -> None:
        self.spark = spark
        self.database = database
        self._files = HadoopFiles(spark, location)
        self.location = self._files.root
        self._tables: dict[str, Table] = {}
        name = quoted(database)
        if not spark.catalog.databaseExists(name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(self.location)}"
            )
        elif (
            existing_location := spark.catalog.getDatabase(name).locationUri
        ) != self.location:
            raise ValueError(
                f"database {database} lies in {existing_location}, not in {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark), f"eventlake_{uuid.uuid4().hex[:12]}")

    def table(self, spec: TableSpec) -> Table:
        """Open the table, creating it or adding newly declared columns as needed."""
        if spec.name not in self._tables or self._tables[spec.name].spec != spec:
            self._tables[spec.name] = Table(
                self.spark, self._files, self.database, spec
            )
        return self._tables[spec.name]

    def reset(self, spec: TableSpec) -> None:
        """Reset the table to the schema in ``spec``, with no rows or streaming checkpoints."""
        self._tables[spec.name] = Table(
            self.spark, self._files, self.database, spec, reset=True
        )

    def opened(self) -> list[Table]:
        """Return the tables opened through this instance."""
        return list(self._tables.values())

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        return self._files.exists(f"{self.location}/{spec.name}")

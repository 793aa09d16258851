"""Register tables in the Spark catalog for SQL users and metric views.

Each table is registered as an external Parquet table pointing to its current directories. For a
keyed table, this is the change feed ``<name>_changes``, and ``<name>`` is a view of current rows.
"""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventlake.tables.changes import ADDS_ROW, COMMIT, REMOVES_ROW, with_change_columns
from eventlake.tables.spec import TableSpec

_DECLARATION_PROPERTY = "eventlake.declaration"


def quoted(database: str, *names: str) -> str:
    """Return the quoted SQL identifier for ``schema``, ``catalog.schema`` or an object in it."""
    return ".".join(map(_quoted_name, [*database.split("."), *names]))


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_view(
    spark: SparkSession,
    name: str,
    comment: str,
    properties: Mapping[str, str],
    query: str,
) -> None:
    """Create or replace a catalog view. ``name`` must already be quoted."""
    metadata_clauses = f"COMMENT {literal(comment)} {_properties_clause(properties)}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {metadata_clauses} AS {query}")


def invalidate_file_listings(spark: SparkSession) -> None:
    """Invalidate the session's cached file listings so they are refreshed on the next read.

    ``REFRESH TABLE`` would list files eagerly, which is too expensive after every batch.
    """
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


class CatalogEntry:
    """Manages the catalog registration of a table with the given ``schema``."""

    def __init__(
        self, spark: SparkSession, database: str, spec: TableSpec, schema: StructType
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._schema = schema
        self._name = quoted(database, spec.name)
        self._stored = (
            quoted(database, f"{spec.name}_changes") if spec.key else self._name
        )
        self._location: str | None = None

    def point_to(self, location: str, has_removals: bool) -> None:
        """Atomically switch all readers to the files at ``location``.

        Statements are ordered so the view applies removals whenever the location may contain any.
        """
        if self._location is None and not self._is_declared():
            self._declare(location, has_removals)
        elif location != self._location:
            statements = [
                f"ALTER TABLE {self._stored} SET LOCATION {literal(location)}"
            ]
            if self._spec.key:
                statements.append(
                    f"ALTER VIEW {self._name} AS {self._rows_sql(has_removals)}"
                )
            for statement in reversed(statements) if has_removals else statements:
                self._spark.sql(statement)
        self._location = location
        invalidate_file_listings(self._spark)

    def _fingerprint(self) -> str:
        definition = (
            self._schema.json(),
            self._spec.comment,
            self._spec.catalog_properties(),
        )
        return sha256(repr(definition).encode()).hexdigest()

    def _is_declared(self) -> bool:
        """Return whether an up-to-date entry exists, dropping a stale one created by eventlake."""
        if not self._spark.catalog.tableExists(self._stored):
            return False
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self._stored}").collect()
        )
        if _DECLARATION_PROPERTY not in properties:
            raise ValueError(f"the catalog has another table called {self._stored}")
        is_complete = self._spark.catalog.tableExists(self._name)
        if is_complete and properties[_DECLARATION_PROPERTY] == self._fingerprint():
            return True
        # The table is external, so dropping it doesn't delete its files.
        self._spark.sql(f"DROP TABLE {self._stored}")
        return False

    def _declare(self, location: str, has_removals: bool) -> None:
        spec = self._spec
        properties = self._spec.catalog_properties()
        schema = with_change_columns(self._schema) if spec.key else self._schema
        comment = f"The change rows behind {spec.name}." if spec.key else spec.comment
        properties_sql = _properties_clause(
            {**properties, _DECLARATION_PROPERTY: self._fingerprint()}
        )
        self._spark.sql(
            f"CREATE TABLE {self._stored} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {literal(location)} "
            f"COMMENT {literal(comment)} {properties_sql}"
        )
        if spec.key:
            query = self._rows_sql(has_removals)
            replace_view(self._spark, self._name, spec.comment, properties, query)

    def _rows_sql(self, has_removals: bool) -> str:
        query = f"SELECT {', '.join(map(_quoted_name, self._schema.names))} FROM {self._stored}"
        if not has_removals:
            return query
        key_columns = map(_quoted_name, self._spec.key)
        keys_match = " AND ".join(
            f"added.{name} <=> removed.{name}" for name in key_columns
        )
        return (
            f"{query} added WHERE {ADDS_ROW} AND NOT EXISTS (SELECT 1 FROM {self._stored} removed"
            f" WHERE {REMOVES_ROW} AND {keys_match} AND removed.{COMMIT} > added.{COMMIT})"
        )


def _quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = (f"{literal(key)} = {literal(value)}" for key, value in properties.items())
    return f"TBLPROPERTIES ({', '.join(pairs)})"

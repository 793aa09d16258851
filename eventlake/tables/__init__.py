"""Parquet-backed tables whose writes are staged and then published with a single rename."""

from eventlake.tables.spec import TableSpec
from eventlake.tables.table import ProtectedTableError, Table
from eventlake.tables.warehouse import Warehouse

__all__ = ["ProtectedTableError", "Table", "TableSpec", "Warehouse"]

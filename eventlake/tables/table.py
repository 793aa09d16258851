"""A Parquet-backed table that supports append, overwrite, merge, streaming reads and compaction.

Plain Parquet has no MERGE, atomic overwrite or change feed. All three are built on one commit
protocol: Spark writes change rows to a staging directory, which is then published with a single
rename. Like streaming checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, StructType

from eventlake.runtime import write_parquet
from eventlake.schemas import extend_schema
from eventlake.tables.catalog import CatalogEntry
from eventlake.tables.changes import (
    ADDS_ROW,
    CHANGE_TYPE,
    COMMIT,
    INSERT,
    REMOVES_ROW,
    surviving_rows,
    with_change_columns,
)
from eventlake.tables.commits import (
    CHANGES,
    CONTENT,
    NOTE,
    NOTE_COLUMNS,
    Batch,
    Commit,
    Folders,
)
from eventlake.tables.files import HadoopFiles
from eventlake.tables.partitions import BUCKET, MAX_BUCKETS, PERIOD, bucket_of
from eventlake.tables.spec import TableSpec

TARGET_FILE_BYTES = 128 * 2**20

# Fully rewrite a table once its updates reach this fraction of the size of its first directory.
# This amortizes the cost of each rewrite over a proportional amount of new data.
REWRITE_SHARE = 0.25

# Counts stored with a commit, either precomputed or observed during the write.
Metrics = Mapping[str, int | None] | Observation | None
RowFilter = Callable[[DataFrame], DataFrame]


class ProtectedTableError(RuntimeError):
    """Raised on an attempt to reset a protected table."""


class Table:
    """A warehouse table that supports a single writer and any number of concurrent readers.

    Each write is one atomic commit. Writes that specify a ``batch`` are idempotent: a batch
    that has already been applied is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: HadoopFiles,
        database: str,
        spec: TableSpec,
        reset: bool = False,
    ) -> None:
        if reset and spec.protected:
            raise ProtectedTableError(f"{spec.name} is protected from resets")
        self.spark = spark
        self.spec = spec
        self._files = files
        self._folders = Folders(files, f"{files.root}/{spec.name}")
        if reset:
            self._reset()
        self.schema = spec.schema(stored=StructType.fromJson(self.head().schema))
        self._file_schema = with_change_columns(self.schema)
        self._partitions = [BUCKET] * bool(spec.bucket_key) + [PERIOD] * bool(
            spec.period
        )
        self._catalog = CatalogEntry(spark, database, spec, self.schema)
        self._catalog_lock = Lock()
        self._show()

    @property
    def feed_id(self) -> str:
        """The change feed identifier, which changes whenever the table is reset."""
        return f"{self.spec.name}@{self.head().last_reset}"

    def head(self) -> Commit:
        """Return the latest commit."""
        return self._folders.head()

    def read(self, row_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``row_filter`` is applied to the change rows, including their partition columns, before
        updates are resolved, where filtering is cheapest.
        """
        return self._content(self.head(), row_filter).drop(
            CHANGE_TYPE, COMMIT, *self._partitions
        )

    def read_stream(self, consumer: str, **options: str) -> DataFrame:
        """Stream each row of an append-only table once, using Spark's file source ``options``.

        A new ``consumer`` reads the existing compacted files first, then subsequent commits.
        Its starting commit is persisted, so later compactions don't affect it.
        """
        head = self.head()
        if self.spec.key or head.last_replace > head.last_reset:
            raise ValueError(
                f"{self.spec.name} is not append-only; read its changes instead"
            )
        offset_path = f"{self._folders.root}/consumers/{head.last_reset}/{consumer}"
        if not self._files.exists(offset_path):
            self._files.write_text(offset_path, str(self._base(head)[1]))
        start_commit = int(self._files.read_text(offset_path) or 0)
        folders, base_commit = self._folders.base(head.last_reset, start_commit)
        path = self._folders.pattern(
            [*folders, self._folders.of_commits_after(base_commit, CHANGES)]
        )
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.option("recursiveFileLookup", "true").parquet(path)

    def changes(self, after: int) -> DataFrame:
        """Return the change feed from commit ``after`` (exclusive) to the latest commit.

        The result includes the ``_change_type`` and ``_commit`` metadata columns.
        """
        head = self.head()
        if head.last_replace > max(after, 1):
            raise ValueError(
                f"commit {head.last_replace} replaced {self.spec.name}; read the table anew"
            )
        return self.changes_of(*range(after + 1, head.number + 1))

    def changes_of(self, *numbers: int) -> DataFrame:
        """Return the change rows of the given commits. Overwrites contain only inserts."""
        return self._scan([self._rows_of(number) for number in numbers]).drop(
            *self._partitions
        )

    def commits(self) -> DataFrame:
        """Return commit history since the last reset: operation, time, batch, counts, metrics."""
        head = self.head()
        reader = self.spark.read.schema(NOTE_COLUMNS)
        if head.number == head.last_reset:
            return reader.json([])
        return reader.json(self._folders.of_commits_after(head.last_reset, NOTE))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, metrics: Metrics = None
    ) -> Commit:
        """Append ``rows``, filling missing columns with nulls."""
        return self._commit(
            "append", rows.withColumn(CHANGE_TYPE, lit(INSERT)), batch, metrics
        )

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, metrics: Metrics = None
    ) -> Commit:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._commit(
            "replace", rows.withColumn(CHANGE_TYPE, lit(INSERT)), batch, metrics
        )

    def apply_changes(
        self, changes: DataFrame, batch: Batch | None = None, metrics: Metrics = None
    ) -> Commit:
        """Commit change rows without rewriting existing data files."""
        if not self.spec.key:
            raise ValueError(
                f"{self.spec.name} has no key, so its rows can't be changed"
            )
        return self._commit("merge", changes, batch, metrics)

    def is_compaction_due(self) -> bool:
        """Return whether the number of uncompacted commits has reached ``spec.compact_every``."""
        head = self.head()
        return 0 < self.spec.compact_every <= head.number - self._base(head)[1]

    def compact(self) -> None:
        """Compact pending commits into fewer files, choosing the bucket count by data size.

        Compaction creates no commit, so it can run concurrently with the writer. Active streams
        and the change feed read the original commit directories and are unaffected.
        """
        head = self.head()
        (oldest, *compacted), base_commit = self._base(head)
        pending = self._pending(base_commit, head)
        full_rewrite = oldest == self._folders.of_commit(head.last_replace, CONTENT)
        if not pending and not (full_rewrite and head.table_rows):
            return
        if head.last_removal > head.last_replace:
            update_bytes = self._files.size(*compacted, *pending)
            full_rewrite |= update_bytes >= REWRITE_SHARE * self._files.size(oldest)
        # Deletes can only be resolved in a full rewrite, which reads every row they may affect.
        rows = self._content(head) if full_rewrite else self._scan(pending)
        input_bytes = self._files.size(
            *([oldest, *compacted] if full_rewrite else []), *pending
        )
        num_files = max(ceil(input_bytes / TARGET_FILE_BYTES), 1)
        staging_dir = self._folders.staging()
        if self._partitions:
            num_buckets = min(2 ** (num_files.bit_length() - 1), MAX_BUCKETS)
            rows = rows.withColumn(BUCKET, bucket_of(self.spec.bucket_key, num_buckets))
            self._write_files(
                rows.hint("rebalance", *self._partitions), staging_dir, self._partitions
            )
        else:
            self._write_files(rows.coalesce(num_files), staging_dir, [])
        first_commit = head.last_replace if full_rewrite else base_commit + 1
        self._folders.publish_compacted(staging_dir, first_commit, head.number)
        self._show()

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this table."""
        return f"{self._folders.root}/progress/{self.head().last_reset}/{stream_name}"

    def has_progress(self, stream_name: str) -> bool:
        """Return whether the stream has been started since the last reset."""
        return self._files.exists(f"{self.progress_folder(stream_name)}/metadata")

    def superseded_folders(self) -> list[str]:
        """List directories a retention job can delete once no reader or consumer needs them."""
        active_dirs, base_commit = self._base(self.head())
        compacted_root = f"{self._folders.root}/compacted"
        data_dirs = [
            f"{compacted_root}/{name}" for name in self._files.names(compacted_root)
        ]
        data_dirs += filter(
            self._files.exists, map(self._rows_of, range(1, base_commit + 1))
        )
        return sorted(set(data_dirs) - set(active_dirs))

    def _reset(self) -> None:
        number = self.head().number + 1
        staging_dir = self._folders.staging()
        self._files.make_folder(f"{staging_dir}/{CONTENT}")
        commit = Commit(number, "reset", _now(), last_reset=number, last_replace=number)
        self._folders.publish_commit(staging_dir, commit)

    def _commit(
        self, operation: str, changes: DataFrame, batch: Batch | None, metrics: Metrics
    ) -> Commit:
        head = self.head()
        if head.includes(batch):
            return head
        number = head.number + 1
        staging_dir = self._folders.staging()
        is_replace = operation == "replace"
        folder = f"{staging_dir}/{CONTENT if is_replace else CHANGES}"
        num_added, num_removed = self._write(
            changes.withColumn(COMMIT, lit(number)), folder
        )
        commit = Commit(
            number=number,
            operation=operation,
            committed_at=_now(),
            batch_id=batch.number if batch else None,
            rows=num_added + num_removed,
            metrics=dict(
                metrics.get if isinstance(metrics, Observation) else metrics or {}
            ),
            table_rows=(0 if is_replace else head.table_rows) + num_added - num_removed,
            last_reset=head.last_reset,
            last_replace=number if is_replace else head.last_replace,
            last_removal=number if num_removed else head.last_removal,
            last_batches=head.last_batches
            | ({batch.stream: batch.number} if batch else {}),
            schema=self.schema.jsonValue(),
        )
        self._folders.publish_commit(staging_dir, commit)
        self._show()
        return commit

    def _write(self, changes: DataFrame, folder: str) -> tuple[int, int]:
        """Write change rows using the table schema and return the (added, removed) row counts."""
        input_cols = set(changes.columns)
        if unknown_cols := input_cols - set(self._file_schema.names):
            raise ValueError(f"{self.spec.name} has no columns {sorted(unknown_cols)}")
        missing_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self.schema
            if f.name not in input_cols
        }
        observation = Observation()
        count_exprs = (
            f"count_if({ADDS_ROW}) AS added",
            f"count_if({REMOVES_ROW}) AS removed",
        )
        rows = (
            changes.withColumns(missing_cols)
            .to(self._file_schema)
            .observe(observation, *map(expr, count_exprs))
        )
        if self.spec.period:
            rows = rows.withColumn(PERIOD, expr(self.spec.period))
        output_dir = f"{folder}/{BUCKET}=1" if self._partitions else folder
        self._write_files(rows, output_dir, self._partitions[1:])
        row_counts = observation.get
        return row_counts["added"], row_counts["removed"]

    def _write_files(
        self, rows: DataFrame, folder: str, partition_cols: list[str]
    ) -> None:
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        write_parquet(rows, folder, partitionBy=partition_cols)

    def _base(self, head: Commit) -> tuple[list[str], int]:
        return self._folders.base(head.last_replace, head.number)

    def _pending(self, after: int, head: Commit) -> list[str]:
        return [
            self._folders.of_commit(n, CHANGES)
            for n in range(after + 1, head.number + 1)
        ]

    def _rows_of(self, number: int) -> str:
        content_dir = self._folders.of_commit(number, CONTENT)
        return (
            content_dir
            if self._files.exists(content_dir)
            else self._folders.of_commit(number, CHANGES)
        )

    def _content(
        self, head: Commit, row_filter: RowFilter = lambda rows: rows
    ) -> DataFrame:
        base_dirs, base_commit = self._base(head)
        folders = [*base_dirs, *self._pending(base_commit, head)]
        changes = row_filter(self._scan(folders))
        # The first directory contains no deletes, since no data precedes it.
        if head.last_removal > head.last_replace and folders[1:]:
            return surviving_rows(
                changes, row_filter(self._scan(folders[1:])), self.spec.key
            )
        return changes

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = extend_schema(
            self._file_schema, **dict.fromkeys(self._partitions, IntegerType())
        )
        # This option lets Spark discover the same partition columns under multiple root paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", "true"
        )
        return reader.parquet(*folders)

    def _show(self) -> None:
        """Sync the catalog with the current data paths, repeating if they change concurrently."""
        with self._catalog_lock:
            registered_paths = None
            while (paths := self._catalog_paths()) != registered_paths:
                self._catalog.point_to(
                    self._folders.pattern(paths), has_removals=len(paths) > 1
                )
                registered_paths = paths

    def _catalog_paths(self) -> list[str]:
        """Return the table's only directory or, if it has several, paths covering later commits too."""
        head = self.head()
        folders, base_commit = self._base(head)
        if len(folders) == 1 and base_commit == head.number:
            return folders
        return [*folders, self._folders.of_commits_after(base_commit, CHANGES)]


def _now() -> str:
    return datetime.now(UTC).isoformat()

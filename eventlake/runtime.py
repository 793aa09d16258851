"""Spark runtime utilities: shared scratch space, caching and concurrent actions."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"

# Per-session reference count of active writes using the timestamp type set by the first write.
_writes: Counter[str] = Counter()
_writes_lock = Lock()

# Directories created by ``materialize`` within the innermost ``scratch_scope``.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession) -> str:
    """A new, unused path in the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/eventlake-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, folder: str, **options: object) -> None:
    """Write ``rows`` as Parquet to a new directory, using ``micros_timestamps``."""
    with micros_timestamps(rows.sparkSession):
        rows.write.save(folder, "parquet", **options)


@contextmanager
def micros_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet timestamps as microseconds, unless a type is already configured.

    Spark's default encoding is much slower and has no statistics for data skipping. The type can
    only be set at session level, so it stays set until the last thread exits this context.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _writes_lock:
        uses_override = (
            session_id in _writes or spark.conf.get(_TIMESTAMP_TYPE_KEY, None) is None
        )
        if uses_override:
            _writes[session_id] += 1
            spark.conf.set(_TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if uses_override:
            with _writes_lock:
                _writes[session_id] -= 1
                if not _writes[session_id]:
                    del _writes[session_id]
                    spark.conf.unset(_TIMESTAMP_TYPE_KEY)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet to truncate lineage. The result survives executor loss."""
    return materialize_job(rows.sparkSession, lambda: rows)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete any intermediate results it materialized."""
    output_dir = scratch_folder(spark)
    if (scratch_dirs := _scoped_folders.get()) is not None:
        scratch_dirs.append(output_dir)
    with scratch_scope(spark):
        result_df = job()
        write_parquet(result_df, output_dir)
    return spark.read.schema(result_df.schema).parquet(output_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data materialized in this context; its DataFrames become unreadable."""
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark actions concurrently; raise the first failure after all finish."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    for future in futures:
        future.result()

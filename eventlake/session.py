"""SparkSession setup with defaults tuned for these jobs. The defaults do not affect results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    # Display timestamps and parse filter literals in the time zone that reports are bucketed in.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Extend Spark's default pattern to also redact Kafka credentials in logs and config listings.
    "spark.redaction.regex": "(?i)secret|password|token|access[.]?key|api[._]key|jaas",
    # Every batch runs the same plans. With artifact isolation or the default codegen cache of
    # 100 classes, Spark would repeatedly recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a column expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings``.

    ``DEFAULTS`` apply only to keys not set in ``settings`` or the cluster configuration.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    # The spark-submit configuration is only available once the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()

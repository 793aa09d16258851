"""Tests for the SparkSession started by the CLI."""

import subprocess
import sys
from pathlib import Path

from eventlake.session import start_session

NEW_SESSION_SCRIPT = """
from eventlake.session import start_session

given = {"spark.master": "local[1]", "spark.ui.enabled": "false"}
spark = start_session(given | {"spark.sql.session.timeZone": "Asia/Tokyo"})
for key in ("session.timeZone", "codegen.cache.maxEntries", "parquet.outputTimestampType"):
    print(spark.conf.get(f"spark.sql.{key}"))
spark.conf.set("spark.kafka.api.key", "made-up")
print(spark.sql("SET spark.kafka.api.key").first().value)
"""


def test_active_session_conf_is_unchanged(spark):
    conf_before = spark.conf.getAll
    assert start_session().conf.getAll == conf_before


def test_defaults_apply_only_to_unset_keys():
    command = [sys.executable, "-c", NEW_SESSION_SCRIPT]
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.run(
        command, cwd=repo_root, capture_output=True, check=True, timeout=120
    ).stdout
    assert stdout.decode().split()[:3] == ["Asia/Tokyo", "2000", "TIMESTAMP_MICROS"]
    assert b"redacted" in stdout and b"made-up" not in stdout

"""Tests for scratch directories and Parquet writes."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from eventlake.runtime import (
    materialize,
    materialize_job,
    micros_timestamps,
    run_together,
    scratch_folder,
    scratch_scope,
    write_parquet,
)
from tests.rows import BASE_TIME, make_dataframe


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_folder(spark) != scratch_folder(spark)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_parquet_records_timestamp_statistics_and_restores_conf(spark, tmp_path):
    conf_before = spark.conf.getAll
    write_parquet(
        make_dataframe(spark, "time timestamp", [(BASE_TIME,)]), f"{tmp_path}/out"
    )
    (parquet_file,) = (tmp_path / "out").glob("*.parquet")
    assert (
        pq.read_metadata(parquet_file).row_group(0).column(0).statistics.max
        == BASE_TIME
    )
    assert spark.conf.getAll == conf_before


def test_timestamp_type_stays_set_until_last_concurrent_write_ends(spark):
    key = "spark.sql.parquet.outputTimestampType"
    observed = []
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def run_first_writer():
        with micros_timestamps(spark):
            first_started.set()
            second_started.wait(10)
        first_finished.set()

    def run_second_writer():
        first_started.wait(10)
        with micros_timestamps(spark):
            second_started.set()
            first_finished.wait(10)
            observed.append(spark.conf.get(key))

    run_together(spark, [run_first_writer, run_second_writer])
    assert (observed, spark.conf.get(key, None)) == (["TIMESTAMP_MICROS"], None)


def test_materialize_job_keeps_result_and_deletes_only_its_own_intermediates(spark):
    existing_df = materialize(spark.range(3))
    intermediate_dirs = []

    def run_job():
        run_together(
            spark,
            [
                lambda: intermediate_dirs.append(
                    get_input_dir(materialize(spark.range(1)))
                )
            ],
        )
        return existing_df.union(existing_df)

    with scratch_scope(spark):
        result_df = materialize_job(spark, run_job)
        assert result_df.count() == 6 and not intermediate_dirs[0].exists()
    assert not get_input_dir(result_df).exists() and existing_df.count() == 3

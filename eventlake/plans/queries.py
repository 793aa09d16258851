"""End-to-end pipeline runs on a dataset folder, each writing to its own scratch warehouse."""

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlake.layers.bronze import RAW_TABLE
from eventlake.layers.replay import BROKER_TIME_REPAIR
from eventlake.plans.pipeline import full_refresh, replay, run_pipeline
from eventlake.plans.summaries import catalog_counts, layer_totals, refresh_report
from eventlake.runtime import scratch_folder
from eventlake.schemas import (
    ORDER_CREATED,
    POSITION_COLUMNS,
    TOPIC_BY_EVENT_TYPE,
    TOPICS,
)
from eventlake.settings import Config, PipelineSettings, Subscription
from eventlake.sources.datasets import read_table, stream_path
from eventlake.sources.folders import FolderSource
from eventlake.tables import Warehouse

TARGET_TOPICS = {"dev": (TOPIC_BY_EVENT_TYPE[ORDER_CREATED],), "prod": TOPICS}


def scratch_settings(
    spark: SparkSession, source: FolderSource | None
) -> PipelineSettings:
    """Return settings for a triggered run over ``source``'s three topics into a new warehouse."""
    warehouse = Warehouse.scratch(spark)
    subscription = Subscription(source, TOPICS) if source else None
    return PipelineSettings(warehouse.location, warehouse.database, subscription)


def medallion_triggered_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all layers once over the broker records and return the totals of each table."""
    settings = scratch_settings(
        spark, FolderSource(stream_path(sf_dir, "broker_records"))
    )
    return layer_totals(run_pipeline(spark, settings).warehouse).filter(
        "result != 'current_status'"
    )


def medallion_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all layers from the stored raw messages, then load new broker records incrementally."""
    settings = scratch_settings(
        spark, FolderSource(stream_path(sf_dir, "broker_records"))
    )
    run1_df = layer_totals(_build_from_raw(spark, sf_dir, settings))
    run2_df = layer_totals(run_pipeline(spark, settings).warehouse)
    runs_df = run1_df.select(lit(1).alias("run_number"), "*").union(
        run2_df.select(lit(2), "*")
    )
    return runs_df.filter("result NOT IN ('silver', 'history')").drop("amount")


def medallion_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all layers from the stored raw messages, then reset and rebuild the derived ones."""
    settings = scratch_settings(spark, None)
    _build_from_raw(spark, sf_dir, settings)
    was_reset = full_refresh(spark, settings)
    return refresh_report(settings.warehouse(spark), was_reset)


def medallion_named_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all layers into a dev and a prod schema, and return the row count of every table."""
    folder = scratch_folder(spark)
    suffix = uuid.uuid4().hex[:12]
    count_dfs = []
    for target, topics in TARGET_TOPICS.items():
        options = {
            "eventlake.catalog": spark.catalog.currentCatalog(),
            "eventlake.database": f"eventlake_{target}_{suffix}",
            "eventlake.location": f"{folder}/{target}",
            "eventlake.source": "parquet",
            "eventlake.source.path": stream_path(sf_dir, "broker_records"),
            "kafka.topic": ",".join(topics),
        }
        run = run_pipeline(spark, PipelineSettings.from_config(Config(options)))
        count_dfs.append(
            catalog_counts(run.warehouse).select(lit(target).alias("target"), "*")
        )
    return reduce(DataFrame.union, count_dfs)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all layers, replay the messages missing only a timestamp, and return their events."""
    settings = replace(scratch_settings(spark, None), quarantine=True)
    _build_from_raw(spark, sf_dir, settings)
    recovered_df = replay(spark, settings, BROKER_TIME_REPAIR)
    fields = recovered_df.drop(
        *POSITION_COLUMNS, "items", "kafka_timestamp", "ingested_at"
    ).columns
    return recovered_df.select(*POSITION_COLUMNS, *fields)


def _build_from_raw(
    spark: SparkSession, sf_dir: str, settings: PipelineSettings
) -> Warehouse:
    settings.warehouse(spark).table(RAW_TABLE).append(
        read_table(spark, sf_dir, "raw_messages")
    )
    return run_pipeline(spark, replace(settings, subscription=None)).warehouse

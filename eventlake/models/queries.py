"""Model training and scoring on the typed events in a dataset directory."""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.models import delivery, unpaid
from eventlake.models.features import order_facts
from eventlake.models.segments import segment_customers
from eventlake.runtime import scratch_folder
from eventlake.sources.datasets import read_table

_log = logging.getLogger(__name__)

# Models train on events before the cutoff and score orders created at or after it.
CUTOFF = datetime(2025, 3, 3, tzinfo=UTC)
REPORT_DAY = date(2025, 3, 31)


def delivery_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the delivery time model, then predict delivery hours for each new order."""
    return _train_and_score(spark, sf_dir, delivery.train, delivery.predict)


def unpaid_order_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the payment risk model, then score each new order."""
    return _train_and_score(spark, sf_dir, unpaid.train, unpaid.predict)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and spend, and assign one of five segments."""
    return segment_customers(read_table(spark, sf_dir, "order_events"), REPORT_DAY)


def _train_and_score(
    spark: SparkSession,
    sf_dir: str,
    train: Callable[[DataFrame, datetime, str], None],
    predict: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    events = read_table(spark, sf_dir, "order_events")
    folder = scratch_folder(spark)
    train(events, CUTOFF, folder)
    _log.info("saved the model in %s", folder)
    return predict(order_facts(events).filter(col("created_at") >= CUTOFF), folder)

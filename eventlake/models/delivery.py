"""Predict delivery time in hours from the data available at order creation."""

import sys
from datetime import datetime
from math import log1p

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit

from eventlake.events import filter_order_events
from eventlake.functions.instants import HOUR, time_between
from eventlake.models.features import fit_and_save, order_facts, score
from eventlake.schemas import ORDER_UPDATED

# Durations above this limit, or below zero, are treated as clock errors.
MAX_HOURS = 720

# Cold-start prediction when the training data has no deliveries.
DEFAULT_HOURS = 72


def delivery_hours(events: DataFrame) -> DataFrame:
    """Return delivered orders with the ``hours`` from creation to the earliest delivery event."""
    deliveries_df = (
        filter_order_events(events, ORDER_UPDATED)
        .filter("new_status = 'delivered'")
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )
    return (
        order_facts(events)
        .join(deliveries_df, "order_id")
        .withColumn("hours", time_between("created_at", "delivered_at", HOUR))
        .filter(col("hours").between(0, MAX_HOURS))
    )


def train(events: DataFrame, cutoff: datetime, folder: str) -> None:
    """Train on events before ``cutoff`` and save the model to ``folder``, which must not exist.

    The model is a ridge regression on log hours, solved in one pass. Delays are multiplicative, so
    fitting the mean in log space approximates the median, which minimizes absolute error.
    """
    history_df = delivery_hours(events.filter(col("event_time") < cutoff))
    regression = LinearRegression(solver="normal", regParam=0.01)
    labeled_df = history_df.withColumn("label", F.log1p("hours"))
    fit_and_save(regression, labeled_df, [log1p(DEFAULT_HOURS)], folder)


def predict(facts: DataFrame, folder: str) -> DataFrame:
    """Return ``predicted_hours`` for ``order_facts`` rows using the model saved in ``folder``."""
    hours = least(greatest(expm1("prediction"), lit(0.0)), lit(sys.float_info.max))
    return score(facts, folder).select(
        "order_id", "created_at", hours.alias("predicted_hours")
    )

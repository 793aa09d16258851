"""Predict, at order creation, the probability that an order is not paid within a day."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlake.events import filter_order_events
from eventlake.functions.instants import DAY, add_duration
from eventlake.models.features import fit_and_save, order_facts, score
from eventlake.schemas import PAYMENT_AUTHORIZED

GRACE_PERIOD = DAY


def payment_outcomes(events: DataFrame) -> DataFrame:
    """Return all orders, flagged ``unpaid`` if no payment was authorized by their deadline."""
    payments_df = (
        filter_order_events(events, PAYMENT_AUTHORIZED)
        .groupBy("order_id")
        .agg(F.min("event_time").alias("paid_at"))
    )
    is_unpaid = col("paid_at").isNull() | (
        col("paid_at") > add_duration("created_at", GRACE_PERIOD)
    )
    return (
        order_facts(events)
        .join(payments_df, "order_id", "left")
        .withColumn("unpaid", is_unpaid)
    )


def train(events: DataFrame, cutoff: datetime, folder: str) -> None:
    """Fit and save a logistic regression on orders with a payment deadline before ``cutoff``."""
    history_df = payment_outcomes(events.filter(col("event_time") < cutoff))
    eligible_df = history_df.filter(col("created_at") < cutoff - GRACE_PERIOD)
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=15, tol=1e-4
    )
    labeled_df = eligible_df.withColumn("label", col("unpaid").cast("double"))
    fit_and_save(regression, labeled_df, [0.0, 1.0], folder)


def predict(facts: DataFrame, folder: str) -> DataFrame:
    """Return ``unpaid_probability`` for ``order_facts`` rows using the model in ``folder``."""
    risk = vector_to_array(col("probability"))[1]
    return score(facts, folder).select(
        "order_id", "created_at", risk.alias("unpaid_probability")
    )

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from eventlake.events import orders
from eventlake.functions.instants import utc_date
from eventlake.functions.money import finite_or_null, money_sum
from eventlake.runtime import materialize

MEASURES = ("recency_days", "order_count", "spend")


def customer_profiles(events: DataFrame, today: date) -> DataFrame:
    """Compute RFM metrics per customer: days since the latest order, order count and spend."""
    return (
        orders(events, "customer_id", finite_or_null("total_amount").alias("amount"))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            datediff(lit(today), utc_date(F.max("created_at"))).alias("recency_days"),
            count("*").alias("order_count"),
            zeroifnull(money_sum("amount")).alias("spend"),
        )
    )


def segment_customers(
    events: DataFrame, today: date, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers into segments by their RFM metrics.

    ``segment`` is assigned by k-means on the log-transformed, standardized metrics. The log
    transform prevents a few very large accounts from forming their own clusters.
    """
    profiles_df = materialize(customer_profiles(events, today))
    log_features = array(*(log1p(greatest(name, lit(0))) for name in MEASURES))
    if not profiles_df.agg(F.min(log_features) != F.max(log_features)).first()[0]:
        # K-means requires at least two distinct points.
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=segments, predictionCol="segment", seed=seed, maxIter=30, tol=0.02
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(features_df)
    return model.transform(features_df).select(*profiles_df.columns, "segment")

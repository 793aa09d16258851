"""Feature engineering for linear models, using only data available at order creation."""

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    floor,
    greatest,
    lit,
    log1p,
    lower,
    trim,
    zeroifnull,
)

from eventlake.events import orders
from eventlake.functions.instants import utc_date, utc_hour_of_day
from eventlake.functions.money import finite_or_null
from eventlake.runtime import materialize

_FEATURES = [
    "region_name",
    "region_and_weekend",
    "weekday",
    "part_of_day",
    "has_amount",
    "log_amount",
    "log_items",
]
_VECTOR_SIZE = 512


def order_facts(events: DataFrame) -> DataFrame:
    """Return one row per order with the columns required by the models."""
    return orders(
        events, "region", "total_amount", array_size("items").alias("item_count")
    )


def _with_features(facts: DataFrame) -> DataFrame:
    """Add the feature columns, substituting defaults for null and invalid values."""
    region = coalesce(lower(trim("region")), lit(""))
    weekday = F.weekday(utc_date("created_at"))
    amount = finite_or_null("total_amount")
    return facts.withColumns(
        {
            "region_name": region,
            "region_and_weekend": concat_ws("/", region, weekday >= 5),
            "weekday": weekday.cast("string"),
            "part_of_day": floor(utc_hour_of_day("created_at") / 3).cast("string"),
            "has_amount": coalesce(amount > 0, lit(False)),
            "log_amount": log1p(greatest(amount, lit(0.0))),
            "log_items": log1p(zeroifnull("item_count")),
        }
    )


def fit_and_save(
    estimator: Predictor, labeled_df: DataFrame, prior_labels: list[float], folder: str
) -> None:
    """Fit ``estimator`` on ``order_facts`` rows with a ``label`` and save it to a new ``folder``.

    Features are hashed into a fixed-size vector, so there is no vocabulary to collect and unseen
    categories need no special handling. Each value in ``prior_labels`` adds a pseudo-observation
    with null features, which keeps the fit well defined with little or no training data.
    """
    prior_df = labeled_df.sparkSession.tvf.explode(lit(prior_labels)).toDF("label")
    training_df = _with_features(labeled_df).select(*_FEATURES, "label")
    # Estimators evaluate their input several times; materialize it to avoid recomputing the joins.
    training_df = materialize(
        training_df.unionByName(prior_df, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_VECTOR_SIZE
    )
    Pipeline(stages=[hasher, estimator]).fit(training_df).save(folder)


def score(facts: DataFrame, folder: str) -> DataFrame:
    """Score ``order_facts`` rows using the model saved in ``folder``."""
    return PipelineModel.load(folder).transform(_with_features(facts))

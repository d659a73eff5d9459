"""Predict the probability that an order ships late, using features available at order entry."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import in_calendar, timestamp
from tallyhouse.functions.text import normalized
from tallyhouse.models.registry import load_model, save_model
from tallyhouse.operators.rows import create_literal_df, union_by_name
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store

MODEL_NAME = "late_shipment"
FEATURES = ("carrier", "country", "month", "log_lead_days")

# Feature hashing keeps the model size fixed, and unseen carriers and countries are ignored instead of raising errors.
HASHED_FEATURES = 4096


def _with_features(headers: DataFrame) -> DataFrame:
    lead_days = "datediff(CAST(required_date AS date), CAST(order_date AS date))"
    features = headers.selectExpr(
        "*",
        "string(ship_via) AS carrier",
        "lower(ship_country) AS country",
        "string(month(order_date)) AS month",
        f"log1p(greatest({lead_days}, 0)) AS log_lead_days",
    )
    return normalized(features, "country").fillna("", ["carrier", "country"])


@scratch_scope()
def train(orders: DataFrame, store: Store) -> None:
    """Fit a logistic regression to order headers labelled with `was_late`, and save it.

    Orders with identical features and label are aggregated into one weighted row, so iteration cost does not depend
    on the order count. A weak prior of one late and one on-time order keeps the fit defined if a class is missing.
    """
    labelled = _with_features(orders).selectExpr(*FEATURES, "double(was_late) AS label")
    examples = labelled.groupBy(*labelled.columns).agg(
        expr("double(count(*)) AS weight")
    )
    prior = create_literal_df(
        orders.sparkSession,
        [(0, 0.01), (1, 0.01)],
        {"label": "double", "weight": "double"},
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(weightCol="weight", regParam=0.002, maxIter=50, tol=1e-4),
    ]
    save_model(
        store,
        MODEL_NAME,
        Pipeline(stages=stages).fit(materialize(union_by_name([examples, prior]))),
    )


def score(headers: DataFrame, store: Store) -> DataFrame:
    """Add `late_probability` to the order headers using the saved model."""
    scored = load_model(store, MODEL_NAME).transform(_with_features(headers))
    return scored.select(
        *headers.columns,
        vector_to_array(col("probability"))[1].alias("late_probability"),
    )


def late_shipment_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_before: str = "2025-01-01",
) -> DataFrame:
    """Train on shipped orders placed before `train_before`, save the model, and score later orders alongside actuals."""
    headers = SourceFolder(spark, source_dir).table("order_headers")
    orders = headers.filter(
        in_calendar("order_date") & in_calendar("required_date")
    ).selectExpr(
        "*", "CAST(shipped_date AS date) > CAST(required_date AS date) AS was_late"
    )
    is_before_cutoff = col("order_date") < timestamp(train_before)
    store = Store.at(spark, target_dir)
    train(orders.filter(is_before_cutoff).filter("was_late IS NOT NULL"), store)
    return score(orders.filter(~is_before_cutoff), store).select(
        "order_id", "was_late", "late_probability"
    )

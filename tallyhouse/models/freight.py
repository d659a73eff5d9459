"""Estimate an order's freight cost from its carrier and size.

The model is a linear regression on log freight, so each carrier acts as a multiplier on a shared rate curve
and a few very expensive outliers do not dominate the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expm1, expr, greatest, least, lit

from tallyhouse.functions.dates import timestamp
from tallyhouse.models.registry import load_model, save_model
from tallyhouse.operators.rows import create_literal_df, union_by_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store

MODEL_NAME = "freight_estimate"

# Linear spline knots, in units shipped. The curve is linear past the last knot, so huge orders extrapolate safely.
UNIT_KNOTS = (0, 10, 30, 100, 300)
SIZE_FEATURES = {
    f"units_over_{knot}": f"greatest(log1p(units) - log1p({knot}), 0)"
    for knot in UNIT_KNOTS
} | {
    "log_lines": "ln(line_count)",
    "log_value": "log1p(goods_value)",
}
CARRIER_BUCKETS = 128

# Upper bound of the freight column, used to cap estimates.
MAX_FREIGHT = 1e8


def build_shipment_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build features for orders that have lines. Returns also incur freight, so absolute values are used."""
    order_sizes = lines.groupBy("order_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(abs(bigint(quantity))) AS units"),
        expr("sum(abs(unit_price * quantity)) AS goods_value"),
    )
    return headers.join(order_sizes, "order_id").selectExpr(
        "order_id",
        "order_date",
        "freight",
        "coalesce(string(ship_via), '') AS carrier",
        *(f"{sql} AS {name}" for name, sql in SIZE_FEATURES.items()),
    )


def train(labelled_shipments: DataFrame, store: Store) -> None:
    """Fit the model to shipments with known freight in one pass using the normal equations, and save it.

    All shipments are used, including those with waived or refunded freight. A synthetic zero-freight row with
    negligible weight keeps the fit defined when the input is empty.
    """
    label_expr = "sign(freight) * log1p(abs(freight)) AS label"
    examples = labelled_shipments.selectExpr(
        "carrier", *SIZE_FEATURES, label_expr, "1D AS weight"
    )
    prior_schema = dict.fromkeys((*SIZE_FEATURES, "label", "weight"), "double")
    prior = create_literal_df(
        labelled_shipments.sparkSession,
        [(*[0] * len(SIZE_FEATURES), 0, 1e-9)],
        prior_schema,
    )
    stages = [
        FeatureHasher(
            inputCols=["carrier"],
            outputCol="carrier_slots",
            numFeatures=CARRIER_BUCKETS,
        ),
        VectorAssembler(
            inputCols=["carrier_slots", *SIZE_FEATURES], outputCol="features"
        ),
        LinearRegression(weightCol="weight", solver="normal", regParam=1e-4),
    ]
    save_model(
        store, MODEL_NAME, Pipeline(stages=stages).fit(union_by_name([examples, prior]))
    )


def score(orders: DataFrame, store: Store) -> DataFrame:
    """Add `estimated_freight` to the output of `build_shipment_features` using the saved model."""
    estimate = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_FREIGHT))
    return (
        load_model(store, MODEL_NAME)
        .transform(orders)
        .select(*orders.columns, estimate.alias("estimated_freight"))
    )


def freight_estimate_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_before: str = "2025-01-01",
) -> DataFrame:
    """Train on orders before `train_before`, save the model, and score later orders and any missing date or freight."""
    source = SourceFolder(spark, source_dir)
    orders = materialize(
        build_shipment_features(
            source.table("order_headers"), source.table("order_details")
        )
    )
    is_training = col("freight").isNotNull() & coalesce(
        col("order_date") < timestamp(train_before), lit(False)
    )
    store = Store.at(spark, target_dir)
    train(orders.filter(is_training), store)
    return score(orders.filter(~is_training), store).select(
        "order_id", "freight", "estimated_freight"
    )

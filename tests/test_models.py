"""Evaluate models on holdout data and check that they handle edge cases and very small inputs."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.models.forecast import daily_sales_forecast
from tallyhouse.models.freight import freight_estimate_model
from tallyhouse.models.lateness import late_shipment_model
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.segments import customer_segments
from tests.awkward import generate_edge_case_tables
from tests.support import run_duckdb_query, header, line, write_source

MODELS = [
    daily_sales_forecast,
    freight_estimate_model,
    late_shipment_model,
    product_recommendations,
    customer_segments,
]


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_late_shipment_model_meets_auc_threshold(spark, source_dir):
    predictions = late_shipment_model(spark, source_dir).collect()
    holdout_filter = "year(order_date) BETWEEN 2025 AND 2030 AND year(required_date) BETWEEN 1990 AND 2030"
    labels_sql = f"SELECT order_id, shipped_date::DATE > required_date::DATE FROM order_headers WHERE {holdout_filter}"
    assert Counter(row[:2] for row in predictions) == Counter(
        run_duckdb_query(source_dir, labels_sql)
    )
    late_scores = [row.late_probability for row in predictions if row.was_late]
    on_time_scores = sorted(
        row.late_probability for row in predictions if row.was_late is False
    )
    concordant_counts = (
        np.searchsorted(on_time_scores, late_scores, "left")
        + np.searchsorted(on_time_scores, late_scores, "right")
    ) / 2
    assert concordant_counts.mean() / len(on_time_scores) >= 0.83


def test_freight_model_halves_median_baseline_error(spark, source_dir):
    from_clause = "FROM order_headers SEMI JOIN order_details USING (order_id)"
    train_filter = "freight IS NOT NULL AND order_date < '2025-01-01'"
    ((median,),) = run_duckdb_query(
        source_dir, f"SELECT median(freight) {from_clause} WHERE {train_filter}"
    )
    predictions = freight_estimate_model(spark, source_dir).collect()
    holdout_rows = run_duckdb_query(
        source_dir,
        f"SELECT order_id, freight {from_clause} WHERE ({train_filter}) IS NOT TRUE",
    )
    assert Counter(row[:2] for row in predictions) == Counter(holdout_rows)
    labeled_rows = [row for row in predictions if row.freight is not None]
    error = sum(abs(float(row.freight) - row.estimated_freight) for row in labeled_rows)
    assert error <= sum(abs(row.freight - median) for row in labeled_rows) / 2


def test_forecast_outperforms_recent_mean_baseline(spark, large_sample_dir):
    totals = dict(
        run_duckdb_query(
            large_sample_dir, "SELECT full_date, net_sales FROM dash_daily_sales"
        )
    )
    actual = defaultdict(Decimal)
    forecast = defaultdict(float)
    rows = daily_sales_forecast(spark, large_sample_dir).collect()
    for row in rows:
        actual[row.full_date] += row.actual_net
        forecast[row.full_date] += row.forecast_net
    assert len(rows) == 28 * len({row.category_id for row in rows})
    assert actual == {
        day: net for day, net in totals.items() if (max(totals) - day).days < 28
    }
    recent_mean = (
        sum(net for day, net in totals.items() if 28 <= (max(totals) - day).days < 56)
        / 28
    )
    error = sum(abs(float(net) - forecast[day]) for day, net in actual.items())
    assert error <= 0.7 * float(sum(abs(net - recent_mean) for net in actual.values()))


def test_customer_clusters_are_compact_and_converged(spark, source_dir):
    rows = customer_segments(spark, source_dir).collect()
    rfm_sql = """SELECT customer_id, max(max(full_date)) OVER () - max(full_date), count(DISTINCT order_id), sum(net)
                  FROM sold_lines WHERE customer_id <> '' AND full_date IS NOT NULL GROUP BY customer_id"""
    assert Counter(row[:4] for row in rows) == Counter(
        run_duckdb_query(source_dir, rfm_sql)
    )
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95


def test_recommendations_outperform_popularity_baseline(spark, source_dir):
    purchases_sql = """SELECT customer_id, product_id, order_date < '2025-07-01' FROM sold_lines
                   WHERE quantity > 0 AND customer_id <> '' AND order_date IS NOT NULL"""
    purchases = run_duckdb_query(source_dir, purchases_sql)
    holdout_pairs = {
        (customer, item) for customer, item, is_train in purchases if not is_train
    }
    popularity = Counter(item for _, item, is_train in purchases if is_train)
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, source_dir).collect()):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) == {
        customer for customer, _, is_train in purchases if is_train
    }
    for rows in recommendations.values():
        assert [row.suggestion_rank for row in rows] == list(range(1, 11))
        assert (
            len({row.product_id for row in rows if row.product_id in popularity}) == 10
        )
        assert all(
            current_row.score >= next_row.score
            for current_row, next_row in zip(rows, rows[1:])
        )
    hits = sum(
        (row.customer_id, row.product_id) in holdout_pairs
        for rows in recommendations.values()
        for row in rows
    )
    assert hits >= 1.3 * sum(
        (customer, item) in holdout_pairs
        for item, _ in popularity.most_common(10)
        for customer in recommendations
    )


@pytest.mark.parametrize("model", [freight_estimate_model, late_shipment_model])
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, model):
    tables = generate_edge_case_tables(seed=1)
    altered_headers = [
        (
            row | {"freight": Decimal(777), "shipped_date": datetime(2029, 1, 1)}
            if (row["order_date"] or datetime.max).year >= 2025
            else row
        )
        for row in tables["order_headers"]
    ]
    scores = [
        {
            row[0]: row[2]
            for row in model(
                spark, write_source(tmp_path / name, **(tables | overrides))
            ).collect()
        }
        for name, overrides in (
            ("given", {}),
            ("altered", {"order_headers": altered_headers}),
        )
    ]
    assert scores[0] and scores[0] == pytest.approx(scores[1])


# A single order for which every model produces output.
ORDER = header(100, required_date=datetime(2025, 3, 18))
ORDER_LINE = line(100, 1)
EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize(
    "orders",
    [[ORDER, *EDGE_CASE_TABLES["order_headers"]], [ORDER], []],
    ids=["awkward", "one", "none"],
)
def test_predictions_are_finite_for_edge_case_and_small_inputs(
    spark, tmp_path, model, orders
):
    tables = EDGE_CASE_TABLES | {
        "order_headers": orders,
        "order_details": [ORDER_LINE, *EDGE_CASE_TABLES["order_details"]],
    }
    rows = model(spark, write_source(tmp_path, **tables)).collect()
    assert bool(rows) == bool(orders)
    assert all(math.isfinite(row[-1]) for row in rows)

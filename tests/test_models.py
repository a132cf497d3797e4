"""Test that the models beat their baselines on holdout orders without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tallystar.models import demand, lateness, recommendations, segments
from tallystar.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import header, line, values
from tests.sql_check import run_reference_query


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def purchases(source):
    """Return pre-cutoff products by customer and post-cutoff (customer, product) pairs."""
    history, holdout = defaultdict(set), set()
    for customer, product, is_before_cutoff in run_reference_query(
        "models", "purchases_around_cutoff", source
    ):
        if is_before_cutoff:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    return history, holdout


def test_forecast_beats_prior_year_baseline(spark, sample, target):
    forecast = demand.forecast_subcategory_demand(spark, sample, target).collect()
    prior_year_means = dict(
        run_reference_query("models", "mean_monthly_lines_before_cutoff", sample)
    )
    assert Counter(row.subcategory_id for row in forecast) == dict.fromkeys(
        prior_year_means, 12
    )
    model_error = sum(abs(row.forecast_lines - row.actual_lines) for row in forecast)
    baseline_error = sum(
        abs(prior_year_means[row.subcategory_id] - row.actual_lines) for row in forecast
    )
    assert model_error < 0.9 * baseline_error
    metrics = Warehouse(spark, target).read(demand.FORECAST_QUALITY).first()
    assert tuple(metrics) == pytest.approx((model_error, baseline_error))


def test_constant_demand_yields_flat_forecast_with_short_history(spark, source_of):
    source = source_of(
        order_header=[header(month, f"2020-0{month}-15") for month in (4, 5, 6, 7)],
        order_detail=[line(i, 4 + i % 4) for i in range(4000)],
        sales_product=[{"product_id": 1, "subcategory_id": 1}],
    )
    forecast_df = demand.forecast_subcategory_demand(spark, source)
    assert values(forecast_df, "forecast_lines") == pytest.approx([1000] * 12)
    assert values(forecast_df, "actual_lines") == [0] * 11 + [1000]


def test_segments_are_compact_and_deterministic(spark, data_dir, target, configure):
    source = str(data_dir / "sf0.01")
    actual = values(segments.segment_customers(spark, source, target))
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in actual], dtype=float), 0)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 0.45 * (points**2).sum()

    model_df = Warehouse(spark, target).read(segments.SEGMENT_MODEL)
    model = {row.feature: row for row in model_df.collect()}
    assert [model[name].mean for name in segments.FEATURES] == pytest.approx(
        log_features.mean(0)
    )
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert values(segments.segment_customers(spark, source)) == actual


def test_identical_customers_share_one_segment(spark, source_of):
    source = source_of(
        order_header=[header(i, customer_id=i, sub_total=-3) for i in range(7)]
    )
    assert (
        values(segments.segment_customers(spark, source), "segment_number") == [0] * 7
    )


def test_recommendations_beat_popularity_baseline(spark, sample, target):
    history, holdout = purchases(sample)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
    }
    recommendations_df = recommendations.recommend_products(spark, sample, target)
    recommended = set(values(recommendations_df, "customer_id", "product_id"))
    assert len(recommended) == len(baseline) and len(recommended & holdout) > len(
        baseline & holdout
    )
    metrics_df = Warehouse(spark, target).read(recommendations.RECOMMENDER_QUALITY)
    assert values(metrics_df) == [(len(recommended & holdout), len(baseline & holdout))]


def test_rare_co_purchase_outranks_thousands_of_more_popular_products(spark, source_of):
    purchased = [
        (customer, product) for customer in range(5) for product in range(2100)
    ]
    purchased += [(10, 5000), (10, 5001), (11, 5000)]
    source = source_of(
        order_header=[header(customer, customer_id=customer) for customer in range(12)],
        order_detail=[
            line(i, order, product_id=p) for i, (order, p) in enumerate(purchased)
        ],
    )
    recommendations_df = recommendations.recommend_products(spark, source, size=1)
    assert values(recommendations_df.filter("customer_id = 11"), "product_id") == [5001]


def test_recommendation_scores_use_full_history_and_all_co_purchases(
    spark, source_of, monkeypatch
):
    interactions = np.random.default_rng(0).random((30, 70)) < 0.4
    source = source_of(
        order_header=[header(customer, customer_id=customer) for customer in range(30)],
        order_detail=[
            line(i, order, product_id=p)
            for i, (order, p) in enumerate(np.argwhere(interactions).tolist())
        ],
    )
    buyer_counts = interactions.sum(axis=0)
    norms = np.sqrt(buyer_counts + 20)
    scores = (
        interactions
        @ np.rint(
            interactions.T.astype(int) @ interactions / np.outer(norms, norms) * 1e9
        )
        / 1e9
    )
    expected = []
    for customer, score in enumerate(scores):
        ranked = sorted(
            np.flatnonzero(~interactions[customer]),
            key=lambda p: (-score[p], -buyer_counts[p], p),
        )
        expected += [
            (customer, rank, p, score[p]) for rank, p in enumerate(ranked[:10], 1)
        ]
    assert values(recommendations.recommend_products(spark, source)) == expected

    monkeypatch.setattr(recommendations, "_PURCHASES_PER_CHUNK", 300)
    monkeypatch.setattr(recommendations, "_PARTNERS_PER_BLOCK", 32)
    assert values(recommendations.recommend_products(spark, source)) == expected


@pytest.mark.parametrize("purchases", [10**6, 10**7, 10**9])
def test_model_replication_is_bounded_by_purchase_count(purchases):
    num_weights, num_cores = 2_000_000, 12
    num_chunks = recommendations._choose_chunk_count(purchases, num_weights, num_cores)
    assert (
        num_chunks >= num_cores
        and num_chunks * num_weights <= purchases + num_cores * num_weights
    )


def test_every_customer_gets_available_recommendations_up_to_limit(spark, source_of):
    source = source_of(**generate_edge_case_tables(seed=8))
    history, _ = purchases(source)
    catalog = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for customer, *rec in values(
        recommendations.recommend_products(spark, source, size=3)
    ):
        recs_by_customer[customer].append(rec)
    for customer, purchased in history.items():
        ranks, products, scores = (
            [rec[i] for rec in recs_by_customer[customer]] for i in range(3)
        )
        assert ranks == list(range(1, min(3, len(catalog - purchased)) + 1))
        assert len(set(products) & (catalog - purchased)) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_late_shipment_model_meets_auc_threshold_and_is_calibrated(
    spark, sample, target
):
    predictions = lateness.predict_late_shipment(spark, sample, target).collect()
    late_probs, on_time_probs = (
        np.array([row.late_probability for row in predictions if row.is_late is label])
        for label in (True, False)
    )
    auc = (late_probs[:, None] > on_time_probs).mean()
    assert auc >= 0.75
    labelled_probs = np.append(late_probs, on_time_probs)
    assert labelled_probs.mean() == pytest.approx(
        len(late_probs) / len(labelled_probs), abs=0.05
    )
    metrics = Warehouse(spark, target).read(lateness.LATENESS_QUALITY).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    "job, outcome",
    [
        (demand.forecast_subcategory_demand, "actual_lines"),
        (recommendations.recommend_products, ""),
        (lateness.predict_late_shipment, "is_late"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, source_of, job, outcome
):
    tables = generate_edge_case_tables(seed=9)
    expected = values(job(spark, source_of(**tables)).drop(outcome))
    holdout_orders = [
        row
        for row in tables["order_header"]
        if row["order_date"] >= datetime(2020, 7, 1)
    ]
    for order in holdout_orders:
        order.update(ship_date="2040-01-01", status=3, revision_number=9)
        for row in tables["order_detail"]:
            if row["sales_order_id"] == order["sales_order_id"]:
                row["product_id"] = 2
    assert (
        expected and values(job(spark, source_of(**tables)).drop(outcome)) == expected
    )

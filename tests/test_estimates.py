"""Tests comparing sketches with exact results, and models with baselines on held-out data."""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.made_up import write_inputs
from tests.support import (
    bag,
    get_documented_columns,
    fetch_duckdb_rows,
    create_stored_df,
)
from tillhouse.analytics import sketches
from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.learning import (
    baskets,
    cancellations,
    forecast,
    recommendations,
    segments,
)
from tillhouse.learning.fits import load_latest_model
from tillhouse.sql import ORDER_LINES, current, query

APPROXIMATE_QUERIES = [
    sketches.approx_hot_keys,
    sketches.approx_distinct_buyers,
    sketches.approx_order_quantiles,
    segments.customer_segments,
    recommendations.product_recommendations,
    forecast.demand_forecast,
    cancellations.cancellation_risk,
]


@pytest.fixture(params=["larger_sample", "hostile"])
def source(request):
    return request.getfixturevalue(request.param)


def query_current_orders(input_dir, select_sql):
    return fetch_duckdb_rows(input_dir, query(select_sql, current(ORDERS)))


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def copy_with_future_overrides(input_dir, output_dir, cutoff, **overrides):
    """Copy the sales feeds, applying ``overrides`` to orders with no row dated before ``cutoff``."""
    orders = pq.read_table(f"{input_dir}/{ORDERS.feed_name}.parquet")
    past_orders = orders.filter(
        pc.field("order_timestamp") < datetime.combine(cutoff, time.min)
    )
    past_ids = set(past_orders["order_id"].to_pylist())
    rows = [
        row if row["order_id"] in past_ids else {**row, **overrides}
        for row in orders.to_pylist()
    ]
    items = pq.read_table(f"{input_dir}/{ORDER_ITEMS.feed_name}.parquet").to_pylist()
    return write_inputs(
        output_dir, {ORDERS.feed_name: rows, ORDER_ITEMS.feed_name: items}
    )


@pytest.mark.parametrize("job", APPROXIMATE_QUERIES, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_documented_schema(spark, empty, job):
    result_df = job(spark, empty)
    assert result_df.isEmpty()
    assert result_df.dtypes == get_documented_columns(job)


def test_approx_hot_keys_finds_all_heavy_hitters_and_no_rare_keys(spark, source):
    estimates = {
        row[:2]: row[2:] for row in sketches.approx_hot_keys(spark, source).collect()
    }
    key_columns = {
        ORDERS: ("customer_id", "store_id"),
        ORDER_ITEMS: ("order_id", "product_id"),
    }
    for feed, column in [
        (entity.feed_name, column)
        for entity in key_columns
        for column in key_columns[entity]
    ]:
        select_sql = (
            f"SELECT {column}, count(*) FROM {feed} WHERE {column} NOTNULL GROUP BY 1"
        )
        counts = fetch_duckdb_rows(source, select_sql)
        total = sum(count for _, count in counts)
        for value, count in counts:
            estimate = estimates.pop((column, value), None)
            if estimate is None:
                assert count < 0.01 * total
            else:
                assert count >= 0.005 * total
                assert estimate == (
                    pytest.approx(count, abs=math.ceil(0.005 * total)),
                    total,
                )
    assert not estimates


def test_approx_distinct_buyers_within_five_percent_at_every_cube_level(spark, source):
    exact = query_current_orders(
        source,
        """SELECT store_id, strftime(order_timestamp, '%Y-%m') AS month, count(*),
                count(DISTINCT customer_id)
            FROM current_orders WHERE customer_id + store_id NOTNULL AND order_timestamp NOTNULL
            GROUP BY CUBE (store_id, month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_distinct_buyers(spark, source).collect()
    }
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


def test_approx_quantiles_within_rank_tolerance(spark, source):
    select_sql = """SELECT store_id, list_sort(list(total_amount)) FROM current_orders
        WHERE total_amount NOTNULL GROUP BY store_id"""
    amounts_by_store = dict(query_current_orders(source, select_sql))
    for store_id, count, *quantiles in sketches.approx_order_quantiles(
        spark, source
    ).collect():
        sorted_amounts = amounts_by_store.pop(store_id)
        tolerance = int(0.005 * count) + 1
        assert count == len(sorted_amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank = math.ceil(probability * count) - 1
            assert (
                estimate
                in sorted_amounts[max(rank - tolerance, 0) : rank + tolerance + 1]
            )
    assert not amounts_by_store


def test_frequent_itemsets_respect_size_limit_for_large_identical_baskets(either):
    rows = [(order, product) for order in range(5) for product in range(12)] + [
        (9, 50),
        (None, 1),
    ]
    items_df = create_stored_df(either, "order_id bigint, product_id bigint", rows * 2)
    itemsets = [
        s for size in (1, 2, 3, 4) for s in combinations(map(str, range(12)), size)
    ]
    assert bag(baskets.mine_frequent_itemsets(items_df)) == bag(
        (",".join(s), len(s), 5, 5 / 6) for s in itemsets
    )


def test_segments_have_lower_inertia_than_spend_quintiles(
    spark, larger_sample, tmp_path
):
    result_df = segments.customer_segments(spark, larger_sample, str(tmp_path))
    assert bag(result_df, "customer_id", *segments.RFM_FEATURES) == bag(
        query_current_orders(
            larger_sample,
            """SELECT customer_id,
                    max(max(order_timestamp::DATE)) OVER () - max(order_timestamp::DATE),
                    count(*), coalesce(sum(total_amount), 0)
                FROM current_orders
                WHERE customer_id NOTNULL AND order_timestamp NOTNULL GROUP BY 1""",
        )
    )
    customers = result_df.orderBy("spend", "customer_id").toPandas()
    log_features = np.log1p(
        customers[list(segments.RFM_FEATURES)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean().to_numpy()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert set(customers.segment) == set(range(5))
    assert (nearest_centroid == customers.segment).mean() >= 0.9
    assert compute_inertia(customers.segment) <= 0.85 * compute_inertia(
        np.arange(len(scaled_features)) * 5 // len(scaled_features)
    )
    predictions_df = load_latest_model(spark, f"{tmp_path}/model").transform(
        result_df.drop("segment")
    )
    assert bag(predictions_df, *result_df.columns) == bag(result_df)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, source
):
    purchases_sql = """SELECT customer_id, product_id, min(order_timestamp) < '2026-09-01' FROM lines
        WHERE customer_id + product_id NOTNULL AND order_timestamp NOTNULL GROUP BY ALL"""
    rows = fetch_duckdb_rows(source, query(purchases_sql, ORDER_LINES))
    purchases = pd.DataFrame(rows, columns=["by", "what", "past"])
    history_by_customer = (
        purchases[purchases.past].groupby("by").what.agg(set).to_dict()
    )
    holdout_pairs = set(
        purchases[~purchases.past][["by", "what"]].itertuples(index=False, name=None)
    )
    buyer_counts = purchases[purchases.past].what.value_counts()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    all_recs = recommendations.product_recommendations(spark, source).toPandas()
    recs_by_customer = dict(
        list(all_recs.sort_values("rec_rank").groupby("customer_id"))
    )
    model_hits = baseline_hits = 0
    for customer, purchased in history_by_customer.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        recs = recs_by_customer.pop(customer, all_recs[:0])
        assert list(recs.rec_rank) == list(range(1, min(10, len(candidates)) + 1))
        assert recs.product_id.is_unique and set(recs.product_id) <= set(candidates)
        assert recs.score.is_monotonic_decreasing and np.isfinite(recs.score).all()
        model_hits += sum(
            (customer, product) in holdout_pairs for product in recs.product_id
        )
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in candidates[:10]
        )
    assert not recs_by_customer
    assert model_hits > baseline_hits or len(history_by_customer) < 500


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, source, tmp_path
):
    result_df = forecast.demand_forecast(spark, source)
    assert bag(result_df.drop("forecast_orders")) == bag(
        query_current_orders(
            source,
            """SELECT store_id, DATE '2026-10-03' + n::INTEGER AS day,
                    count(*) FILTER (order_timestamp::DATE = day),
                    count(*) FILTER (order_timestamp::DATE = DATE '2026-09-26' + n::INTEGER % 7)
                FROM current_orders, range(28) days(n) WHERE store_id NOTNULL
                GROUP BY store_id, n HAVING min(order_timestamp) < '2026-10-03'""",
        )
    )
    predictions = result_df.toPandas()
    residuals = predictions[["forecast_orders", "baseline_orders"]].sub(
        predictions.actual_orders, axis=0
    )
    sse = (residuals**2).sum()
    assert (predictions.forecast_orders >= 0).all() and np.isfinite(
        predictions.forecast_orders
    ).all()
    assert (
        sse.forecast_orders <= 0.85 * sse.baseline_orders
        or predictions.actual_orders.sum() < 500
    )

    modified_dir = copy_with_future_overrides(
        source, tmp_path, date(2026, 10, 3), store_id=1
    )
    columns = ["store_id", "order_date", "forecast_orders"]
    assert bag(forecast.demand_forecast(spark, modified_dir), *columns) == bag(
        result_df, *columns
    )


def test_forecast_uses_three_year_old_orders(spark):
    start = datetime(2026, 10, 3)
    schema = "store_id long, order_timestamp timestamp_ntz, total_amount long"

    def run_forecast(ages_in_days):
        orders = [(1, start - timedelta(age), None) for age in ages_in_days]
        orders_df = create_stored_df(spark, schema, orders)
        return (
            forecast.forecast_orders(orders_df, start.date(), 1).first().forecast_orders
        )

    order_ages = [*range(1, 3 * 365)]
    assert run_forecast(order_ages) == pytest.approx(1)
    assert run_forecast(order_ages + order_ages[-365:]) < 0.99


def test_cancellation_risk_beats_payment_method_baseline_without_label_leakage(
    spark, larger_sample, tmp_path
):
    select_sql = """SELECT order_id, coalesce(lower(trim(c.order_status)) = 'cancelled', false),
            f.payment_method, f.order_timestamp >= '2026-08-01'
        FROM current_orders c JOIN (FROM order_changes WHERE op <> 'D') f USING (order_id)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY f.change_seq) = 1
            AND f.order_timestamp NOTNULL"""
    rows = query_current_orders(larger_sample, select_sql)
    orders = pd.DataFrame(rows, columns=["order_id", "label", "method", "new"])
    train = orders[~orders.new]
    holdout = orders[orders.new]
    baseline_scores = holdout.method.map(train.groupby("method").label.mean()).fillna(
        train.label.mean()
    )

    result_df = cancellations.cancellation_risk(
        spark, larger_sample, target=str(tmp_path / "out")
    )
    scored = holdout.merge(result_df.toPandas(), "outer", on="order_id")
    assert (scored.cancelled == scored.label).all() and scored.risk.between(0, 1).all()
    model_auc = area_under_roc(scored.label.to_numpy(), scored.risk)
    baseline_auc = area_under_roc(holdout.label.to_numpy(), baseline_scores)
    assert model_auc > baseline_auc
    metrics = spark.read.parquet(f"{tmp_path}/out/evaluation/v1-*").first()
    assert (metrics.model, metrics.baseline) == pytest.approx((model_auc, baseline_auc))
    assert load_latest_model(spark, f"{tmp_path}/out/model").stages

    cutoff = date(2026, 8, 1)
    modified_dir = copy_with_future_overrides(
        larger_sample, tmp_path / "in", cutoff, order_status="Cancelled"
    )
    rescored_df = cancellations.cancellation_risk(spark, modified_dir)
    assert bag(rescored_df, "order_id", "risk") == bag(result_df, "order_id", "risk")


def test_models_score_edge_case_rows_and_can_be_retrained(spark, hostile, tmp_path):
    for _ in range(2):
        scored_df = cancellations.cancellation_risk(
            spark, hostile, target=f"{tmp_path}/risk"
        )
        risk_scores = scored_df.toPandas().risk
        assert len(risk_scores) and risk_scores.between(0, 1).all()
        customers = segments.customer_segments(
            spark, hostile, f"{tmp_path}/segments"
        ).toPandas()
        assert set(customers.segment) <= set(range(5))
    assert len(list(tmp_path.glob("*/model/2.saved"))) == 2

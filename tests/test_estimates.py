"""Validate sketches against exact counts and evaluate models on held-out data."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests import awkward_shop
from tests.support import assert_matches_sql, run_sql, values, view, write_history
from tillhouse.models import catalogue, demand, propensity, recommendations, segments
from tillhouse.plans import replays, replays_sql
from tillhouse.plans.shared_sql import (
    DISPLAYS_CTE,
    TIMED_ORDERS_CTE,
    VIEWS_CTE,
    date_from_ms,
    parse_id,
    parse_timestamp_ms,
)
from tillhouse.reports import buyers_sql, sketches
from tillhouse.reports.journeys_sql import IMPRESSIONS_CTES

CUTOFF_MS = awkward_shop.MIDNIGHT_MS
APPROXIMATE_PLANS = [
    sketches.approx_visitors,
    sketches.approx_audience_overlap,
    sketches.approx_dwell_quantiles,
    replays.hot_skus,
    propensity.click_model,
    propensity.payment_model,
    recommendations.recommend_skus,
    segments.buyer_clusters,
    demand.demand_forecast,
    catalogue.sku_category_model,
    catalogue.sku_pagerank,
    catalogue.sku_communities,
    catalogue.similar_skus,
]


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def result(plan, spark, data_dir):
    return plan(spark, data_dir).toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("plan", APPROXIMATE_PLANS, ids=lambda plan: plan.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    views = sql_to_pandas(
        f"WITH {VIEWS_CTE} SELECT dt, coalesce(ch, '-') AS ch, mid FROM views", data_dir
    )
    estimates = result(sketches.approx_visitors, spark, data_dir).fillna({"ch": "-"})
    assert len(estimates) == len(views.groupby(["dt", "ch"]))
    for row in estimates.itertuples():
        views_to_date = views[(views.ch == row.ch) & (views.dt <= row.dt)]
        daily_views = views_to_date[views_to_date.dt == row.dt]
        assert row.pv_ct == len(daily_views)
        assert row.daily_devices == pytest.approx(daily_views.mid.nunique(), rel=0.05)
        assert row.devices_to_date == pytest.approx(
            views_to_date.mid.nunique(), rel=0.05
        )


def test_audience_overlap_is_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    audiences = {1: range(60_000), 2: range(40_000, 90_000), 3: range(3), 4: [""]}
    clicks = [(sku, str(mid)) for sku, mids in audiences.items() for mid in mids]
    clicks += [(5, "x"), (1, None)]
    history_dir = write_history(
        tmp_path,
        page_log=[
            view(0, None, mid, page_id="good_detail", item=str(sku))
            for sku, mid in clicks
        ],
        sku_info=[{"id": sku, "category3_id": sku} for sku in audiences] + [{"id": 5}],
    )
    estimates = values(sketches.approx_audience_overlap(spark, history_dir))
    assert [row[:2] for row in estimates] == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
        (3, 4),
    ]
    for a, b, union_size, intersection_size in estimates:
        audience_a = set(audiences[a])
        audience_b = set(audiences[b])
        exact = (len(audience_a | audience_b), len(audience_a & audience_b))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.05 * exact[0]
        )


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dwell_times = sql_to_pandas(
        f"""SELECT {date_from_ms("ts")} AS dt, coalesce(page.page_id, '-') AS page_id,
                   list(page.during_time ORDER BY page.during_time) AS ms
            FROM page_log WHERE ts IS NOT NULL AND page.during_time >= 0 GROUP BY 1, 2""",
        data_dir,
    )
    estimates = result(sketches.approx_dwell_quantiles, spark, data_dir).fillna(
        {"page_id": "-"}
    )
    for row in estimates.merge(dwell_times, "outer").itertuples():
        assert row.view_ct == len(row.ms)
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            ranks = np.flatnonzero(row.ms == estimate) + 1
            assert (
                np.abs(ranks - quantile * row.view_ct).min() <= 0.005 * row.view_ct + 1
            )


def test_hot_skus_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    exact = sql_to_pandas(
        f"""WITH {DISPLAYS_CTE}
            SELECT {date_from_ms("ts")} AS dt, {parse_id("item")} AS sku_id, count(*) AS n,
                   (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS whole
            FROM displays WHERE item_type = 'sku_id' AND sku_id NOTNULL AND ts NOTNULL
            GROUP BY 1, 2""",
        data_dir,
    )
    joined = exact.merge(
        result(replays.hot_skus, spark, data_dir), "outer", validate="1:1"
    )
    reported = joined[joined.display_ct.notna()]
    assert joined[joined.n >= 0.005 * joined.whole].display_ct.notna().all()
    assert (reported.n >= 0.004 * reported.whole).all() and (
        reported.day_ct == reported.whole
    ).all()
    assert ((reported.display_ct - reported.n).abs() <= 0.001 * reported.whole).all()


def test_hot_skus_is_accurate_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    displayed_skus = [1] * 66_000 + [2] * 1_000 + [3] * 799 + list(range(10, 132_211))
    pages = [
        view(seq, CUTOFF_MS)
        | {"displays": [{"item": str(n), "item_type": "sku_id"} for n in skus]}
        for seq, skus in enumerate(
            np.random.default_rng(1).permutation(displayed_skus).reshape(-1, 100)
        )
    ]
    estimates = values(
        replays.hot_skus(spark, write_history(tmp_path, page_log=pages)).drop("dt")
    )
    assert [sku for sku, *_ in estimates] == [1, 2]
    np.testing.assert_allclose(
        estimates, [(1, 66_000, 200_000), (2, 1_000, 200_000)], atol=200
    )


def test_click_model_scores_every_holdout_impression(spark, data_dir, large_dir):
    scored_df = propensity.click_model(spark, data_dir)
    holdout_sql = f"""WITH {IMPRESSIONS_CTES}
        SELECT seq, slot, sku_id, clicked FROM impressions WHERE ts >= {CUTOFF_MS}"""
    assert_matches_sql(scored_df.drop("probability"), holdout_sql, data_dir)
    predictions = scored_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    if data_dir == large_dir:
        assert roc_auc(predictions.clicked, predictions.probability) > 0.68
        assert predictions.probability.mean() == pytest.approx(
            predictions.clicked.mean(), abs=0.02
        )


def test_payment_model_scores_every_holdout_order(spark, data_dir, large_dir):
    scored_df = propensity.payment_model(spark, data_dir)
    holdout_sql = f"""WITH {TIMED_ORDERS_CTE}
        SELECT id AS order_id,
               id NOT IN (SELECT order_id FROM ({replays_sql.UNPAID_ORDERS})) AS paid
        FROM timed_orders WHERE ts >= {CUTOFF_MS}"""
    assert_matches_sql(scored_df.drop("probability"), holdout_sql, data_dir)
    predictions = scored_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    if data_dir == large_dir:
        assert roc_auc(predictions.paid, predictions.probability) > 0.67
        assert predictions.probability.mean() == pytest.approx(
            predictions.paid.mean(), abs=0.03
        )


def test_payment_model_has_no_leakage_from_holdout_payments(
    spark, awkward_dir, tmp_path
):
    tables = awkward_shop.tables()
    cutoff = awkward_shop.format_timestamp(CUTOFF_MS)
    holdout_ids = {
        order["id"]
        for order in tables["order_info"]
        if (order["create_time"] or "") >= cutoff
    }
    tables["payment_info"] = [
        p for p in tables["payment_info"] if p["order_id"] not in holdout_ids
    ]
    with_payments, without_payments = (
        values(propensity.payment_model(spark, history_dir), "order_id", "probability")
        for history_dir in (awkward_dir, write_history(tmp_path, **tables))
    )
    np.testing.assert_allclose(with_payments, without_payments, atol=1e-6)


def test_payment_model_trains_on_orders_just_before_cutoff(spark, tmp_path):
    training_rows = [
        {"id": n, "order_id": n, "create_time": "2024-02-26 23:59:00"}
        for n in range(50)
    ]
    orders = [*training_rows, {"id": 99, "create_time": "2024-02-27 12:00:00"}]
    history_dir = write_history(tmp_path, order_info=orders, payment_info=training_rows)
    assert values(propensity.payment_model(spark, history_dir), "probability")[0] > 0.9


def test_click_model_distinguishes_deep_positions_and_individual_skus(spark, tmp_path):
    def make_view_with_displays(seq, ts, *sku_positions):
        displays = [
            {"item": str(x), "item_type": "sku_id", "display_order": n}
            for x, n in sku_positions
        ]
        return view(seq, ts, mid=str(seq)) | {"displays": displays}

    pages = [make_view_with_displays(-1, CUTOFF_MS, (3, 100), (3, 150), (1, 1), (2, 1))]
    for n in range(100):
        pages.append(
            make_view_with_displays(
                n, 0, (1_000 + n, 100), (2_000 + n, 150), (1, 1), (2, 1)
            )
        )
        for seq, sku in ((1_000 + n, 1_000 + n), (2_000 + n, 1)):
            pages.append(view(seq, 1, str(n), page_id="good_detail", item=str(sku)))
    scored_df = propensity.click_model(spark, write_history(tmp_path, page_log=pages))
    prob_by_slot = dict(values(scored_df, "slot", "probability"))
    assert (
        prob_by_slot[1] > prob_by_slot[2] + 0.3
        and prob_by_slot[3] > prob_by_slot[4] + 0.3
    )


@pytest.mark.parametrize("history", ["awkward_dir", "sample_dir", "large_dir"])
def test_recommendations_exclude_seen_skus_and_beat_popularity_baseline(
    spark, request, history
):
    data_dir = request.getfixturevalue(history)
    interactions = sql_to_pandas(
        f"""SELECT DISTINCT user_id, sku_id, ts >= {CUTOFF_MS} AS later FROM (
                SELECT {parse_id("common.uid")} AS user_id, {parse_id("page.item")} AS sku_id, ts
                FROM page_log WHERE page.page_id = 'good_detail'
                UNION ALL SELECT user_id, sku_id, {parse_timestamp_ms("create_time")}
                FROM sku_action WHERE topic IN ('favor', 'cart'))
            WHERE user_id NOTNULL AND ts NOTNULL AND sku_id IN (SELECT id FROM sku_info)""",
        data_dir,
    )
    training = interactions[~interactions.later]
    holdout = set(
        zip(
            interactions[interactions.later].user_id,
            interactions[interactions.later].sku_id,
        )
    )
    user_counts = Counter(training.sku_id)
    popular_skus = sorted(user_counts, key=lambda sku: (-user_counts[sku], sku))
    recs = result(recommendations.recommend_skus, spark, data_dir).sort_values("place")
    recs_by_user = dict(list(recs.groupby("user_id")))

    hits = baseline_hits = 0
    for user, seen in training.groupby("user_id").sku_id.agg(set).items():
        baseline = [sku for sku in popular_skus[: len(seen) + 10] if sku not in seen][
            :10
        ]
        user_recs = recs_by_user.pop(user, recs[:0])
        assert list(user_recs.place) == list(range(1, len(baseline) + 1))
        assert user_recs.sku_id.is_unique and user_recs.score.is_monotonic_decreasing
        assert all(sku in user_counts and sku not in seen for sku in user_recs.sku_id)
        hits += sum((user, sku) in holdout for sku in user_recs.sku_id)
        baseline_hits += sum((user, sku) in holdout for sku in baseline)
    assert not recs_by_user
    assert history == "awkward_dir" or hits > 1.2 * baseline_hits


def test_buyer_clusters_are_compact_and_centroids_are_saved(spark, large_dir, tmp_path):
    clustered_df = segments.buyer_clusters(spark, large_dir, str(tmp_path))
    profiles_sql = f"SELECT user_id, recency_days, order_ct, amount FROM ({buyers_sql.RFM_SEGMENTS})"
    assert_matches_sql(clustered_df.drop("cluster"), profiles_sql, large_dir)
    buyers = clustered_df.toPandas()
    spend = buyers.amount.astype(float).clip(lower=0)
    features = pd.concat(
        [buyers.recency_days, np.log1p(buyers.order_ct), np.log1p(spend)], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.cluster).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (distances.argmin(axis=1) == buyers.cluster).mean() > 0.97
    )
    assert distances[buyers.index, buyers.cluster].sum() < 0.35 * features.size
    saved_centroids = pd.read_parquet(tmp_path / "means").sort_values("cluster")
    np.testing.assert_allclose(
        saved_centroids[["recency", "frequency", "spend"]], centroids, atol=1e-9
    )


def test_buyers_with_equal_profiles_share_a_cluster(spark, tmp_path):
    orders = [
        {"id": n, "user_id": n, "create_time": "2024-02-20 10:00:00"} for n in range(3)
    ]
    clustered_df = segments.buyer_clusters(
        spark, write_history(tmp_path, order_info=orders)
    )
    assert values(clustered_df, "cluster") == [0, 0, 0]


def test_forecast_beats_province_mean_baseline(spark, data_dir, large_dir):
    orders = sql_to_pandas(
        f"WITH {TIMED_ORDERS_CTE} FROM timed_orders WHERE province_id NOTNULL", data_dir
    )
    training_counts = orders[orders.ts < CUTOFF_MS].province_id.value_counts()
    forecasts = result(demand.demand_forecast, spark, data_dir)
    assert forecasts.province_id.value_counts().to_dict() == dict.fromkeys(
        training_counts.index, 72
    )
    holdout = orders[orders.ts >= CUTOFF_MS]
    assert (
        forecasts.actual_ct.sum()
        == holdout.province_id.isin(training_counts.index).sum()
    )
    assert (forecasts.forecast >= 0).all()
    if data_dir == large_dir:
        baseline = forecasts.province_id.map(training_counts) / (11 * 24)
        errors = [
            ((predicted - forecasts.actual_ct) ** 2).sum()
            for predicted in (forecasts.forecast, baseline)
        ]
        assert errors[0] < 0.3 * errors[1]


def test_category_model_is_accurate_on_holdout_skus(spark, sample_dir):
    predictions = result(catalogue.sku_category_model, spark, sample_dir).dropna(
        subset="category3_id"
    )
    assert (
        len(predictions) >= 50
        and (predictions.category3_id == predictions.predicted_category3_id).mean()
        > 0.75
    )


def test_category_model_ignores_case_and_falls_back_to_majority_class(spark, tmp_path):
    skus = [
        (1, "red 手机", 7),
        (2, "red cup", 8),
        (3, "blue cup", 8),
        (5, "RED 手机", 8),
    ]
    skus += [(6, "Red 手机", None), (7, "unheard of", None), (8, "…", None)]
    skus += [(9, "", None), (10, None, 7)]
    history_dir = write_history(
        tmp_path,
        sku_info=[dict(zip(("id", "sku_name", "category3_id"), sku)) for sku in skus],
        word_dict=[{"word": "手机"}],
    )
    predictions = values(catalogue.sku_category_model(spark, history_dir))
    assert predictions == [(5, 8, 7), (6, None, 7), (7, None, 8), (8, None, 8)]


def test_pagerank_uses_transitions_between_distinct_skus_within_30_minutes(
    spark, tmp_path
):
    clicks = [
        (0, "1"),
        (1, "1"),
        (1_800_001, "2"),
        (3_600_002, "3"),
        (3_600_003, "x"),
        (None, "4"),
    ]
    pages = [
        view(n, ts, page_id="good_detail", item=item)
        for n, (ts, item) in enumerate(clicks)
    ]
    scores = dict(
        values(catalogue.sku_pagerank(spark, write_history(tmp_path, page_log=pages)))
    )
    assert scores == pytest.approx({1: 1 / 3.85, 2: 1.85 / 3.85, 3: 1 / 3.85})


def test_communities_cover_all_skus_and_align_with_categories(
    spark, data_dir, large_dir
):
    communities = result(catalogue.sku_communities, spark, data_dir)
    assert sorted(communities.sku_id) == sorted(
        sql_to_pandas("SELECT id FROM sku_info", data_dir).id
    )
    assert (
        communities.groupby("community_id").sku_id.transform("size")
        == communities.community_size
    ).all()
    if data_dir == large_dir:
        baseline_share = communities.category3_id.value_counts(normalize=True).max()
        assert communities.community_size.between(10, len(communities) / 3).mean() > 0.8
        assert communities.main_category_share.mean() > 2 * baseline_share


def test_similar_skus_share_categories_more_often_than_random_pairs(
    spark, data_dir, large_dir
):
    pairs = result(catalogue.similar_skus, spark, data_dir)
    assert len(pairs) and (pairs.sku_id != pairs.similar_sku_id).all()
    assert not pairs.duplicated(["sku_id", "similar_sku_id"]).any()
    if data_dir == large_dir:
        category_shares = sql_to_pandas(
            "FROM sku_info", data_dir
        ).category3_id.value_counts(normalize=True)
        assert pairs.same_category.dropna().mean() > 4 * (category_shares**2).sum()

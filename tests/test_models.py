"""Model properties: fits recover planted parameters, recommenders obey their laws."""

import math
import os
import threading

import numpy as np
import pytest

from ecomlens.operators import recommend
from ecomlens.plans import recommendation


def _simulate_bgnbd(n, r, alpha, a, b, horizon, seed):
    """Draw (x, tx, t) from the BG/NBD generative story, whole days."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lam = rng.gamma(r, 1.0 / alpha)
        p = rng.beta(a, b)
        t_cal = int(rng.integers(30, horizon))
        times, now = [], 0.0
        while True:
            now += rng.exponential(1.0 / lam) if lam > 0 else math.inf
            if now > t_cal:
                break
            times.append(now)
            if rng.random() < p:
                break
        x = len(times)
        tx = float(int(times[-1])) if times else 0.0
        rows.append((i, x, min(tx, float(t_cal)), float(t_cal), 0.0))
    return rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_item_factors_are_non_negative_and_repeatable(spark, sf0001):
    a = {r["product_id"]: r["factors"] for r in recommendation.train_recommender(spark, sf0001).collect()}
    b = {r["product_id"]: r["factors"] for r in recommendation.train_recommender(spark, sf0001).collect()}
    assert a.keys() == b.keys() and a
    for pid, f in a.items():
        assert len(f) == 10 and all(x >= 0 and not math.isnan(x) for x in f)
        assert f == pytest.approx(b[pid], abs=1e-5)


def test_unit_vectors(spark, sf0001):
    for row in recommendation.item_vectors(spark, sf0001).collect():
        norm = math.sqrt(sum(x * x for x in row["vector"]))
        assert norm == pytest.approx(1.0, abs=1e-6) or norm == 0.0


def test_recommendation_lists_are_ranked(spark, sf0001):
    recs = recommendation.recommend_for_users(spark, sf0001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["rating"]))
    for items in by_user.values():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        ratings = [x for _, x in items]
        assert all(u >= w for u, w in zip(ratings, ratings[1:]))


def test_reloaded_recommender_agrees(spark, sf0001):
    rows = recommendation.persist_recommender(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r["product_id"] == r["reloaded_product_id"]
        assert r["rating"] == pytest.approx(r["reloaded_rating"], abs=1e-6)


def test_lsh_neighbours_reach_recall_of_exact_search(spark, sf0001):
    exact = {(r["anchor_id"], r["product_id"]) for r in recommendation.similar_items_exact(spark, sf0001).collect()}
    approx_rows = recommendation.similar_items(spark, sf0001).collect()
    approx = {(r["anchor_id"], r["product_id"]) for r in approx_rows}
    assert len(approx & exact) >= 0.9 * len(exact)
    per_anchor = {}
    for r in approx_rows:
        per_anchor[r["anchor_id"]] = per_anchor.get(r["anchor_id"], 0) + 1
    assert max(per_anchor.values()) <= 50


def test_recommended_lists_cut_ties_by_smaller_product(spark):
    # Three products that nobody can tell apart.
    rows = [(user, product, 1.0) for user in range(6) for product in (30, 10, 20)]
    matrix = spark.createDataFrame(rows, "user_id long, product_id long, interaction double")
    model, train, _ = recommend.train_recommender(matrix, rank=2, test=0.0)
    lists = recommend.recommend_for_users(model, train, 3).collect()
    whole = sorted((r["user_id"], -r["rating"], r["product_id"]) for r in lists)
    for k in (1, 2):
        cut = {(r["user_id"], r["rank"], r["product_id"]) for r in recommend.recommend_for_users(model, train, k).collect()}
        assert cut == {(user, i + 1, product) for user in {w[0] for w in whole} for i, (_, _, product)
                       in enumerate([w for w in whole if w[0] == user][:k])}
    assert len(lists) == 18


def test_search_scores_every_setting_and_marks_the_lowest_error(spark):
    rng = np.random.default_rng(4)
    rows = [(int(u), int(p), float(rng.integers(1, 9))) for u in range(30) for p in rng.choice(20, 8, replace=False)]
    matrix = spark.createDataFrame(rows, "user_id long, product_id long, interaction double")
    found = recommend.tune_recommender(matrix, folds=2, ranks=(2, 3), regs=(0.1,), alphas=(0.0, 1.0)).collect()
    assert {(r["rank"], r["reg"], r["alpha"]) for r in found} == {(k, 0.1, a) for k in (2, 3) for a in (0.0, 1.0)}
    assert [r["mean_rmse"] for r in found if r["best"]] == [min(r["mean_rmse"] for r in found)]


def test_lists_from_many_blocks_equal_brute_force_and_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 7)
    monkeypatch.setattr(recommend, "PRODUCT_BLOCK", 5)
    rng = np.random.default_rng(5)
    rows = [(int(u), int(p) * 2**33, float(rng.integers(1, 9))) for u in range(30) for p in rng.choice(23, 8, replace=False)]
    # Products 21 and 22 are always rated alike.
    rows = [r for r in rows if r[1] < 21 * 2**33] + [(u, p * 2**33, 2.0) for u in range(0, 30, 3) for p in (21, 22)]
    matrix = spark.createDataFrame(rows, "user_id long, product_id long, interaction double")
    model, train, _ = recommend.train_recommender(matrix, rank=3, test=0.0)
    lists = recommend.recommend_for_users(model, train, 12)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan.partition("MapInArrow")[0]
    items = {r["product_id"]: np.array(r["factors"], dtype=float) for r in recommend.item_factors(model).collect()}
    users = {r["user_id"]: np.array(r["features"], dtype=float) for r in
             model.model.userFactors.withColumnRenamed("id", "user_no").join(model.users, "user_no").collect()}
    expected = {(u, i + 1, p) for u, own in users.items() for i, (_, p) in
                enumerate(sorted((-float(np.float32(own @ theirs)), p) for p, theirs in items.items())[:12])}
    assert {(r["user_id"], r["rank"], r["product_id"]) for r in lists.collect()} == expected


def test_hybrid_scores_fill_gaps_by_anchor_without_sorting_the_grid(spark):
    items = spark.createDataFrame([(1, 10, 0.6), (1, 11, 0.4), (2, 11, 0.2), (2, 12, 0.8)],
                                  "anchor_id long, product_id long, recommendation_score double")
    scores = spark.createDataFrame([(7, 10, 0.5), (7, 99, 0.1)],
                                   "user_id long, product_id long, recommendation_score double")
    found = recommend.hybrid_scores(items, scores, spark.createDataFrame([(7,), (7,), (8,)], "user_id long"))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {tuple(r)[:3]: r["hybrid_score"] for r in found.collect()}
    assert rows == pytest.approx({(7, 1, 10): 0.55, (7, 1, 11): 0.425, (7, 2, 11): 0.2, (7, 2, 12): 0.8,
                                  (8, 1, 10): 0.6, (8, 1, 11): 0.4, (8, 2, 11): 0.2, (8, 2, 12): 0.8})
    assert found.count() == 8


def test_only_the_products_of_a_list_are_sorted(monkeypatch):
    rng = np.random.default_rng(6)
    ratings = rng.integers(0, 40, (50, 300)).astype(np.float32)
    ratings[:5] = 0
    products = np.broadcast_to(np.arange(300) * 3, ratings.shape)
    expected = np.argsort(-ratings, axis=1, kind="stable")[:, :7]
    widths, argsort = [], np.argsort

    def measured(values, **options):
        widths.append(values.shape[1])
        return argsort(values, **options)

    monkeypatch.setattr(np, "argsort", measured)
    found, best = recommend._best(products, ratings, 7)
    assert widths == [7]
    assert (found == expected * 3).all() and (best == np.take_along_axis(ratings, expected, axis=1)).all()


def test_search_fits_as_many_models_at_once_as_there_are_cores(spark, monkeypatch):
    class Asked(Exception):
        pass

    def asked(**options):
        raise Asked(options["parallelism"])

    monkeypatch.setattr(recommend, "CrossValidator", asked)
    monkeypatch.setattr(recommend, "SEARCH_FITS", 1)
    matrix = spark.createDataFrame([(1, 2, 1.0)], "user_id long, product_id long, interaction double")
    with pytest.raises(Asked) as found:
        recommend.tune_recommender(matrix)
    assert found.value.args == (spark.sparkContext.defaultParallelism,)

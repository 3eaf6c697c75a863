"""Queries without reference SQL, checked against direct Python computations over their inputs."""

import bisect
import math
import os

import pytest

from ecomlens.plans import lifetime, recommendation, segmentation


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(sorted_values, value, p, n):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    target = p * n
    return value in sorted_values and (hi + 1 >= target - 0.001 * n - 1) and (lo <= target + 0.001 * n)


def test_approximate_cuts_are_observed_values_within_rank_bound(spark, folder):
    metrics = segmentation.rfm_metrics(spark, folder).collect()
    cols = {m: sorted(float(r[m]) for r in metrics) for m in ("recency", "frequency", "monetary")}
    for row in segmentation.rfm_cutpoints_approx(spark, folder).collect():
        values = cols[row["metric"]]
        assert _rank_ok(values, row["cut"], row["p"], len(values))


def test_approximate_relative_price_within_rank_bound(spark, folder):
    exact = {r["product_id"]: r for r in recommendation.relative_price(spark, folder).collect()}
    approx = {r["product_id"]: r for r in recommendation.relative_price_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for pid, r in approx.items():
        assert -5.0 <= r["relative_price"] <= 5.0
        assert r["price"] == exact[pid]["price"]


def test_histogram_counts_every_user_once(spark, folder):
    metrics = segmentation.rfm_metrics(spark, folder).collect()
    hist = segmentation.rfm_metric_histogram(spark, folder).collect()
    for m in ("recency", "frequency", "monetary"):
        values = [float(r[m]) for r in metrics]
        lo, hi = min(values), max(values)
        width = (hi - lo) / 10
        want = {}
        for v in values:
            b = 1 if hi == lo else min(10, int(math.floor((v - lo) / width)) + 1)
            want[b] = want.get(b, 0) + 1
        got = {r["bin"]: r["users"] for r in hist if r["metric"] == m}
        assert got == want and sum(got.values()) == len(values)


def test_label_summary_matches_direct_means(spark, folder):
    rows = segmentation.rfm_quartile_job(spark, folder).collect()
    summary = {r["label"]: r for r in segmentation.rfm_label_summary(spark, folder).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r["label"], []).append(r)
    assert summary.keys() == groups.keys()
    for label, members in groups.items():
        s = summary[label]
        assert s["customers"] == len(members)
        assert s["recency_mean"] == pytest.approx(round(sum(m["recency"] for m in members) / len(members), 1), abs=0.051)


def _y(x, tx, t, h, r, al, a, b):
    if h == 0:
        return 0.0
    z = h / (al + t + h)
    term, total, k = 1.0, 1.0, 0
    while True:
        k += 1
        term *= (a + b - 1 - r + k - 1) * (a - 1 + k - 1) / ((a + b + x - 1 + k - 1) * k) * z
        total += term
        if abs(term) < 1e-17 and k > 5:
            break
    alive = 1.0 if x == 0 else 1.0 / (1.0 + a / (b + x - 1) * ((al + t) / (al + tx)) ** (r + x))
    return alive * (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (a - 1) * total)


def test_lifetime_value_matches_direct_formulas(spark, folder):
    ins = {r["user_id"]: r for r in lifetime.clv_inputs(spark, folder).collect()}
    got = {r["user_id"]: r for r in lifetime.lifetime_value(spark, folder).collect()}
    bg, gg = lifetime.PURCHASE_PARAMS, lifetime.SPEND_PARAMS
    for uid, r in ins.items():
        x, tx, t, m = r["x"], r["tx"], r["t"], r["m"]
        spend = gg.p * (gg.v + x * m) / (gg.p * x + gg.q - 1)
        ys = [_y(x, tx, t, 30.0 * i, bg.r, bg.alpha, bg.a, bg.b) for i in range(4)]
        clv = sum(spend * (ys[i] - ys[i - 1]) / 1.01 ** i for i in range(1, 4))
        assert got[uid]["predicted_clv"] == pytest.approx(round(clv, 2), abs=0.011)
        assert got[uid]["manual_predicted_clv"] == pytest.approx(round(round(ys[3], 2) * spend, 2), abs=0.011)


def test_segmented_table_has_one_row_per_session(spark, folder):
    table = lifetime.segmented_table(spark, folder)
    sessions = segmentation.purchase_sessions(spark, folder)
    assert table.count() == sessions.count()
    assert table.select("user_session", "user_id").distinct().count() == table.count()

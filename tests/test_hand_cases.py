"""Boundary cases with known answers, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ecomlens.operators import cleaning, features, recommend, rfm, warehouse

EV = "event_time timestamp, event_type string, product_id long, category_id long, category_code string, " \
     "brand string, price double, user_id long, user_session string"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_dedupe_carts_keeps_one_cart_per_session(spark):
    rows = [(ts("2019-10-01 00:00:0%d" % i), "cart", 1, 5, None, None, 1.0, 7, "s1") for i in range(3)]
    rows += [(ts("2019-10-01 00:00:09"), "cart", 1, 5, None, None, 1.0, 7, "s2"),
             (ts("2019-10-01 00:00:01"), "view", 1, 5, None, None, 1.0, 7, "s1"),
             (ts("2019-10-01 00:00:01"), "view", 1, 5, None, None, 1.0, 7, "s1"),
             (None, "view", 1, 5, None, None, 1.0, 7, "s1"),
             (ts("2019-10-01 00:00:01"), None, 1, 5, None, None, 1.0, 7, "s1"),
             (ts("2019-10-01 00:00:05"), "cart", 1, 5, None, None, 1.0, 7, None),
             (ts("2019-10-01 00:00:06"), "cart", 1, 5, None, None, 1.0, 7, None)]
    out = cleaning.dedupe_carts(spark.createDataFrame(rows, EV))
    kinds = sorted((r["event_type"], r["user_session"] or "") for r in out.collect())
    assert kinds == [("cart", ""), ("cart", "s1"), ("cart", "s2"), ("view", "s1"), ("view", "s1")]
    first = out.where("event_type = 'cart' and user_session = 's1'").first()
    assert first["event_time"] == ts("2019-10-01 00:00:00")


def test_drop_sparse_nulls_threshold(spark):
    four = spark.createDataFrame([(i, None if i < 4 else 1) for i in range(100)], "k int, y int")
    five = spark.createDataFrame([(i, None if i < 5 else 1) for i in range(100)], "k int, y int")
    assert cleaning.drop_sparse_nulls(four, "y").count() == 96
    assert cleaning.drop_sparse_nulls(five, "y").count() == 100


def test_decode_epoch_fields_and_category_levels(spark):
    # Made-up change messages for the test.
    msgs = [
        (0, 0, '{"payload":{"event_time":1569888004000000,"price":1.0,"user_session":"s","start_date":18170,'
               '"category_code":"a.b","event_type":"view"}}'),
        (1, 0, '{"payload":{"event_time":1569888004000000,"price":1.0,"user_session":"s",'
               '"category_code":"a.b.c.d","event_type":"cart"}}'),
        (2, 0, '{"payload":{"event_time":1569888004000000,"price":1.0,"user_session":"s","event_type":"view"}}'),
        (3, 0, None),
        (4, 0, '{"payload":{"event_time":1569888004000000,"price":"1.0","user_session":"s"}}'),
        (5, 0, '{"payload":{"event_time":1569888004000000,"price":1.0}}'),
        (6, 0, '{"payload":{"event_time":15698'),
        (7, 0, '{"payload":"text"}'),
    ]
    raw = spark.createDataFrame([(o, p, "k", ts("2019-10-01 00:00:00"), v) for o, p, v in msgs],
                                "msg_offset long, msg_partition int, msg_key string, msg_time timestamp, value string")
    decoded = warehouse.split_category(warehouse.decode_change_events(raw)).orderBy("msg_offset").collect()
    assert decoded[0]["event_time"] == ts("2019-10-01 00:00:04")
    assert decoded[0]["start_date"] == dt.date(2019, 10, 1)
    levels = [(r["main_category"], r["sub_category"], r["sub_category2"]) for r in decoded]
    assert levels == [("a", "b", "Other"), ("a", "b", "c"), ("other", "Other", "Other")]
    assert decoded[1]["combined_event"] == "cart_a"
    rejects = {r["msg_offset"]: r["reason"] for r in warehouse.change_event_rejects(raw).collect()}
    assert rejects == {3: "null_value", 4: "bad_type", 5: "null_session", 6: "malformed", 7: "malformed"}


def test_price_bands(spark):
    df = spark.createDataFrame([(p,) for p in (-1.0, 0.0, 499.99, 500.0, 1000.0)], "price double")
    got = [r[0] for r in df.select(warehouse.price_range(F.col("price"))).collect()]
    assert got == ["high", "low", "low", "medium", "high"]


def test_time_dimension_week_and_labels(spark):
    df = spark.createDataFrame([(ts("2019-01-01 00:00:00"),), (ts("2019-10-06 13:00:00"),)], "event_time timestamp")
    rows = {r["time_id"]: r for r in warehouse.time_dimension(df).collect()}
    assert rows[2019010100]["week_of_year"] == "00"
    sunday = rows[2019100613]
    assert (sunday["quarter"], sunday["day_of_week"], sunday["week_of_year"]) == ("Q4", "Sunday", "40")


def test_transaction_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([(p, o) for p in range(3) for o in range(50)], "msg_partition int, msg_offset long")
    a = {(r[0], r[1]): r[2] for r in warehouse.with_transaction_id(df).collect()}
    b = {(r[0], r[1]): r[2] for r in warehouse.with_transaction_id(df.repartition(7)).collect()}
    assert a == b and len(set(a.values())) == len(a)
    assert all(len(v) == 32 and all(c in "0123456789abcdef" for c in v) for v in a.values())


def _rfm(spark, rows):
    return spark.createDataFrame(rows, "user_id long, recency double, frequency long, monetary double")


def test_equal_frequencies_share_the_lowest_score(spark):
    df = _rfm(spark, [(i, float(i), 1, float(10 * i)) for i in range(10)])
    assert {r["f_score"] for r in rfm.rfm_quartile_scores(df).collect()} == {4}
    assert {r["f_score"] for r in rfm.rfm_quintile_scores(df).collect()} == {1}


def test_segment_grid_covers_every_cell(spark):
    rows = [(r * 10 + f, r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(rows, "user_id long, r_score int, f_score int")
    got = {(r["r_score"], r["f_score"]): r["segment"] for r in rfm.rfm_segments(df).collect()}
    assert got == rfm.SEGMENT_GRID
    assert got[(5, 1)] == "new customers" and got[(1, 5)] == "can't loose"


def test_quartile_labels(spark):
    df = spark.createDataFrame([(s,) for s in range(3, 13)], "rfm_sum int")
    got = {r["rfm_sum"]: r["label"] for r in rfm.rfm_score_labels(df).collect()}
    assert got[3] == "Champions" and got[8] == "Can’t Lose Them" and got[12] == "Lost"


def test_session_deals_cap(spark):
    sessions = spark.createDataFrame([("a", 1, 5), ("b", 1, 7)], "user_session string, user_id long, used_discount long")
    seg = spark.createDataFrame([(1, 1.0, 1, 1.0, 1, 1, 1, "111", "hibernating")],
                                "user_id long, recency double, frequency long, monetary double, r_score int, "
                                "f_score int, m_score int, rfm_score string, segment string")
    assert sorted(r["num_deals"] for r in rfm.session_deals(sessions, seg).collect()) == [5, 5]


def test_zero_view_product_rates(spark):
    rows = [(ts("2019-10-01 00:00:01"), "purchase", 1, 5, None, None, 1.0, 7, "s"),
            (ts("2019-10-01 00:00:02"), "purchase", 1, 5, None, None, 1.0, 7, "s")]
    events = spark.createDataFrame(rows, EV)
    prod = features.product_features(events).first()
    assert prod["purchase_per_view"] is None and prod["purchase_per_cart"] == 2.0
    rp = features.relative_price(features.product_features(events))
    user = features.user_features(events, rp).first()
    assert user["purchase_per_view"] == 2.0 and user["purchase_per_cart"] == 2.0


def test_relative_price_example(spark):
    df = spark.createDataFrame([(i, 9, p) for i, p in enumerate([1.0, 2.0, 3.0, 100.0])],
                               "product_id long, category_id long, price double")
    got = [r["relative_price"] for r in features.relative_price(df).orderBy("product_id").collect()]
    assert got == [-0.5, 0.0, 0.5, 5.0]


def test_smoothing_blend(spark):
    df = spark.createDataFrame([(0.5, 2.0, 0.02), (None, 0.0, 0.02), (0.5, 1500.0, 0.02)],
                               "rate double, n double, prior double")
    got = [r[0] for r in df.select(features.blend(F.col("rate"), F.col("n"), F.col("prior"), 1000)).collect()]
    assert got[0] == pytest.approx(0.02096) and got[1] == pytest.approx(0.02) and got[2] == 0.5


def test_recency_weights_and_interaction_caps(spark):
    rows = [(ts("2019-11-10 00:00:00"), "view", 1, 5, None, None, 1.0, 7, "s"),
            (ts("2019-10-21 00:00:00"), "view", 2, 5, None, None, 1.0, 7, "s"),
            (ts("2019-10-01 00:00:00"), "view", 3, 5, None, None, 1.0, 7, "s")]
    w = {r["product_id"]: r["weight"] for r in features.recency_weights(spark.createDataFrame(rows, EV)).collect()}
    assert w == {1: 1.0, 2: pytest.approx(0.5), 3: pytest.approx(0.25)}
    sums = spark.createDataFrame([(1, 1, 0.0, 0.0, 9.0), (1, 2, 0.0, 0.0, 99.0), (1, 3, 0.0, 0.0, 500.0)],
                                 "user_id long, product_id long, views double, carts double, purchases double")
    got = [r["interaction"] for r in features.interaction_matrix(sums).orderBy("product_id").collect()]
    assert got == [pytest.approx(1.0), 2.0, 2.0]


def test_user_rerank_example(spark):
    cands = spark.createDataFrame([(1, 10, 1.0)], "user_id long, product_id long, rating double")
    rates = spark.createDataFrame([(10, 0.075)], "product_id long, purchase_per_view double")
    rp = spark.createDataFrame([(10, 0.0)], "product_id long, relative_price double")
    users = spark.createDataFrame([(1, 0.0)], "user_id long, avg_relative_price_purchased double")
    score = recommend.rerank_for_users(cands, rates, rp, users).first()["recommendation_score"]
    assert score == pytest.approx(0.495)


def test_similar_item_rerank_example(spark):
    nb = spark.createDataFrame([(1, 1, 0.0), (1, 2, math.sqrt(2) / 2)], "anchor_id long, product_id long, distance double")
    rates = spark.createDataFrame([(1, 0.075), (2, 0.075)], "product_id long, purchase_per_view double")
    rp = spark.createDataFrame([(1, 0.0), (2, 0.0)], "product_id long, relative_price double")
    rows = recommend.rerank_similar_items(nb, rates, rp).collect()
    assert len(rows) == 1 and rows[0]["recommendation_score"] == pytest.approx(0.49)


def test_hybrid_fill_rule(spark):
    items = spark.createDataFrame([(9, 1, 0.6), (9, 2, 0.4)], "anchor_id long, product_id long, recommendation_score double")
    user_scores = spark.createDataFrame([(7, 1, 0.5)], "user_id long, product_id long, recommendation_score double")
    users = spark.createDataFrame([(7,), (8,)], "user_id long")
    got = {(r["user_id"], r["product_id"]): r["hybrid_score"]
           for r in recommend.hybrid_scores(items, user_scores, users).collect()}
    assert got[(7, 1)] == pytest.approx(0.55) and got[(7, 2)] == pytest.approx(0.425)
    assert got[(8, 1)] == pytest.approx(0.6) and got[(8, 2)] == pytest.approx(0.4)

"""Forecasts held against what came after, and products bought together."""

import pytest
from pyspark.sql import functions as F

from ecomlens.functions.dates import utc_date
from ecomlens.operators import recommend
from ecomlens.plans import inputs, lifetime, recommendation
from oracle import compare_query, duck


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_products_bought_together(spark, odd):
    found = recommendation.bought_together_job(spark, odd)
    assert not compare_query(found, duck(odd).sql(recommendation.BOUGHT_TOGETHER_SQL))


def test_lifetime_value_backtest_counts_every_earlier_customer(spark, sf001):
    rows = lifetime.clv_backtest_job(spark, sf001).toPandas().set_index("x")
    sessions = inputs.campaign_sessions(spark, sf001).withColumn("day", utc_date("date_order")).toPandas()
    early = sessions["day"].astype(str) < "2020-01-01"
    known = set(sessions[early]["user_id"])
    later = sessions[~early & (sessions["day"].astype(str) < "2020-03-01") & sessions["user_id"].isin(known)]
    assert rows["customers"].sum() == len(known) and (rows["predicted_purchases"] >= 0).all()
    assert rows["actual_purchases"].sum() == len(later[["user_id", "day"]].drop_duplicates())
    assert rows["actual_revenue"].sum() == pytest.approx(later["money_spent"].sum())
    assert rows["predicted_revenue"].isna().tolist() == (rows.index == 0).tolist()


def test_hit_rates(spark):
    bought = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 99)], "user_id long, product_id long")
    lists = spark.createDataFrame([(1, 10, 1), (1, 11, 3), (2, 11, 1), (2, 10, 2)], "user_id long, product_id long, rank int")
    best = spark.createDataFrame([(11, 1), (10, 2)], "product_id long, rank int")
    found = [tuple(r) for r in recommend.hit_rates(bought, lists, best, (1, 3)).collect()]
    assert found == [(1, 3, 4, 0.25, 0.25, 1 / 3, 1 / 3), (3, 3, 4, 0.75, 0.75, 2 / 3, 2 / 3)]
    assert [tuple(r) for r in recommend.hit_rates(bought.where(F.lit(False)), lists, best, (3,)).collect()] == [
        (3, 0, 0, None, None, None, None)]


def test_larger_lists_find_no_less(spark, sf001):
    rows = recommendation.recommendation_backtest_job(spark, sf001).toPandas().set_index("k")
    assert rows.index.tolist() == [3, 50, 500] and (rows["purchases"] > 0).all()
    rates = rows[["recommender_recall", "best_seller_recall", "recommender_reach", "best_seller_reach"]]
    assert (rates.diff().iloc[1:] >= 0).all().all() and rates.stack().between(0, 1).all()

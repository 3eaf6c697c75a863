"""Exact quantiles against Spark's single-buffer percentile, with ties and large groups."""

import pytest
from pyspark.sql import functions as F

from ecomlens.functions.quantiles import quantiles

PROBS = [0.0, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 1.0]


@pytest.mark.parametrize("n,modulo", [(1, 7), (4, 100), (304, 1000), (25_000, 97), (40_000, 1_000_003)])
def test_linear_matches_percentile(spark, n, modulo):
    df = spark.range(n).select((F.col("id") % 3).alias("g"),
                               ((F.col("id") * 7919) % modulo / 10.0).alias("v"))
    got = {(r["g"], r["p"]): r["q"] for r in quantiles(df, "v", PROBS, by=["g"]).collect()}
    want = df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()
    for row in want:
        for p, q in zip(PROBS, row["q"]):
            assert got[(row["g"], p)] == pytest.approx(q, rel=1e-12, abs=1e-12)


def test_global_quartiles_of_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = {r["p"]: r["q"] for r in quantiles(df, "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_lower_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "v double")
    got = {r["p"]: r["q"] for r in quantiles(df, "v", [0.25, 0.5, 0.75], method="lower").collect()}
    assert got == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}


def test_lower_matches_percentile_disc_on_large_group(spark):
    df = spark.range(30_000).select(((F.col("id") * 31) % 5003 / 3.0).alias("v"))
    got = {r["p"]: r["q"] for r in quantiles(df, "v", [0.25, 0.5, 0.75], method="lower").collect()}
    pdf = sorted(r["v"] for r in df.collect())
    import math
    for p in (0.25, 0.5, 0.75):
        assert got[p] == pdf[max(0, math.ceil(p * len(pdf)) - 1)]

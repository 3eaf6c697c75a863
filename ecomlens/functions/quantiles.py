"""Exact quantiles that never gather a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not hold for a third of 100 TB. Here an
approximate sketch first brackets each wanted rank; only the distinct values
inside the bracket (a few per ten thousand of the group) are then ranked
exactly. The sketch's rank error is at most n/accuracy, so for a group of
n >= accuracy values the bracket ``[p - 6/accuracy, p + 6/accuracy]`` spans at
least four ranks beyond that error on each side and always holds the wanted
order statistics. Smaller groups are ranked whole: they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
              method: str = "linear", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    ``method="linear"`` interpolates between order statistics at position
    ``p*(n-1)`` (0-based), the common default. ``method="lower"`` returns the
    smallest value whose cumulative share is at least ``p``.

    Returns one row per group and probability: ``by..., p, q``.
    """
    if method not in ("linear", "lower"):
        raise ValueError(f"unknown method {method!r}")
    keys = list(by)
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not keys:
        base = base.withColumn("_g", F.lit(0))
        keys = ["_g"]
    eps = 6.0 / accuracy
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias("_a"))
    n = F.col("_n")
    items = []
    for i, p in enumerate(probs):
        small = n < F.lit(accuracy)
        lo = F.col("_min") if lows[i] == 0.0 else F.when(small, F.col("_min")).otherwise(F.col("_a")[i])
        hi = (F.col("_max") if highs[i] == 1.0
              else F.when(small, F.col("_max")).otherwise(F.col("_a")[len(probs) + i]))
        if method == "linear":
            pos = F.lit(float(p)) * (n - 1)
            k0, k1 = F.floor(pos), F.ceil(pos)
            frac = pos - k0
        else:
            k0 = F.greatest(F.ceil(F.lit(float(p)) * n) - 1, F.lit(0))
            k1, frac = k0, F.lit(0.0)
        items.append(F.struct(F.lit(float(p)).alias("p"), lo.alias("lo"), hi.alias("hi"),
                              k0.cast("long").alias("k0"), k1.cast("long").alias("k1"),
                              frac.cast("double").alias("frac")))
    targets = stats.select(*keys, F.explode(F.array(*items)).alias("_t")).select(*keys, "_t.*")

    counts = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = counts.join(targets, keys)
    below = (joined.groupBy(*keys, "p")
             .agg(F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("_below")))
    inside = joined.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_cum", F.sum("_c").over(w)).join(below, keys + ["p"])
    reach = F.col("_below") + F.col("_cum")
    picked = ranked.groupBy(*keys, "p").agg(
        F.min(F.when(reach >= F.col("k0") + 1, F.col("_v"))).alias("_v0"),
        F.min(F.when(reach >= F.col("k1") + 1, F.col("_v"))).alias("_v1"),
        F.first("frac").alias("_frac"))
    q = F.when(F.col("_frac") == 0, F.col("_v0")).otherwise(
        F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    out_keys = [k for k in keys if k != "_g"]
    return picked.select(*out_keys, "p", q.alias("q"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Sketch quantiles: each is an observed value with rank error at most n/accuracy."""
    keys = list(by)
    stats = df.groupBy(*keys).agg(F.percentile_approx(
        F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_a"))
    items = [F.struct(F.lit(float(p)).alias("p"), F.col("_a")[i].alias("q")) for i, p in enumerate(probs)]
    return stats.select(*keys, F.explode(F.array(*items)).alias("_t")).select(*keys, "_t.*")


def wide_cuts(cuts: DataFrame, metrics: Sequence[str], probs: Sequence[float],
              metric_col: str = "metric") -> DataFrame:
    """One row holding every (metric, p) cut as a column ``{metric}_{index}``."""
    aggs = []
    for m in metrics:
        for i, p in enumerate(probs):
            aggs.append(F.max(F.when((F.col(metric_col) == m) & (F.col("p") == float(p)), F.col("q")))
                        .alias(f"{m}_{i}"))
    return cuts.agg(*aggs)

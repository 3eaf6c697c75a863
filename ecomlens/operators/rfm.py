"""Recency-frequency-monetary segmentation.

Two schemes run in opposite directions: quartile scores where 1 is best,
and quintile scores where 5 is best. Cuts are exact quantiles with linear
interpolation and a value equal to a cut falls into the lower bin, so equal
values always share a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions.dates import fractional_days, utc_timestamp
from ecomlens.functions.quantiles import quantiles, wide_cuts
from ecomlens.operators.profiling import long_metrics

METRICS = ("recency", "frequency", "monetary")
QUARTILES = (0.25, 0.5, 0.75)
QUINTILES = (0.2, 0.4, 0.6, 0.8)
MONEY = "decimal(38,10)"

# Names of the quartile score sums 3..9; sums of 10 and more are 'Lost'.
QUARTILE_LABELS = {
    3: "Champions", 4: "Loyal Customers", 5: "Potential Loyalist", 6: "Promising",
    7: "About To Sleep", 8: "Can’t Lose Them", 9: "Hibernating",
}
LOST_LABEL = "Lost"

# Segment of each (recency score, frequency score) cell of the quintile scheme.
SEGMENT_GRID = {
    (1, 1): "hibernating", (1, 2): "hibernating", (1, 3): "at risk", (1, 4): "at risk",
    (1, 5): "can't loose",
    (2, 1): "hibernating", (2, 2): "hibernating", (2, 3): "at risk", (2, 4): "at risk",
    (2, 5): "can't loose",
    (3, 1): "about to sleep", (3, 2): "about to sleep", (3, 3): "need attention",
    (3, 4): "loyal customers", (3, 5): "loyal customers",
    (4, 1): "promising", (4, 2): "potential loyalists", (4, 3): "potential loyalists",
    (4, 4): "loyal customers", (4, 5): "loyal customers",
    (5, 1): "new customers", (5, 2): "potential loyalists", (5, 3): "potential loyalists",
    (5, 4): "champions", (5, 5): "champions",
}


def exact_sum(col: str) -> Column:
    """Sum of money as exact decimals, so every evaluation gives the same double.

    Float sums depend on the order rows arrive in; a total that equals a cut
    in one evaluation could then miss it in another.
    """
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def purchase_sessions(purchases: DataFrame) -> DataFrame:
    """One row per purchase session (user_session, user_id); sessions stand in for orders.

    Rows without a session are left out. Campaign columns, when present, give
    the session's max flag, earliest signup and discount sum.
    """
    cols = set(purchases.columns)
    aggs = [F.max("event_time").alias("date_order"), F.count(F.lit(1)).alias("quantity"),
            exact_sum("price").alias("money_spent")]
    aggs += [F.max(f"campaign_{i}").alias(f"campaign_{i}") for i in range(1, 6) if f"campaign_{i}" in cols]
    if "start_date" in cols:
        aggs.append(F.min("start_date").alias("dt_customer"))
    if "used_discount" in cols:
        aggs.append(F.coalesce(F.sum("used_discount"), F.lit(0)).cast("long").alias("used_discount"))
    return purchases.where(F.col("user_session").isNotNull()).groupBy("user_session", "user_id").agg(*aggs)


def rfm_metrics(sessions: DataFrame, as_of: str) -> DataFrame:
    """Per user: fractional days since the last session, session count, total spend."""
    per_user = sessions.groupBy("user_id").agg(
        F.max("date_order").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        exact_sum("money_spent").alias("monetary"))
    return per_user.select(
        "user_id", fractional_days(utc_timestamp(as_of), F.col("_last")).alias("recency"),
        "frequency", "monetary")


def rfm_cutpoints(rfm: DataFrame, probs: Sequence[float] = QUINTILES) -> DataFrame:
    """Exact cut points (metric, p, cut) of the three metrics over users."""
    stacked = long_metrics(rfm, METRICS, key="user_id")
    return quantiles(stacked, "value", probs, by=["metric"]).withColumnRenamed("q", "cut")


def _attach_cuts(rfm: DataFrame, probs: Sequence[float]) -> tuple[DataFrame, Column]:
    stacked = long_metrics(rfm, METRICS, key="user_id")
    cuts = wide_cuts(quantiles(stacked, "value", probs, by=["metric"]), METRICS, probs)
    row = cuts.select(F.struct(*cuts.columns).alias("c")).scalar()
    return rfm, row


def _score(value: Column, cuts: Sequence[Column], ascending: bool) -> Column:
    """Bin index by the first cut the value does not exceed; ties go to the lower bin."""
    n = len(cuts) + 1
    expr = None
    for i, cut in enumerate(cuts):
        score = i + 1 if ascending else n - i
        expr = F.when(value <= cut, F.lit(score)) if expr is None else expr.when(value <= cut, F.lit(score))
    return expr.otherwise(F.lit(n if ascending else 1))


def rfm_quartile_scores(rfm: DataFrame) -> DataFrame:
    """Quartile scores where 1 is best; code 'RFM' and sum 3..12."""
    rfm, c = _attach_cuts(rfm, QUARTILES)
    def cuts(m):
        return [c[f"{m}_{i}"] for i in range(len(QUARTILES))]
    r = _score(F.col("recency"), cuts("recency"), ascending=True)
    f = _score(F.col("frequency"), cuts("frequency"), ascending=False)
    m = _score(F.col("monetary"), cuts("monetary"), ascending=False)
    scored = rfm.select("*", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return scored.withColumns({
        "rfm_code": F.concat(*[F.col(x).cast("string") for x in ("r_score", "f_score", "m_score")]),
        "rfm_sum": F.col("r_score") + F.col("f_score") + F.col("m_score")})


def rfm_score_labels(scores: DataFrame) -> DataFrame:
    """Name each user by the quartile score sum, Champions (3) to Lost (10-12)."""
    expr = None
    for total, name in QUARTILE_LABELS.items():
        cond = F.col("rfm_sum") == total
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return scores.withColumn("label", expr.when(F.col("rfm_sum") >= 10, F.lit(LOST_LABEL)))


def rfm_label_summary(labelled: DataFrame) -> DataFrame:
    """Per label: mean recency, frequency and monetary to one decimal, and users."""
    return labelled.groupBy("label").agg(
        F.bround(F.avg("recency"), 1).alias("recency_mean"),
        F.bround(F.avg("frequency"), 1).alias("frequency_mean"),
        F.bround(F.avg("monetary"), 1).alias("monetary_mean"),
        F.count(F.lit(1)).alias("customers"))


def rfm_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores where 5 is best: recent users get a high R, heavy buyers high F and M."""
    rfm, c = _attach_cuts(rfm, QUINTILES)
    def cuts(m):
        return [c[f"{m}_{i}"] for i in range(len(QUINTILES))]
    r = _score(F.col("recency"), cuts("recency"), ascending=False)
    f = _score(F.col("frequency"), cuts("frequency"), ascending=True)
    m = _score(F.col("monetary"), cuts("monetary"), ascending=True)
    scored = rfm.select("*", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return scored.withColumn(
        "rfm_score", F.concat(*[F.col(x).cast("string") for x in ("r_score", "f_score", "m_score")]))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Name the (R, F) cell of each user; M does not take part."""
    expr = None
    for (r, f), name in SEGMENT_GRID.items():
        cond = (F.col("r_score") == r) & (F.col("f_score") == f)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return scores.withColumn("segment", expr)


def segment_shares(segments: DataFrame) -> DataFrame:
    """Users and percentage of all segmented users per segment."""
    grouped = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    # At most ten segments, so the total over all rows is a tiny window.
    total = F.sum("customers").over(Window.partitionBy())
    return grouped.withColumn("percentage", F.lit(100.0) * F.col("customers") / total)


def period_sessions(purchases: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Purchase sessions cut at the ``snapshots``: ``period`` is the number of them that had passed.

    Each part looks like a purchase, so the parts before a snapshot give the sessions known by then.
    """
    passed = sum((F.col("event_time") >= utc_timestamp(s)).cast("int") for s in snapshots)
    return (purchases.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("user_session", "user_id", passed.alias("period"))
            .agg(F.max("event_time").alias("event_time"), exact_sum("price").alias("price")))


def segment_transitions(parts: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Users per segment at one snapshot and at the next, from ``period_sessions``.

    Every snapshot has its own quintile cuts. ``snapshot_date`` is the later one; users without a
    segment in the earlier one are left out.
    """
    known = [rfm_segments(rfm_quintile_scores(rfm_metrics(purchase_sessions(parts.where(F.col("period") <= i)), s)))
             .select("user_id", F.lit(i).alias("snapshot"), F.lit(s[:10]).cast("date").alias("day"), "segment")
             for i, s in enumerate(snapshots)]
    following = Window.partitionBy("user_id").orderBy("snapshot")
    moves = reduce(DataFrame.unionAll, known).select(
        F.lead("day").over(following).alias("snapshot_date"), F.col("segment").alias("from_segment"),
        F.lead("segment").over(following).alias("to_segment"))
    return (moves.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def session_deals(sessions: DataFrame, segments: DataFrame, cap: int = 5) -> DataFrame:
    """Each purchase session with its user's scores and segment; deals capped at ``cap``."""
    scores = segments.select("user_id", "recency", "frequency", "monetary", "r_score", "f_score",
                             "m_score", "rfm_score", "segment")
    joined = sessions.join(scores, "user_id", "left")
    return joined.withColumn("num_deals", F.least(F.col("used_discount"), F.lit(cap)).cast("long"))


def deal_distribution(deals: DataFrame) -> DataFrame:
    """Sessions per (deal count, segment), with the share of all sessions."""
    grouped = deals.groupBy("num_deals", "segment").agg(F.count(F.lit(1)).alias("sessions"))
    # At most six deal counts times ten segments.
    total = F.sum("sessions").over(Window.partitionBy())
    return grouped.withColumn("share", F.col("sessions") / total)


def heavy_discount_segments(deals: DataFrame, above: int = 3) -> DataFrame:
    """Segment mix of sessions that used more than ``above`` deals."""
    return (deals.where(F.col("num_deals") > above).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("sessions")))


def segment_profile(deals: DataFrame, cols: Sequence[str] = ("money_spent", "quantity", "num_deals",
                                                              "campaign_1", "campaign_2", "campaign_3",
                                                              "campaign_4", "campaign_5")) -> DataFrame:
    """Session-weighted mean of each column per segment (nulls left out of each mean)."""
    return deals.groupBy("segment").agg(*[F.avg(c).cast("double").alias(c) for c in cols])

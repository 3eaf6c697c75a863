"""RFM segmentation queries over the campaign extract and the clickstream."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions.quantiles import approx_quantiles
from ecomlens.operators import profiling, rfm
from ecomlens.plans import inputs
from ecomlens.plans.inputs import STUDY_TIME
from ecomlens.session import run_folder
from ecomlens.sources import checkpoint, jdbc

#: Month ends of the campaign extract.
SNAPSHOTS = ("2019-11-01 00:00:00", "2019-12-01 00:00:00", "2020-01-01 00:00:00", "2020-02-01 00:00:00", STUDY_TIME)

# Purchase sessions of the campaign extract, in DuckDB.
SESSIONS_SQL = """
SELECT user_session, user_id, max(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS date_order,
       count(*) AS quantity, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS money_spent,
       max(campion_1) AS campaign_1, max(campion_2) AS campaign_2, max(campion_3) AS campaign_3,
       max(campion_4) AS campaign_4, max(campion_5) AS campaign_5,
       min(CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE)) AS dt_customer,
       coalesce(sum(used_discount), 0) AS used_discount
FROM campaign_events WHERE event_type = 'purchase' AND user_session IS NOT NULL
GROUP BY user_session, user_id
"""

RFM_SQL = f"""
SELECT user_id,
       (epoch_us(TIMESTAMP '2020-03-01 00:00:00') - epoch_us(max(date_order))) / 86400e6 AS recency,
       count(*) AS frequency, CAST(sum(CAST(money_spent AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM ({SESSIONS_SQL}) GROUP BY user_id
"""

CUTS_SQL = f"""
SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
       quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
FROM ({RFM_SQL})
"""

QUINTILE_SCORES_SQL = f"""
SELECT u.user_id, u.recency, u.frequency, u.monetary,
  CASE WHEN recency <= r[1] THEN 5 WHEN recency <= r[2] THEN 4 WHEN recency <= r[3] THEN 3
       WHEN recency <= r[4] THEN 2 ELSE 1 END AS r_score,
  CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2 WHEN frequency <= f[3] THEN 3
       WHEN frequency <= f[4] THEN 4 ELSE 5 END AS f_score,
  CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2 WHEN monetary <= m[3] THEN 3
       WHEN monetary <= m[4] THEN 4 ELSE 5 END AS m_score
FROM ({RFM_SQL}) u, ({CUTS_SQL}) c
"""

SEGMENTS_SQL = f"""
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
  CASE WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
       WHEN r_score <= 2 AND f_score <= 4 THEN 'at risk'
       WHEN r_score <= 2 THEN 'can''t loose'
       WHEN r_score = 3 AND f_score <= 2 THEN 'about to sleep'
       WHEN r_score = 3 AND f_score = 3 THEN 'need attention'
       WHEN r_score = 3 THEN 'loyal customers'
       WHEN r_score = 4 AND f_score = 1 THEN 'promising'
       WHEN r_score = 4 AND f_score <= 3 THEN 'potential loyalists'
       WHEN r_score = 4 THEN 'loyal customers'
       WHEN f_score = 1 THEN 'new customers'
       WHEN f_score <= 3 THEN 'potential loyalists'
       ELSE 'champions' END AS segment
FROM ({QUINTILE_SCORES_SQL})
"""

DEALS_SQL = f"""
SELECT s.*, g.recency, g.frequency, g.monetary, g.r_score, g.f_score, g.m_score, g.rfm_score, g.segment,
       least(s.used_discount, 5) AS num_deals
FROM ({SESSIONS_SQL}) s LEFT JOIN ({SEGMENTS_SQL}) g USING (user_id)
"""

CLICK_RFM_SQL = """
SELECT user_id, (epoch_us(TIMESTAMP '2020-03-01 00:00:00') - epoch_us(max(t))) / 86400e6 AS recency,
       count(DISTINCT user_session) AS frequency,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM (SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS t, * EXCLUDE (event_time) FROM clickstream)
WHERE event_type = 'purchase' AND t IS NOT NULL AND user_session IS NOT NULL
GROUP BY user_id
"""

QUARTILE_SCORES_SQL = f"""
WITH u AS ({CLICK_RFM_SQL}),
c AS (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
             quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m FROM u),
s AS (SELECT u.*,
  CASE WHEN recency <= r[1] THEN 1 WHEN recency <= r[2] THEN 2 WHEN recency <= r[3] THEN 3 ELSE 4 END AS r_score,
  CASE WHEN frequency <= f[1] THEN 4 WHEN frequency <= f[2] THEN 3 WHEN frequency <= f[3] THEN 2 ELSE 1 END AS f_score,
  CASE WHEN monetary <= m[1] THEN 4 WHEN monetary <= m[2] THEN 3 WHEN monetary <= m[3] THEN 2 ELSE 1 END AS m_score
  FROM u, c)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       r_score + f_score + m_score AS rfm_sum,
       CASE r_score + f_score + m_score WHEN 3 THEN 'Champions' WHEN 4 THEN 'Loyal Customers'
         WHEN 5 THEN 'Potential Loyalist' WHEN 6 THEN 'Promising' WHEN 7 THEN 'About To Sleep'
         WHEN 8 THEN 'Can’t Lose Them' WHEN 9 THEN 'Hibernating' ELSE 'Lost' END AS label
FROM s
"""


def purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sessions of the campaign extract: latest time, rows, spend, flags, signup, discounts."""
    return inputs.campaign_sessions(spark, folder)


PURCHASE_SESSIONS_SQL = SESSIONS_SQL


def rfm_metrics(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return inputs.campaign_rfm(spark, folder, as_of)


RFM_METRICS_SQL = RFM_SQL


def rfm_cutpoints(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Exact quintile cuts of the three metrics."""
    return rfm.rfm_cutpoints(inputs.campaign_rfm(spark, folder, as_of))


RFM_CUTPOINTS_SQL = f"""
SELECT metric, p, cut FROM (
  SELECT 'recency' AS metric, unnest([0.2, 0.4, 0.6, 0.8]) AS p, unnest(r) AS cut FROM ({CUTS_SQL})
  UNION ALL SELECT 'frequency', unnest([0.2, 0.4, 0.6, 0.8]), unnest(f) FROM ({CUTS_SQL})
  UNION ALL SELECT 'monetary', unnest([0.2, 0.4, 0.6, 0.8]), unnest(m) FROM ({CUTS_SQL}))
"""


def rfm_cutpoints_approx(spark: SparkSession, folder: str, as_of: str = STUDY_TIME,
                         accuracy: int = 10_000) -> DataFrame:
    """Sketch quintile cuts, each an observed metric value, for very many customers."""
    stacked = profiling.long_metrics(inputs.campaign_rfm(spark, folder, as_of), rfm.METRICS, key="user_id")
    return approx_quantiles(stacked, "value", rfm.QUINTILES, by=["metric"], accuracy=accuracy).select(
        "metric", "p", F.col("q").alias("cut"))


def rfm_quintile_scores(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Quintile scores, 5 best, with a three-digit code."""
    scores = rfm.rfm_quintile_scores(inputs.campaign_rfm(spark, folder, as_of))
    return scores.select("user_id", "r_score", "f_score", "m_score", "rfm_score")


RFM_QUINTILE_SCORES_SQL = f"SELECT user_id, r_score, f_score, m_score, rfm_score FROM ({SEGMENTS_SQL})"


def rfm_segments(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Named segments from the quintile (R, F) cells."""
    return inputs.campaign_segments(spark, folder, as_of).select(
        "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "segment")


RFM_SEGMENTS_SQL = SEGMENTS_SQL


def segment_shares(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Customers and percentage per segment."""
    return rfm.segment_shares(inputs.campaign_segments(spark, folder, as_of))


SEGMENT_SHARES_SQL = f"""
SELECT segment, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM ({SEGMENTS_SQL}) GROUP BY segment
"""


def segment_transitions(spark: SparkSession, folder: str, snapshots: tuple[str, ...] = SNAPSHOTS) -> DataFrame:
    """Customers who moved from one quintile segment to another, or stayed, between monthly snapshots."""
    parts = rfm.period_sessions(inputs.campaign_purchases(spark, folder), snapshots)
    return rfm.segment_transitions(checkpoint.checkpoint_table(parts, run_folder(spark, "session-parts")), snapshots)


def _snapshot_sql(snapshot: str) -> str:
    """Segments as they were at a snapshot, from the events before it."""
    before = f"try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') < TIMESTAMP '{snapshot}'"
    return (SEGMENTS_SQL.replace(f"TIMESTAMP '{STUDY_TIME}'", f"TIMESTAMP '{snapshot}'")
            .replace("FROM campaign_events WHERE", f"FROM campaign_events WHERE {before} AND"))


SEGMENT_TRANSITIONS_SQL = " UNION ALL ".join(f"""
SELECT DATE '{later[:10]}' AS snapshot_date, a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM ({_snapshot_sql(earlier)}) a JOIN ({_snapshot_sql(later)}) b USING (user_id) GROUP BY ALL
""" for earlier, later in pairwise(SNAPSHOTS))


def session_deals(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Purchase sessions with user scores, segment and deals capped at five."""
    return inputs.campaign_deals(spark, folder, as_of).select(
        "user_session", "user_id", "money_spent", "r_score", "f_score", "m_score", "segment", "num_deals")


SESSION_DEALS_SQL = f"""
SELECT user_session, user_id, money_spent, r_score, f_score, m_score, segment, num_deals FROM ({DEALS_SQL})
"""


def deal_distribution(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Sessions per (deal count, segment) and share of all sessions."""
    return rfm.deal_distribution(inputs.campaign_deals(spark, folder, as_of))


DEAL_DISTRIBUTION_SQL = f"""
SELECT num_deals, segment, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM ({DEALS_SQL}) GROUP BY num_deals, segment
"""


def heavy_discount_segments(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Segment mix of sessions with more than three deals."""
    return rfm.heavy_discount_segments(inputs.campaign_deals(spark, folder, as_of))


HEAVY_DISCOUNT_SEGMENTS_SQL = f"""
SELECT segment, count(*) AS sessions FROM ({DEALS_SQL}) WHERE num_deals > 3 GROUP BY segment
"""


def segment_profile(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Session-weighted means of spend, quantity, deals and campaign flags per segment."""
    return rfm.segment_profile(inputs.campaign_deals(spark, folder, as_of))


SEGMENT_PROFILE_SQL = f"""
SELECT segment, avg(money_spent) AS money_spent, avg(quantity) AS quantity, avg(num_deals) AS num_deals,
       avg(campaign_1) AS campaign_1, avg(campaign_2) AS campaign_2, avg(campaign_3) AS campaign_3,
       avg(campaign_4) AS campaign_4, avg(campaign_5) AS campaign_5
FROM ({DEALS_SQL}) GROUP BY segment
"""


def describe_rfm_metrics(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each metric."""
    return profiling.describe_metrics(inputs.campaign_rfm(spark, folder, as_of), rfm.METRICS)


DESCRIBE_RFM_METRICS_SQL = f"""
SELECT metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (UNPIVOT (SELECT recency, CAST(frequency AS DOUBLE) AS frequency, monetary FROM ({RFM_SQL}))
      ON recency, frequency, monetary INTO NAME metric VALUE v)
GROUP BY metric
"""


def rfm_metric_histogram(spark: SparkSession, folder: str, as_of: str = STUDY_TIME, bins: int = 10) -> DataFrame:
    """Users per equal-width bin of each metric."""
    return profiling.metric_histogram(inputs.campaign_rfm(spark, folder, as_of), rfm.METRICS, bins)


def rfm_quartile_scores(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Quartile scores of clickstream buyers, 1 best, with code and sum."""
    scores = rfm.rfm_quartile_scores(inputs.clickstream_rfm(spark, folder, as_of))
    return scores.select("user_id", "r_score", "f_score", "m_score", "rfm_code", "rfm_sum")


RFM_QUARTILE_SCORES_SQL = f"""
SELECT user_id, r_score, f_score, m_score, rfm_code, rfm_sum FROM ({QUARTILE_SCORES_SQL})
"""


def rfm_score_labels(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Label of each clickstream buyer by quartile score sum."""
    labelled = rfm.rfm_score_labels(rfm.rfm_quartile_scores(inputs.clickstream_rfm(spark, folder, as_of)))
    return labelled.select("user_id", "rfm_sum", "label")


RFM_SCORE_LABELS_SQL = f"SELECT user_id, rfm_sum, label FROM ({QUARTILE_SCORES_SQL})"


def rfm_label_summary(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Mean metrics to one decimal and users per quartile label."""
    labelled = rfm.rfm_score_labels(rfm.rfm_quartile_scores(inputs.clickstream_rfm(spark, folder, as_of)))
    return rfm.rfm_label_summary(labelled)


def rfm_quartile_job(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Clickstream purchases to labelled quartile scores, via a saved session checkpoint.

    Reads the export with its declared schema, saves the purchase sessions as
    a Parquet table in the shared folder and scores from the reloaded copy,
    so a lost executor never recomputes the scan.
    """
    from ecomlens.sources.tables import read_clickstream, table_path
    from ecomlens.operators import cleaning
    raw = read_clickstream(spark, table_path(folder, "clickstream"))
    events = cleaning.normalize_events(raw)
    sessions = rfm.purchase_sessions(cleaning.purchases_only(events.where(F.col("event_time").isNotNull())))
    saved = checkpoint.checkpoint_table(sessions, run_folder(spark, "purchase-sessions"))
    labelled = rfm.rfm_score_labels(rfm.rfm_quartile_scores(rfm.rfm_metrics(saved, as_of)))
    return labelled.select("user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                           "rfm_code", "rfm_sum", "label")


RFM_QUARTILE_JOB_SQL = f"""
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_code, rfm_sum, label
FROM ({QUARTILE_SCORES_SQL})
"""


def checkpoint_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sessions written to a Parquet folder and read back with their schema."""
    sessions = inputs.campaign_sessions(spark, folder)
    return checkpoint.checkpoint_table(sessions, run_folder(spark, "checkpoint"))


CHECKPOINT_ROUND_TRIP_SQL = SESSIONS_SQL


def segments_jdbc_round_trip(spark: SparkSession, folder: str, as_of: str = STUDY_TIME,
                             url: str | None = None) -> DataFrame:
    """Quintile segments appended to a SQL table and read back; without ``url``, in a private database."""
    segments = rfm_segments(spark, folder, as_of)
    url = url or jdbc.private_database_url("segments")
    jdbc.write_segments(segments, url, "rfm_segments")
    return jdbc.read_warehouse(spark, url, "rfm_segments", schema=segments.schema, partition_column="user_id")


SEGMENTS_JDBC_ROUND_TRIP_SQL = SEGMENTS_SQL


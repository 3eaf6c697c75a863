"""Customer lifetime value queries and the segmentation jobs built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.operators import clv, rfm
from ecomlens.plans import inputs
from ecomlens.plans.inputs import STUDY_DATE, STUDY_TIME
from ecomlens.plans.segmentation import RFM_SQL, SESSIONS_SQL
from ecomlens.sources import jdbc

# Fixed model parameters for scoring without a fit.
PURCHASE_PARAMS = clv.PurchaseParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND_PARAMS = clv.SpendParams(p=6.0, q=4.0, v=15.0)

CLV_INPUTS_SQL = f"""
WITH d AS (SELECT user_id, CAST(date_order AS DATE) AS day, sum(money_spent) AS spend
           FROM ({SESSIONS_SQL}) GROUP BY 1, 2),
u AS (SELECT user_id, count(*) AS days, min(day) AS first, max(day) AS last, sum(spend) AS total,
             arg_min(spend, day) AS first_spend FROM d GROUP BY user_id)
SELECT user_id, days - 1 AS x, CAST(last - first AS DOUBLE) AS tx,
       CAST(DATE '2020-03-01' - first AS DOUBLE) AS t,
       CASE WHEN days > 1 THEN (total - first_spend) / (days - 1) ELSE 0.0 END AS m
FROM u
"""


def _inputs(spark: SparkSession, folder: str, as_of_date: str = STUDY_DATE) -> DataFrame:
    return clv.clv_inputs(inputs.campaign_sessions(spark, folder), as_of_date)


def clv_inputs(spark: SparkSession, folder: str, as_of_date: str = STUDY_DATE) -> DataFrame:
    """Repeat purchase days, recency, age and mean repeat spend per customer."""
    return _inputs(spark, folder, as_of_date)


def signup_clv_inputs(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Lifetime-value inputs with the age counted from signup, one row per purchase session."""
    sessions = inputs.campaign_sessions(spark, folder)
    return clv.signup_clv_inputs(sessions, rfm.rfm_metrics(sessions, as_of))


SIGNUP_CLV_INPUTS_SQL = f"""
SELECT user_session, user_id, frequency, recency,
       CAST(max(dt_customer) OVER () - dt_customer + 90 AS DOUBLE) AS t, monetary
FROM ({SESSIONS_SQL}) JOIN ({RFM_SQL}) USING (user_id)
"""


def probability_alive(spark: SparkSession, folder: str) -> DataFrame:
    """Probability each customer is still active, under fixed BG/NBD parameters."""
    return clv.probability_alive(_inputs(spark, folder), PURCHASE_PARAMS)


PROBABILITY_ALIVE_SQL = f"""
SELECT user_id, CASE WHEN x > 0 THEN 1.0 / (1.0 + 0.793 / (2.426 + x - 1)
                     * pow((4.414 + t) / (4.414 + tx), 0.243 + x)) ELSE 1.0 END AS p_alive
FROM ({CLV_INPUTS_SQL})
"""


def expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Expected purchases in the next 90 days, two decimals."""
    return clv.expected_purchases(_inputs(spark, folder), PURCHASE_PARAMS, 90.0)


def expected_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Expected spend per transaction under fixed Gamma-Gamma parameters."""
    return clv.expected_spend(_inputs(spark, folder), SPEND_PARAMS)


EXPECTED_SPEND_SQL = f"SELECT user_id, 6.0 * (15.0 + x * m) / (6.0 * x + 3.0) AS expected_spend FROM ({CLV_INPUTS_SQL})"


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month discounted CLV, and the rounded product of purchases and spend."""
    return clv.lifetime_value(_inputs(spark, folder), PURCHASE_PARAMS, SPEND_PARAMS)


def profitability_labels(spark: SparkSession, folder: str) -> DataFrame:
    """'profitable' or 'Non-profitable' per customer from predicted CLV."""
    labelled = clv.profitability_labels(lifetime_value(spark, folder))
    return labelled.select("user_id", "predicted_clv", "clv_label")


def _profile_table(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    labels = profitability_labels(spark, folder)
    metrics = inputs.campaign_rfm(spark, folder, as_of)
    flags = inputs.campaign_purchases(spark, folder).groupBy("user_id").agg(
        *[F.max(f"campaign_{i}").alias(f"campaign_{i}") for i in range(1, 6)])
    return labels.join(metrics, "user_id", "left").join(flags, "user_id", "left")


PROFILE_COLUMNS = ["recency", "frequency", "monetary", *[f"campaign_{i}" for i in range(1, 6)]]


def profitability_profile(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Share of each label and the mean RFM metrics and campaign flags of its customers."""
    return clv.profitability_profile(_profile_table(spark, folder, as_of), PROFILE_COLUMNS)


def fit_purchase_model(spark: SparkSession, folder: str, penalizer: float = 0.01) -> DataFrame:
    """Penalised maximum-likelihood BG/NBD parameters as one row."""
    params, _ = clv.fit_purchase_model(_inputs(spark, folder), penalizer)
    return spark.createDataFrame([(params.r, params.alpha, params.a, params.b)],
                                 "r double, alpha double, a double, b double")


def fit_spend_model(spark: SparkSession, folder: str, penalizer: float = 0.01) -> DataFrame:
    """Penalised maximum-likelihood Gamma-Gamma parameters as one row."""
    params, _ = clv.fit_spend_model(_inputs(spark, folder), penalizer)
    return spark.createDataFrame([(params.p, params.q, params.v)], "p double, q double, v double")


SEGMENTED_COLUMNS = ["user_session", "user_id", "date_order", "quantity", "money_spent", "recency",
                     "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "segment",
                     "num_deals", "t", "predicted_clv", "manual_predicted_clv", "clv_label"]


def segmented_sessions(deals: DataFrame, clv_inputs_df: DataFrame, values: DataFrame) -> DataFrame:
    """Sessions with scores and one CLV row per customer (never one per session pair)."""
    per_user = (clv.profitability_labels(values).join(clv_inputs_df.select("user_id", "t"), "user_id"))
    return deals.join(per_user, "user_id", "left")


def segmented_table(spark: SparkSession, folder: str, as_of: str = STUDY_TIME, url: str | None = None) -> DataFrame:
    """Session-grain segment table with scores, deals and customer CLV, appended to the SQL database at ``url``."""
    ins = _inputs(spark, folder)
    table = segmented_sessions(inputs.campaign_deals(spark, folder, as_of), ins,
                               clv.lifetime_value(ins, PURCHASE_PARAMS, SPEND_PARAMS)).select(*SEGMENTED_COLUMNS)
    url = url or jdbc.private_database_url("segment-table")
    jdbc.write_segments(table, url, "customer_segments")
    return jdbc.read_warehouse(spark, url, "customer_segments", schema=table.schema, partition_column="user_id")


def campaign_segmentation_job(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    """Campaign extract end to end: segments, fitted CLV and profitability per customer.

    Fits both CLV models on the extract, scores every customer and returns
    one row per customer with metrics, scores, segment, CLV and label.
    """
    ins = _inputs(spark, folder)
    purchase, _ = clv.fit_purchase_model(ins)
    spend, _ = clv.fit_spend_model(ins)
    values = clv.profitability_labels(clv.lifetime_value(ins, purchase, spend))
    segments = inputs.campaign_segments(spark, folder, as_of)
    return segments.join(values, "user_id", "left").select(
        "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
        "segment", "predicted_clv", "manual_predicted_clv", "clv_label")


def warehouse_segmentation_job(spark: SparkSession, folder: str, as_of: str = STUDY_TIME,
                               url: str | None = None) -> DataFrame:
    """Star schema from change messages to the 25-column session segment table in SQL.

    Builds the warehouse tables, stores them in a SQL database, reads them
    back joined to event grain, builds purchase sessions, quintile segments,
    fitted CLV and labels, and appends the segment table.
    """
    from ecomlens.plans import warehouse as wh_plans
    events = wh_plans.warehouse_events_from_sql(spark, folder, url)
    purchases = events.where(F.col("event_type") == "purchase").select(
        F.col("event_date").cast("timestamp").alias("event_time"), "price", "user_id", "user_session",
        *[f"campaign_{i}" for i in range(1, 6)], "start_date", "used_discount")
    sessions = rfm.purchase_sessions(purchases)
    segments = rfm.rfm_segments(rfm.rfm_quintile_scores(rfm.rfm_metrics(sessions, as_of)))
    deals = rfm.session_deals(sessions, segments)
    ins = clv.clv_inputs(sessions, as_of[:10])
    purchase, _ = clv.fit_purchase_model(ins)
    spend, _ = clv.fit_spend_model(ins)
    values = clv.lifetime_value(ins, purchase, spend)
    table = segmented_sessions(deals, ins, values).select(
        "date_order", "user_id", "quantity", "money_spent", *[f"campaign_{i}" for i in range(1, 6)],
        "dt_customer", "used_discount", "recency", "frequency", "monetary", "r_score", "f_score",
        "m_score", "rfm_score", "segment", "num_deals", "t", "predicted_clv", "manual_predicted_clv",
        "clv_label")
    url = url or jdbc.private_database_url("segments")
    jdbc.write_segments(table, url, "segments")
    return jdbc.read_warehouse(spark, url, "segments", schema=table.schema, partition_column="user_id")


def clv_backtest_job(spark: SparkSession, folder: str, start: str = "2020-01-01") -> DataFrame:
    """Purchases and revenue predicted from the time before ``start``, beside those of the 60 days after."""
    return clv.backtest(inputs.campaign_sessions(spark, folder), start)

"""Cleaning and profiling queries over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.operators import cleaning, features, profiling
from ecomlens.plans import inputs
from ecomlens.sources.tables import read_table

# Parsed clickstream rows in DuckDB, shared by the reference SQL below.
EVENTS_SQL = """
SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time, event_type, product_id,
       category_id, category_code, brand, price, user_id, user_session
FROM clickstream
"""

# Known events with repeated carts of a (product, user, session) reduced to the earliest.
FEATURE_EVENTS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
k AS (SELECT * FROM e WHERE event_time IS NOT NULL AND event_type IN ('view', 'cart', 'purchase'))
SELECT * FROM k WHERE event_type <> 'cart'
UNION ALL
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, user_id, user_session
                                   ORDER BY event_time, category_id, category_code, brand, price) AS rn
      FROM k WHERE event_type = 'cart') WHERE rn = 1
"""


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clickstream: UTC event time, long ids, double price; every row kept."""
    return inputs.normalized_clickstream(spark, folder)


NORMALIZE_EVENTS_SQL = EVENTS_SQL


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows of the campaign extract with parsed time and signup date."""
    p = inputs.campaign_purchases(spark, folder)
    return p.select("event_time", "price", "user_id", "user_session",
                    *[f"campaign_{i}" for i in range(1, 6)], "start_date", "used_discount")


PURCHASE_EVENTS_SQL = """
SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time, price, user_id, user_session,
       campion_1 AS campaign_1, campion_2 AS campaign_2, campion_3 AS campaign_3,
       campion_4 AS campaign_4, campion_5 AS campaign_5,
       CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS start_date, used_discount
FROM campaign_events WHERE event_type = 'purchase'
"""


def dedupe_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Known events with at most one (the earliest) cart per product, user and session."""
    return inputs.feature_events(spark, folder)


DEDUPE_CARTS_SQL = FEATURE_EVENTS_SQL


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rows with null brand and category code replaced by 'other'."""
    raw = read_table(spark, folder, "churn_training")
    filled = cleaning.fill_missing(raw, {"brand": "other", "category_code": "other"})
    return filled.select("row_index", "brand", "category_code", "event_type", "category_id", "price",
                         "churn_1", "churn_2")


FILL_MISSING_TEXT_SQL = """
SELECT row_index, coalesce(brand, 'other') AS brand, coalesce(category_code, 'other') AS category_code,
       event_type, category_id, price, churn_1, churn_2
FROM churn_training
"""


def drop_sparse_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rows after the 5% null rule on churn_1, then on churn_2."""
    raw = read_table(spark, folder, "churn_training")
    out = cleaning.drop_sparse_nulls(cleaning.drop_sparse_nulls(raw, "churn_1"), "churn_2")
    return out.select("row_index", "event_type", "category_id", "brand", "price", "churn_1", "churn_2")


DROP_SPARSE_NULLS_SQL = """
WITH a AS (SELECT * FROM churn_training
           WHERE churn_1 IS NOT NULL
              OR (SELECT count(*) FILTER (WHERE churn_1 IS NULL) / count(*) FROM churn_training) >= 0.05),
b AS (SELECT * FROM a
      WHERE churn_2 IS NOT NULL OR (SELECT count(*) FILTER (WHERE churn_2 IS NULL) / count(*) FROM a) >= 0.05)
SELECT row_index, event_type, category_id, brand, price, churn_1, churn_2 FROM b
"""


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct clickstream row."""
    return cleaning.drop_duplicate_rows(inputs.clickstream(spark, folder))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM clickstream"


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of each clickstream column."""
    return profiling.null_counts(inputs.clickstream(spark, folder))


NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(event_time) AS event_time, count(*) - count(event_type) AS event_type,
                count(*) - count(product_id) AS product_id, count(*) - count(category_id) AS category_id,
                count(*) - count(category_code) AS category_code, count(*) - count(brand) AS brand,
                count(*) - count(price) AS price, count(*) - count(user_id) AS user_id,
                count(*) - count(user_session) AS user_session FROM clickstream)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""


def event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Event types with count and share of all rows."""
    return profiling.event_mix(inputs.clickstream(spark, folder))


EVENT_MIX_SQL = """
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM clickstream GROUP BY event_type
"""


def cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of the clickstream's keys."""
    return profiling.cardinalities(inputs.clickstream(spark, folder))


CARDINALITIES_SQL = """
SELECT count(DISTINCT product_id) AS products, count(DISTINCT category_id) AS categories,
       count(DISTINCT category_code) AS category_codes, count(DISTINCT brand) AS brands,
       count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions
FROM clickstream
"""


def single_category_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products seen under one category id, and under several."""
    return profiling.single_category_products(inputs.clickstream(spark, folder))


SINGLE_CATEGORY_PRODUCTS_SQL = """
SELECT count(*) FILTER (WHERE n = 1) AS single_category, count(*) FILTER (WHERE n > 1) AS multi_category,
       count(*) AS products
FROM (SELECT product_id, count(DISTINCT category_id) AS n FROM clickstream GROUP BY product_id)
"""


def coded_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with and without a category code."""
    return profiling.coded_categories(inputs.clickstream(spark, folder))


CODED_CATEGORIES_SQL = """
SELECT count(*) AS categories, count(*) FILTER (WHERE coded) AS coded, count(*) FILTER (WHERE NOT coded) AS uncoded
FROM (SELECT category_id, bool_or(category_code IS NOT NULL) AS coded FROM clickstream GROUP BY category_id)
"""


def daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions and events per UTC day."""
    return profiling.daily_sessions(inputs.normalized_clickstream(spark, folder))


DAILY_SESSIONS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_session) AS sessions, count(*) AS events
FROM ({EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw views, carts, purchases per (user, product), null when absent."""
    return profiling.pair_counts(inputs.clickstream(spark, folder))


PAIR_COUNTS_SQL = """
SELECT user_id, product_id, sum(CASE WHEN event_type = 'view' THEN 1 END) AS views,
       sum(CASE WHEN event_type = 'cart' THEN 1 END) AS carts,
       sum(CASE WHEN event_type = 'purchase' THEN 1 END) AS purchases
FROM clickstream GROUP BY user_id, product_id
"""


def global_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide conversion rates from all raw rows."""
    return features.global_rates(inputs.clickstream(spark, folder))


GLOBAL_RATES_SQL = """
SELECT views, carts, purchases, purchases / nullif(views, 0) AS purchase_per_view,
       carts / nullif(views, 0) AS cart_per_view, purchases / nullif(carts, 0) AS purchase_per_cart
FROM (SELECT count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM clickstream)
"""


def top_carted_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k (user, product) pairs with most raw carts."""
    from ecomlens.functions.ranking import top_k
    pairs = profiling.pair_counts(inputs.clickstream(spark, folder))
    carts = F.coalesce(F.col("carts"), F.lit(0))
    ranked = top_k(pairs.withColumn("carts", carts), [F.col("carts").desc(), F.col("user_id"),
                                                       F.col("product_id")], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "product_id", "carts")


TOP_CARTED_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY carts DESC, user_id, product_id) AS INTEGER) AS rank,
       user_id, product_id, carts
FROM (SELECT user_id, product_id, coalesce(carts, 0) AS carts FROM ({PAIR_COUNTS_SQL}))
ORDER BY rank LIMIT 20
"""


def user_history_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each user's k products with most purchases (then views, then smaller id)."""
    from ecomlens.functions.ranking import top_k
    pairs = profiling.pair_counts(inputs.clickstream(spark, folder)).select(
        "user_id", "product_id", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("views", F.lit(0)).alias("views"))
    ranked = top_k(pairs, [F.col("purchases").desc(), F.col("views").desc(), F.col("product_id")], k,
                   by=["user_id"])
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "purchases", "views")


USER_HISTORY_TOP_SQL = f"""
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY purchases DESC, views DESC, product_id)
                       AS INTEGER) AS rank, product_id, purchases, views
  FROM (SELECT user_id, product_id, coalesce(purchases, 0) AS purchases, coalesce(views, 0) AS views
        FROM ({PAIR_COUNTS_SQL})))
WHERE rank <= 20
"""


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions that viewed, carted and bought, with step conversion rates."""
    return profiling.session_funnel(inputs.normalized_clickstream(spark, folder))


SESSION_FUNNEL_SQL = f"""
WITH f AS (SELECT CAST(event_time AS DATE) AS event_date, user_session, user_id,
                  max(CAST(event_type = 'view' AS INTEGER)) AS v, max(CAST(event_type = 'cart' AS INTEGER)) AS c,
                  max(CAST(event_type = 'purchase' AS INTEGER)) AS p
           FROM ({EVENTS_SQL}) WHERE event_time IS NOT NULL AND user_session IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT event_date, count(*) AS sessions, sum(v) AS viewing_sessions, sum(c) AS carting_sessions,
             sum(p) AS buying_sessions FROM f GROUP BY event_date)
SELECT *, carting_sessions / nullif(viewing_sessions, 0) AS cart_rate,
       buying_sessions / nullif(carting_sessions, 0) AS purchase_rate
FROM d
"""

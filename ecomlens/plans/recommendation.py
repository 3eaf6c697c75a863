"""Feature, interaction and recommendation queries over the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions.dates import utc_timestamp
from ecomlens.functions.ranking import top_k
from ecomlens.operators import features as feat
from ecomlens.operators import baskets, cleaning, paths, served
from ecomlens.operators import recommend as rec
from ecomlens.plans import inputs
from ecomlens.plans.profiling import EVENTS_SQL, FEATURE_EVENTS_SQL
from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table
from ecomlens.sources.tables import read_table
from ecomlens.streaming.feeds import parse_recommendations

ALS_SEED = 42
ANCHOR_COUNT = 20
NEIGHBOURS = 50

PRODUCT_FEATURES_SQL = f"""
SELECT product_id, arg_min_null(category_id, (event_time, category_id, category_code IS NULL, category_code)) AS category_id,
       arg_min_null(category_code, (event_time, category_id, category_code IS NULL, category_code)) AS category_code,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, avg(price) AS price,
       min(event_time) AS first_date, max(event_time) AS last_date,
       count(*) FILTER (WHERE event_type = 'purchase') / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS purchase_per_view,
       count(*) FILTER (WHERE event_type = 'cart') / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS cart_per_view,
       CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN count(*) FILTER (WHERE event_type = 'purchase')
            ELSE count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'cart') END
         AS purchase_per_cart
FROM ({FEATURE_EVENTS_SQL}) GROUP BY product_id
"""

CATEGORY_FEATURES_SQL = f"""
WITH e AS ({FEATURE_EVENTS_SQL}),
c AS (SELECT category_id, arg_min_null(category_code, (event_time, category_code IS NULL, category_code)) AS category_code,
             count(DISTINCT product_id) AS number_of_products,
             count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM e GROUP BY category_id),
f AS (SELECT product_id, arg_min(category_id, (event_time, price, category_id)) AS category_id,
             arg_min(price, (event_time, price, category_id)) AS price FROM e GROUP BY product_id),
a AS (SELECT category_id, avg(price) AS average_price FROM f GROUP BY category_id)
SELECT c.category_id, category_code, number_of_products, views, carts, purchases,
       purchases / nullif(views, 0) AS purchase_per_view, carts / nullif(views, 0) AS cart_per_view,
       CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart, average_price
FROM c JOIN a USING (category_id)
"""

RELATIVE_PRICE_SQL = f"""
WITH p AS ({PRODUCT_FEATURES_SQL}),
q AS (SELECT category_id, quantile_disc(price, 0.25) AS q1, quantile_disc(price, 0.5) AS med,
             quantile_disc(price, 0.75) AS q3 FROM p GROUP BY category_id)
SELECT product_id, category_id, price,
       greatest(-5.0, least(5.0, (price - med) / greatest(q3 - q1, 1.0))) AS relative_price
FROM p JOIN q USING (category_id)
"""

SMOOTH_CATEGORY_RATES_SQL = f"""
WITH c AS ({CATEGORY_FEATURES_SQL}),
g AS (SELECT count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view') AS ppv,
             count(*) FILTER (WHERE event_type = 'cart') / count(*) FILTER (WHERE event_type = 'view') AS cpv,
             count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'cart') AS ppc
      FROM clickstream)
SELECT category_id,
  CASE WHEN views < 2000 THEN (coalesce(purchase_per_view, 0) * views + g.ppv * (2000 - views)) / 2000 ELSE purchase_per_view END AS purchase_per_view,
  CASE WHEN views < 2000 THEN (coalesce(cart_per_view, 0) * views + g.cpv * (2000 - views)) / 2000 ELSE cart_per_view END AS cart_per_view,
  CASE WHEN carts < 200 THEN (coalesce(purchase_per_cart, 0) * carts + g.ppc * (200 - carts)) / 200 ELSE purchase_per_cart END AS purchase_per_cart
FROM c, g
"""

SMOOTH_PRODUCT_RATES_SQL = f"""
WITH p AS ({PRODUCT_FEATURES_SQL}), s AS ({SMOOTH_CATEGORY_RATES_SQL})
SELECT product_id,
  CASE WHEN views < 1000 THEN (coalesce(p.purchase_per_view, 0) * views + s.purchase_per_view * (1000 - views)) / 1000 ELSE p.purchase_per_view END AS purchase_per_view,
  CASE WHEN views < 1000 THEN (coalesce(p.cart_per_view, 0) * views + s.cart_per_view * (1000 - views)) / 1000 ELSE p.cart_per_view END AS cart_per_view,
  CASE WHEN carts < 100 THEN (coalesce(p.purchase_per_cart, 0) * carts + s.purchase_per_cart * (100 - carts)) / 100 ELSE p.purchase_per_cart END AS purchase_per_cart
FROM p JOIN s USING (category_id)
"""

RECENCY_WEIGHTS_SQL = f"""
WITH e AS ({FEATURE_EVENTS_SQL})
SELECT user_id, product_id, event_type, event_time,
       pow(0.5, ((epoch_us((SELECT max(event_time) FROM e)) - epoch_us(event_time)) / 86400e6) / 20.0) AS weight
FROM e
"""

DECAYED_INTERACTIONS_SQL = f"""
SELECT user_id, product_id, coalesce(sum(weight) FILTER (WHERE event_type = 'view'), 0) AS views,
       coalesce(sum(weight) FILTER (WHERE event_type = 'cart'), 0) AS carts,
       coalesce(sum(weight) FILTER (WHERE event_type = 'purchase'), 0) AS purchases
FROM ({RECENCY_WEIGHTS_SQL}) GROUP BY user_id, product_id
"""

INTERACTION_MATRIX_SQL = f"""
SELECT *, least(2.0, log10(1 + 0.1 * views + 0.3 * carts + 1.0 * purchases)) AS interaction
FROM ({DECAYED_INTERACTIONS_SQL})
"""

USER_FEATURES_SQL = f"""
WITH e AS ({FEATURE_EVENTS_SQL}), r AS ({RELATIVE_PRICE_SQL}),
u AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             count(DISTINCT product_id) FILTER (WHERE event_type = 'view') AS distinct_products_viewed,
             count(DISTINCT product_id) FILTER (WHERE event_type = 'cart') AS distinct_products_carted,
             count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS distinct_products_purchased,
             avg(e.price) FILTER (WHERE event_type = 'view') AS average_price_viewed,
             avg(e.price) FILTER (WHERE event_type = 'purchase') AS average_price_purchased,
             avg(r.relative_price) FILTER (WHERE event_type = 'view') AS avg_relative_price_viewed,
             avg(r.relative_price) FILTER (WHERE event_type = 'purchase') AS avg_relative_price_purchased,
             min(event_time) AS first_date, max(event_time) AS last_date
      FROM e LEFT JOIN r USING (product_id) GROUP BY user_id)
SELECT *, CASE WHEN views = 0 THEN purchases ELSE purchases / views END AS purchase_per_view,
       CASE WHEN views = 0 THEN carts ELSE carts / views END AS cart_per_view,
       CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart
FROM u
"""

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank, product_id, purchases, views,
       purchase_per_view
FROM ({PRODUCT_FEATURES_SQL}) ORDER BY rank LIMIT 50
"""

TOP_INTERACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY interaction DESC, user_id, product_id) AS INTEGER) AS rank, user_id,
       product_id, interaction
FROM ({INTERACTION_MATRIX_SQL}) ORDER BY rank LIMIT 20
"""

STAND_IN_VECTORS_SQL = f"""
SELECT product_id, purchases, [ln(1 + views) / n, ln(1 + carts) / n, ln(1 + purchases) / n] AS v
FROM (SELECT *, sqrt(ln(1 + views) ^ 2 + ln(1 + carts) ^ 2 + ln(1 + purchases) ^ 2) AS n
      FROM ({PRODUCT_FEATURES_SQL}))
"""

SIMILAR_ITEMS_EXACT_SQL = f"""
WITH v AS ({STAND_IN_VECTORS_SQL}),
a AS (SELECT product_id AS anchor_id, v AS av FROM v ORDER BY purchases DESC, product_id LIMIT 20),
d AS (SELECT anchor_id, product_id,
             sqrt((v[1] - av[1]) ^ 2 + (v[2] - av[2]) ^ 2 + (v[3] - av[3]) ^ 2) AS distance FROM a, v)
SELECT anchor_id, CAST(rank AS INTEGER) AS rank, product_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY round(distance, 12), product_id) AS rank FROM d)
WHERE rank <= 50
"""

RERANK_FOR_USERS_SQL = f"""
WITH m AS ({INTERACTION_MATRIX_SQL}), s AS ({SMOOTH_PRODUCT_RATES_SQL}), r AS ({RELATIVE_PRICE_SQL}),
u AS ({USER_FEATURES_SQL})
SELECT m.user_id, m.product_id, m.interaction AS rating,
       (0.8 * m.interaction / 2 + 0.1 * s.purchase_per_view / 0.075
        - 0.1 * abs((coalesce(u.avg_relative_price_purchased, 0) + 1) / 2 + 0.05 - (r.relative_price + 5) / 10)) / 1.0
         AS recommendation_score
FROM m JOIN s USING (product_id) JOIN r USING (product_id) LEFT JOIN u USING (user_id)
WHERE s.purchase_per_view IS NOT NULL AND r.relative_price IS NOT NULL
"""

RERANK_SIMILAR_ITEMS_SQL = f"""
WITH n AS ({SIMILAR_ITEMS_EXACT_SQL}), s AS ({SMOOTH_PRODUCT_RATES_SQL}), r AS ({RELATIVE_PRICE_SQL})
SELECT n.anchor_id, n.product_id, n.distance,
       (0.8 * (sqrt(2) - n.distance) / sqrt(2) + 0.1 * s.purchase_per_view / 0.075
        - 0.1 * abs(((ra.relative_price + 5) / 10 + 5) / 10 + 0.05 - (r.relative_price + 5) / 10)) / 1.0
         AS recommendation_score
FROM n JOIN s USING (product_id) JOIN r USING (product_id) LEFT JOIN r ra ON ra.product_id = n.anchor_id
WHERE n.product_id <> n.anchor_id AND s.purchase_per_view IS NOT NULL AND r.relative_price IS NOT NULL
"""

EXCLUDE_SEEN_SQL = f"""
WITH m AS ({INTERACTION_MATRIX_SQL}),
t AS (SELECT product_id FROM ({PRODUCT_FEATURES_SQL}) ORDER BY purchases DESC, product_id LIMIT 20)
SELECT u.user_id, t.product_id FROM (SELECT DISTINCT user_id FROM m) u, t
WHERE NOT EXISTS (SELECT 1 FROM clickstream c WHERE c.user_id = u.user_id AND c.product_id = t.product_id)
"""

HYBRID_SCORES_SQL = f"""
WITH i AS ({RERANK_SIMILAR_ITEMS_SQL}), us AS ({RERANK_FOR_USERS_SQL}),
g AS (SELECT u.user_id, i.anchor_id, i.product_id, i.recommendation_score AS item_score, us.recommendation_score AS user_score
      FROM (SELECT DISTINCT user_id FROM ({INTERACTION_MATRIX_SQL})) u CROSS JOIN i
      LEFT JOIN us ON us.user_id = u.user_id AND us.product_id = i.product_id),
f AS (SELECT *, coalesce(user_score, 0.9 * min(user_score) OVER (PARTITION BY user_id, anchor_id)) AS filled FROM g)
SELECT user_id, anchor_id, product_id, CASE WHEN filled IS NULL THEN item_score ELSE (item_score + filled) / 2 END
       AS hybrid_score
FROM f
"""


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: category, event counts, mean price, first and last time, rates."""
    return feat.product_features(inputs.feature_events(spark, folder))


def category_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: code, products, counts, rates and average product price."""
    return feat.category_features(inputs.feature_events(spark, folder))


def _relative_prices(spark, folder, exact=True):
    return feat.relative_price(feat.product_features(inputs.feature_events(spark, folder)), exact=exact)


def relative_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's price against its category median, in IQR units, clipped to +-5."""
    return _relative_prices(spark, folder)


def relative_price_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Relative price from sketch quantiles, for very large categories."""
    return _relative_prices(spark, folder, exact=False)


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper: counts, distinct products, prices viewed and bought, dates, rates."""
    events = inputs.feature_events(spark, folder)
    rp = feat.relative_price(feat.product_features(events))
    return feat.user_features(events, rp)


def smooth_category_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Category rates shrunk toward site-wide rates."""
    events = inputs.feature_events(spark, folder)
    return feat.smooth_category_rates(feat.category_features(events), feat.global_rates(inputs.clickstream(spark, folder)))


def _saved(df: DataFrame, name: str) -> DataFrame:
    """A derived table that several steps use, computed once."""
    return checkpoint_table(df, run_folder(df.sparkSession, name))


def _product_rates(spark, folder, events, products=None):
    cats = feat.smooth_category_rates(feat.category_features(events),
                                      feat.global_rates(inputs.clickstream(spark, folder)))
    return feat.smooth_product_rates(feat.product_features(events) if products is None else products, cats)


def smooth_product_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Product rates shrunk toward their category's smoothed rates."""
    return _product_rates(spark, folder, inputs.feature_events(spark, folder))


def recency_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Recency weight of each event with a 20-day half-life."""
    return feat.recency_weights(inputs.feature_events(spark, folder))


def decayed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Recency-weighted views, carts and purchases per (user, product)."""
    return feat.decayed_interactions(feat.recency_weights(inputs.feature_events(spark, folder)))


def _matrix(spark, folder):
    return feat.interaction_matrix(feat.decayed_interactions(feat.recency_weights(inputs.feature_events(spark, folder))))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit-feedback score per (user, product)."""
    return _matrix(spark, folder)


def top_selling_products(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k products with most purchases."""
    products = feat.product_features(inputs.feature_events(spark, folder))
    ranked = top_k(products, [F.col("purchases").desc(), F.col("product_id")], k)
    return ranked.select(F.col("rank").cast("int"), "product_id", "purchases", "views", "purchase_per_view")


def top_interactions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k (user, product) pairs with the strongest interaction."""
    ranked = top_k(_matrix(spark, folder), [F.col("interaction").desc(), F.col("user_id"), F.col("product_id")], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "product_id", "interaction")


def _trained(spark, folder):
    return rec.train_recommender(_matrix(spark, folder), seed=ALS_SEED)


def train_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Item factors of implicit ALS trained on 80% of the matrix; the model is saved."""
    recommender, _, _ = _trained(spark, folder)
    recommender.model.write().overwrite().save(run_folder(spark, "recommender"))
    return rec.item_factors(recommender)


def evaluate_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE and MAE of the trained recommender."""
    model, _, test = _trained(spark, folder)
    return rec.evaluate_recommender(model, test)


def tune_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold RMSE of each rank, regularisation and alpha setting."""
    return rec.tune_recommender(_matrix(spark, folder), seed=ALS_SEED)


def recommend_for_users(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """Top-k products for every trained user."""
    model, train, _ = _trained(spark, folder)
    return rec.recommend_for_users(model, train.select("user_id"), k)


def list_messages(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The top-k list of every trained user as a message, from the saved and reloaded model."""
    from pyspark.ml.recommendation import ALSModel
    recommender, train, _ = _trained(spark, folder)
    path = run_folder(spark, "recommender")
    recommender.model.write().overwrite().save(path)
    reloaded = rec.Recommender(ALSModel.load(path), recommender.users, recommender.products)
    return rec.list_messages(rec.recommend_for_users(reloaded, train.select("user_id"), k))


def persist_recommender(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Save the trained model, reload it and recommend from the reloaded copy.

    Returns each user's top-k from both models side by side; the columns
    ``rating`` and ``reloaded_rating`` agree when the round trip is faithful.
    """
    from pyspark.ml.recommendation import ALSModel
    model, train, _ = _trained(spark, folder)
    path = run_folder(spark, "recommender")
    model.model.write().overwrite().save(path)
    reloaded = rec.Recommender(ALSModel.load(path), model.users, model.products)
    users = train.select("user_id")
    a = rec.recommend_for_users(model, users, k)
    b = rec.recommend_for_users(reloaded, users, k).select(
        "user_id", "rank", F.col("product_id").alias("reloaded_product_id"),
        F.col("rating").alias("reloaded_rating"))
    return a.join(b, ["user_id", "rank"], "full")


def _scoring_tables(spark, folder, events):
    matrix = _saved(feat.interaction_matrix(feat.decayed_interactions(feat.recency_weights(events))), "interactions")
    products = _saved(feat.product_features(events), "products")
    rp = _saved(feat.relative_price(products), "relative-prices")
    users = feat.user_features(events, rp)
    rates = _saved(_product_rates(spark, folder, events, products), "product-rates")
    return matrix, products, rp, rates, users


def _candidates(matrix):
    return matrix.select("user_id", "product_id", F.col("interaction").alias("rating"))


def rerank_for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's candidates re-scored by rating, conversion and price fit."""
    matrix, _, rp, rates, users = _scoring_tables(spark, folder, inputs.feature_events(spark, folder))
    return rec.rerank_for_users(_candidates(matrix), rates, rp, users)


def _top_products(products: DataFrame, k: int) -> DataFrame:
    return top_k(products, [F.col("purchases").desc(), F.col("product_id")], k).select("product_id")


def exclude_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best sellers for every shopper, minus products the shopper already touched."""
    events = inputs.feature_events(spark, folder)
    matrix = feat.interaction_matrix(feat.decayed_interactions(feat.recency_weights(events)))
    top = _saved(_top_products(feat.product_features(events), ANCHOR_COUNT), "best-sellers")
    picks = top.agg(F.collect_list("product_id")).scalar()
    cands = matrix.select("user_id").distinct().select("user_id", F.explode(picks).alias("product_id"))
    return rec.exclude_seen(cands, rec.seen_among(inputs.clickstream(spark, folder), top))


def _stand_in_vectors(products: DataFrame) -> DataFrame:
    """Unit vectors of log event counts, a stand-in for learned item factors."""
    logs = F.array(F.log1p(F.col("views").cast("double")), F.log1p(F.col("carts").cast("double")),
                   F.log1p(F.col("purchases").cast("double")))
    return rec.item_vectors(products.select("product_id", logs.alias("factors")))


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Trained item factors scaled to unit length."""
    model, _, _ = _trained(spark, folder)
    return rec.item_vectors(rec.item_factors(model))


def _neighbours(spark, folder, exact=True, products=None):
    products = products if products is not None else feat.product_features(inputs.feature_events(spark, folder))
    vectors = _stand_in_vectors(products)
    anchors = _top_products(products, ANCHOR_COUNT)
    if exact:
        return rec.similar_items_exact(vectors, anchors, NEIGHBOURS)
    return rec.similar_items(vectors, anchors, NEIGHBOURS)


def similar_items_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 50 nearest products of each of the 20 best sellers."""
    return _neighbours(spark, folder, exact=True)


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """LSH-approximate 50 nearest products of each of the 20 best sellers."""
    return _neighbours(spark, folder, exact=False)


def rerank_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of each best seller re-scored by similarity, conversion and price fit."""
    events = inputs.feature_events(spark, folder)
    products = feat.product_features(events)
    rp = feat.relative_price(products)
    return rec.rerank_similar_items(_neighbours(spark, folder, products=products),
                                    _product_rates(spark, folder, events), rp)


def hybrid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blend item-based and user-based scores for every shopper and best-seller anchor."""
    events = inputs.feature_events(spark, folder)
    matrix, products, rp, rates, users = _scoring_tables(spark, folder, events)
    items = _saved(rec.rerank_similar_items(_neighbours(spark, folder, products=products), rates, rp), "item-scores")
    # Only scores of these products count, so the other candidates are left out before the joins.
    cands = rec.seen_among(_candidates(matrix), items)
    user_scores = rec.rerank_for_users(cands, rates, rp, users)
    return rec.hybrid_scores(items, user_scores, matrix.select("user_id"))


def recommendation_job(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """Clickstream to trained ALS, re-ranked user lists, similar items and hybrid scores.

    Trains on the interaction matrix, re-ranks each user's top-k by conversion
    and price fit, drops seen products, finds LSH neighbours of the best
    sellers in the learned factor space, and returns the hybrid score of each
    (user, anchor, product).
    """
    events = inputs.feature_events(spark, folder)
    matrix = _saved(feat.interaction_matrix(feat.decayed_interactions(feat.recency_weights(events))), "interactions")
    products = _saved(feat.product_features(events), "products")
    rp = _saved(feat.relative_price(products), "relative-prices")
    users = feat.user_features(events, rp)
    rates = _saved(_product_rates(spark, folder, events, products), "product-rates")
    model, train, _ = rec.train_recommender(matrix, seed=ALS_SEED)
    vectors = rec.item_vectors(rec.item_factors(model))
    anchors = _top_products(products, ANCHOR_COUNT)
    neighbours = rec.similar_items(vectors, anchors, NEIGHBOURS)
    items = _saved(rec.rerank_similar_items(neighbours, rates, rp), "item-scores")
    # Only scores of these products count, so the rest of each list is left out before the joins.
    recs = rec.seen_among(rec.recommend_for_users(model, train.select("user_id"), k), items)
    user_scores = rec.exclude_seen(rec.rerank_for_users(recs, rates, rp, users), rec.seen_among(matrix, items))
    return rec.hybrid_scores(items, user_scores, train.select("user_id"))


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """From first contact to first purchase, for every shopper and product bought."""
    return paths.purchase_paths(inputs.feature_events(spark, folder))


PURCHASE_PATHS_SQL = f"""
WITH e AS ({FEATURE_EVENTS_SQL}),
p AS (SELECT user_id, product_id, min(event_time) AS first_seen,
             min(event_time) FILTER (WHERE event_type = 'purchase') AS purchased_at
      FROM e GROUP BY ALL HAVING purchased_at IS NOT NULL)
SELECT p.user_id, p.product_id, first_seen, purchased_at, epoch_us(purchased_at - first_seen) / 3.6e9 AS hours_to_purchase,
       count(*) FILTER (WHERE event_type = 'view' AND e.product_id = p.product_id) AS views,
       count(*) FILTER (WHERE event_type = 'cart' AND e.product_id = p.product_id) AS carts,
       count(DISTINCT user_session) FILTER (WHERE e.product_id = p.product_id) AS sessions,
       count(DISTINCT e.product_id) FILTER (WHERE event_type = 'view' AND e.product_id <> p.product_id) AS other_products_viewed
FROM p JOIN e ON e.user_id = p.user_id AND e.event_time BETWEEN first_seen AND purchased_at GROUP BY ALL
"""


def recommendation_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through and conversion of every product in the recommendation lists that were sent."""
    sent = parse_recommendations(read_table(spark, folder, "rec_messages"))
    shown = sent.select("user_id", F.col("msg_time").alias("shown_at"), F.posexplode("recommendations").alias("at", "item"))
    return served.recommendation_performance(
        shown.select("user_id", "item.product_id", "shown_at", (F.col("at") + 1).alias("position")),
        inputs.normalized_clickstream(spark, folder).select("user_id", "product_id", "event_time", "event_type"))


RECOMMENDATION_PERFORMANCE_SQL = """
WITH m AS (SELECT msg_time, CAST(value ->> 'user_id' AS BIGINT) AS user_id, value::JSON -> 'recommendations' AS items
           FROM rec_messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
i AS (SELECT msg_time, user_id, pos, CAST(json_extract(items, '$[' || (pos - 1) || '].product_id') AS BIGINT) AS product_id
      FROM (SELECT *, unnest(range(1, CAST(json_array_length(items) AS BIGINT) + 1)) AS pos FROM m)),
e AS (SELECT DISTINCT user_id, product_id, event_type, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time
      FROM clickstream WHERE event_type IN ('view', 'purchase')),
s AS (SELECT i.product_id, i.pos, coalesce(bool_or(event_type = 'view'), false) AS clicked,
             coalesce(bool_or(event_type = 'purchase'), false) AS converted
      FROM (SELECT *, row_number() OVER () AS n FROM i WHERE product_id IS NOT NULL) i
      LEFT JOIN e ON e.user_id = i.user_id AND e.product_id = i.product_id
        AND e.event_time >= i.msg_time AND e.event_time < i.msg_time + INTERVAL 7 DAY
      GROUP BY n, i.product_id, i.pos)
SELECT product_id, count(*) AS impressions, avg(pos) AS average_position, count_if(clicked) AS clicks,
       count_if(converted) AS conversions, count_if(clicked) / count(*) AS click_through_rate,
       count_if(converted) / count(*) AS conversion_rate
FROM s GROUP BY product_id
"""


def bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the same shoppers buy, with the share and lift of each pair, for cross-selling."""
    events = inputs.normalized_clickstream(spark, folder)
    return baskets.bought_together(cleaning.purchases_only(events.where(F.col("event_time").isNotNull())))


BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, product_id FROM ({EVENTS_SQL}) WHERE event_type = 'purchase' AND event_time IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT b.product_id, o.product_id AS other_product_id, count(*) AS shoppers
      FROM b JOIN b AS o ON o.user_id = b.user_id AND o.product_id <> b.product_id GROUP BY ALL)
SELECT p.*, shoppers / n.buyers AS share, shoppers / n.buyers / (o.buyers / (SELECT count(DISTINCT user_id) FROM b)) AS lift
FROM p JOIN n USING (product_id) JOIN n AS o ON o.product_id = other_product_id
"""


def recommendation_backtest_job(spark: SparkSession, folder: str, start: str = "2020-02-01 00:00:00",
                                sizes: tuple[int, ...] = (3, 50, 500)) -> DataFrame:
    """Do lists trained on events before ``start`` hold what shoppers bought afterwards, and more than best sellers do?"""
    events = inputs.feature_events(spark, folder)
    earlier = _saved(events.where(F.col("event_time") < utc_timestamp(start)), "earlier-events")
    matrix = feat.interaction_matrix(feat.decayed_interactions(feat.recency_weights(earlier)))
    recommender, pairs, _ = rec.train_recommender(matrix, seed=ALS_SEED, test=0.0)
    later = cleaning.purchases_only(events.where(F.col("event_time") >= utc_timestamp(start)))
    bought = _saved(later.select("user_id", "product_id").distinct().join(pairs.select("user_id"), "user_id", "left_semi"),
                    "later-purchases")
    lists = rec.recommend_for_users(recommender, bought.select("user_id"), max(sizes))
    best = top_k(feat.product_features(earlier), [F.col("purchases").desc(), F.col("product_id")], max(sizes))
    return rec.hit_rates(bought, lists, best, sizes)

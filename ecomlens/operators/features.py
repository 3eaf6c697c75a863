"""Behavioural features of products, categories and shoppers, and the interaction matrix.

Rates: purchase_per_view = purchases / views, cart_per_view = carts / views,
purchase_per_cart = purchases / carts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.dates import fractional_days
from ecomlens.functions.quantiles import approx_quantiles, quantiles

# Views (rates per view) and carts (rate per cart) below which a rate is
# blended with its prior.
CATEGORY_SMOOTHING = {"views": 2000, "carts": 200}
PRODUCT_SMOOTHING = {"views": 1000, "carts": 100}
INTERACTION_WEIGHTS = {"view": 0.1, "cart": 0.3, "purchase": 1.0}
HALF_LIFE_DAYS = 20.0
MAX_INTERACTION = 2.0


def _count(kind: str) -> Column:
    return F.count_if(F.col("event_type") == kind)


def _ppc(purchases: Column, carts: Column) -> Column:
    return F.when(carts == 0, purchases.cast("double")).otherwise(purchases / carts)


def product_features(events: DataFrame) -> DataFrame:
    """Per product: category of its earliest event, event counts, mean price, dates, rates.

    Per-view rates are null for products without views; purchase_per_cart
    falls back to the purchase count when there are no carts.
    """
    earliest = F.min(F.struct(F.col("event_time"), F.col("category_id"),
                              F.col("category_code").isNull().alias("_nocode"), F.col("category_code")))
    agg = events.groupBy("product_id").agg(
        earliest.alias("_e"), _count("view").alias("views"), _count("cart").alias("carts"),
        _count("purchase").alias("purchases"), F.avg("price").alias("price"),
        F.min("event_time").alias("first_date"), F.max("event_time").alias("last_date"))
    return agg.select(
        "product_id", F.col("_e.category_id").alias("category_id"),
        F.col("_e.category_code").alias("category_code"), "views", "carts", "purchases", "price",
        "first_date", "last_date",
        F.try_divide(F.col("purchases"), F.col("views")).alias("purchase_per_view"),
        F.try_divide(F.col("carts"), F.col("views")).alias("cart_per_view"),
        _ppc(F.col("purchases"), F.col("carts")).alias("purchase_per_cart"))


def category_features(events: DataFrame) -> DataFrame:
    """Per category: code of its earliest event, products, counts, rates, average product price.

    The average price is over products whose earliest event is in the
    category, each at the price of that event.
    """
    code = F.min(F.struct(F.col("event_time"), F.col("category_code").isNull().alias("_nocode"),
                          F.col("category_code")))
    counts = events.groupBy("category_id").agg(
        code.alias("_e"), F.count_distinct("product_id").alias("number_of_products"),
        _count("view").alias("views"), _count("cart").alias("carts"), _count("purchase").alias("purchases"))
    first_events = events.groupBy("product_id").agg(
        F.min(F.struct("event_time", "price", "category_id")).alias("_f"))
    prices = (first_events.groupBy(F.col("_f.category_id").alias("category_id"))
              .agg(F.avg("_f.price").alias("average_price")))
    return counts.join(prices, "category_id").select(
        "category_id", F.col("_e.category_code").alias("category_code"), "number_of_products",
        "views", "carts", "purchases",
        F.try_divide(F.col("purchases"), F.col("views")).alias("purchase_per_view"),
        F.try_divide(F.col("carts"), F.col("views")).alias("cart_per_view"),
        _ppc(F.col("purchases"), F.col("carts")).alias("purchase_per_cart"), "average_price")


def relative_price(products: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Distance of each product's price from its category median in IQR units, clipped to +-5.

    Quantiles are the smallest price whose cumulative share reaches p; the
    approximate mode takes them from a sketch instead.
    """
    probs = [0.25, 0.5, 0.75]
    if exact:
        qs = quantiles(products, "price", probs, by=["category_id"], method="lower")
    else:
        qs = approx_quantiles(products, "price", probs, by=["category_id"], accuracy=accuracy)
    wide = qs.groupBy("category_id").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
          for p, n in ((0.25, "_q1"), (0.5, "_med"), (0.75, "_q3"))])
    raw = (F.col("price") - F.col("_med")) / F.greatest(F.col("_q3") - F.col("_q1"), F.lit(1.0))
    clipped = F.when(raw > 5, F.lit(5.0)).when(raw < -5, F.lit(-5.0)).otherwise(raw)
    return (products.select("product_id", "category_id", "price").join(wide, "category_id")
            .select("product_id", "category_id", "price", clipped.alias("relative_price")))


def user_features(events: DataFrame, relative_prices: DataFrame) -> DataFrame:
    """Per shopper: counts, distinct products, mean and relative prices, dates and rates.

    Events are first reduced to (user, product) pairs, so the three distinct
    counts need no row expansion. Rates fall back to the numerator when the
    denominator is zero.
    """
    def price_sum(kind):
        return F.sum(F.when(F.col("event_type") == kind, F.col("price")))
    pairs = events.groupBy("user_id", "product_id").agg(
        _count("view").alias("v"), _count("cart").alias("c"), _count("purchase").alias("p"),
        price_sum("view").alias("pv"), price_sum("purchase").alias("pp"),
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    rp = relative_prices.select("product_id", "relative_price")
    with_rp = pairs.join(rp, "product_id", "left")
    has_rp = F.col("relative_price").isNotNull()
    users = with_rp.groupBy("user_id").agg(
        F.sum("v").alias("views"), F.sum("c").alias("carts"), F.sum("p").alias("purchases"),
        F.count_if(F.col("v") > 0).alias("distinct_products_viewed"),
        F.count_if(F.col("c") > 0).alias("distinct_products_carted"),
        F.count_if(F.col("p") > 0).alias("distinct_products_purchased"),
        F.sum("pv").alias("_pv"), F.sum("pp").alias("_pp"),
        F.sum(F.when(has_rp, F.col("v") * F.col("relative_price"))).alias("_rv"),
        F.sum(F.when(has_rp, F.col("v"))).alias("_nv"),
        F.sum(F.when(has_rp, F.col("p") * F.col("relative_price"))).alias("_rp"),
        F.sum(F.when(has_rp, F.col("p"))).alias("_np"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))

    def fallback(num, den):
        return F.when(F.col(den) == 0, F.col(num).cast("double")).otherwise(F.col(num) / F.col(den))
    return users.select(
        "user_id", "views", "carts", "purchases", "distinct_products_viewed",
        "distinct_products_carted", "distinct_products_purchased",
        F.try_divide(F.col("_pv"), F.col("views")).alias("average_price_viewed"),
        F.try_divide(F.col("_pp"), F.col("purchases")).alias("average_price_purchased"),
        F.try_divide(F.col("_rv"), F.col("_nv")).alias("avg_relative_price_viewed"),
        F.try_divide(F.col("_rp"), F.col("_np")).alias("avg_relative_price_purchased"),
        "first_date", "last_date",
        fallback("purchases", "views").alias("purchase_per_view"),
        fallback("carts", "views").alias("cart_per_view"),
        fallback("purchases", "carts").alias("purchase_per_cart"))


def global_rates(raw_events: DataFrame) -> DataFrame:
    """Site-wide counts and rates over all rows, before any cleaning."""
    counts = raw_events.agg(_count("view").alias("views"), _count("cart").alias("carts"),
                            _count("purchase").alias("purchases"))
    return counts.select(
        "views", "carts", "purchases",
        F.try_divide(F.col("purchases"), F.col("views")).alias("purchase_per_view"),
        F.try_divide(F.col("carts"), F.col("views")).alias("cart_per_view"),
        F.try_divide(F.col("purchases"), F.col("carts")).alias("purchase_per_cart"))


def blend(rate: Column, n: Column, prior: Column, threshold: float) -> Column:
    """Shrink a rate toward its prior while its support n is below the threshold."""
    big_n = F.lit(float(threshold))
    mixed = (F.coalesce(rate, F.lit(0.0)) * n + prior * (big_n - n)) / big_n
    return F.when(n < big_n, mixed).otherwise(rate)


def smooth_category_rates(categories: DataFrame, site_rates: DataFrame,
                          thresholds: dict = CATEGORY_SMOOTHING) -> DataFrame:
    """Category rates blended with site-wide rates for thinly observed categories."""
    g = site_rates.select(F.struct("purchase_per_view", "cart_per_view", "purchase_per_cart").alias("g")).scalar()
    return categories.select(
        "category_id",
        blend(F.col("purchase_per_view"), F.col("views"), g["purchase_per_view"], thresholds["views"])
        .alias("purchase_per_view"),
        blend(F.col("cart_per_view"), F.col("views"), g["cart_per_view"], thresholds["views"])
        .alias("cart_per_view"),
        blend(F.col("purchase_per_cart"), F.col("carts"), g["purchase_per_cart"], thresholds["carts"])
        .alias("purchase_per_cart"))


def smooth_product_rates(products: DataFrame, smoothed_categories: DataFrame,
                         thresholds: dict = PRODUCT_SMOOTHING) -> DataFrame:
    """Product rates blended with their category's smoothed rates, in one join."""
    prior = smoothed_categories.select(
        "category_id", F.col("purchase_per_view").alias("_ppv"), F.col("cart_per_view").alias("_cpv"),
        F.col("purchase_per_cart").alias("_ppc"))
    joined = products.join(prior, "category_id")
    return joined.select(
        "product_id",
        blend(F.col("purchase_per_view"), F.col("views"), F.col("_ppv"), thresholds["views"])
        .alias("purchase_per_view"),
        blend(F.col("cart_per_view"), F.col("views"), F.col("_cpv"), thresholds["views"])
        .alias("cart_per_view"),
        blend(F.col("purchase_per_cart"), F.col("carts"), F.col("_ppc"), thresholds["carts"])
        .alias("purchase_per_cart"))


def recency_weights(events: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """0.5^(age / half-life) per event, age in days before the newest event."""
    newest = events.agg(F.max("event_time")).scalar()
    age = fractional_days(newest, F.col("event_time"))
    return events.select("user_id", "product_id", "event_type", "event_time",
                         F.pow(F.lit(0.5), age / F.lit(half_life_days)).alias("weight"))


def decayed_interactions(weighted: DataFrame) -> DataFrame:
    """Sums of recency weights per (user, product) and event type, 0 when absent."""
    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("weight"))), F.lit(0.0))
    return weighted.groupBy("user_id", "product_id").agg(
        total("view").alias("views"), total("cart").alias("carts"), total("purchase").alias("purchases"))


def interaction_matrix(pairs: DataFrame, weights: dict = INTERACTION_WEIGHTS,
                       cap: float = MAX_INTERACTION) -> DataFrame:
    """Implicit score min(cap, log10(1 + weighted decayed sum)) per (user, product)."""
    weighted = (F.lit(weights["view"]) * F.col("views") + F.lit(weights["cart"]) * F.col("carts")
                + F.lit(weights["purchase"]) * F.col("purchases"))
    score = F.log10(F.lit(1.0) + weighted)
    return pairs.withColumn("interaction", F.when(score > cap, F.lit(cap)).otherwise(score))

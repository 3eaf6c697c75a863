"""Recommendations: implicit ALS, re-ranking, similar items and hybrid scores."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.numbering import sorted_ranks
from ecomlens.functions.ranking import top_k
from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table

# Score weights: base score, conversion, price fit; and the price-fit boost.
SCORE_WEIGHTS = (0.8, 0.1, 0.1)
PRICE_BOOST = 0.05
# Purchase-per-view that scores as one full unit of conversion.
CONVERSION_SCALE = 0.075
# A missing user score is this share of the lowest matched one.
MISSING_USER_SCORE = 0.9
# Distances equal to this many decimals count as ties, broken by product id.
DISTANCE_DECIMALS = 12
# Search grid of the recommender.
RANK_GRID = (5, 10, 15, 20)
REG_GRID = (0.005, 0.01, 0.05, 0.1)
ALPHA_GRID = (0.0, 1.0, 5.0)


def split_flag(*cols: str, seed: int, share: float) -> Column:
    """True for about ``share`` of rows, a fixed function of the key columns and the seed."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(1_000_000))
    return h < F.lit(int(round(share * 1_000_000)))


# Factor blocks of a fit. The starting factors follow the blocks, so the number
# is fixed rather than taken from the data or the cluster; raise it for large fits.
ALS_BLOCKS = 10
SEARCH_BLOCKS = 1
# Fits of a search that run at once, also where there are fewer cores.
SEARCH_FITS = 8
LAST_NUMBER = 2**31 - 1
# Users and products that are scored together.
USER_BLOCK, PRODUCT_BLOCK = 1024, 4096


@dataclass(frozen=True)
class Recommender:
    """A trained model, with the numbers that stand for users and products in it."""
    model: ALSModel
    users: DataFrame
    products: DataFrame


def _als(rank=10, reg=0.1, alpha=0.0, seed=42, max_iter=10, blocks=ALS_BLOCKS) -> ALS:
    """Implicit, non-negative ALS over numbered users and products."""
    return ALS(rank=rank, regParam=reg, alpha=alpha, implicitPrefs=True, nonnegative=True,
               coldStartStrategy="drop", userCol="user_no", itemCol="product_no",
               ratingCol="interaction", seed=seed, maxIter=max_iter,
               numUserBlocks=blocks, numItemBlocks=blocks)


def numbered_pairs(matrix: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The saved matrix with 32-bit numbers for its 64-bit ids, as ALS needs, and both numberings."""
    matrix = checkpoint_table(matrix.select("user_id", "product_id", "interaction"),
                              run_folder(matrix.sparkSession, "interactions"))
    users = sorted_ranks(matrix, "user_id", "user_no")
    # Of equal ratings at the end of a list, MLlib keeps the larger numbers. These are the smaller ids.
    products = sorted_ranks(matrix, "product_id", "_rank").select(
        "product_id", (F.lit(LAST_NUMBER) - F.col("_rank")).alias("product_no"))
    pairs = checkpoint_table(matrix.join(users, "user_id").join(products, "product_id"),
                             run_folder(matrix.sparkSession, "numbered-pairs"))
    return pairs, users, products


def split_matrix(matrix: DataFrame, seed: int = 42, test: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Seeded 80/20 split of (user, product) pairs, stable under repartitioning."""
    flag = split_flag("user_id", "product_id", seed=seed, share=test)
    return matrix.where(~flag), matrix.where(flag)


def train_recommender(matrix: DataFrame, rank: int = 10, reg: float = 0.1, alpha: float = 0.0,
                      seed: int = 42, test: float = 0.2,
                      blocks: int = ALS_BLOCKS) -> tuple[Recommender, DataFrame, DataFrame]:
    """Implicit, non-negative ALS on the training part; returns recommender, train and test pairs.

    The same seed and number of blocks give the same factors at any
    parallelism.
    """
    pairs, users, products = numbered_pairs(matrix)
    train, test_part = split_matrix(pairs, seed, test)
    return Recommender(_als(rank, reg, alpha, seed, blocks=blocks).fit(train), users, products), train, test_part


def item_factors(recommender: Recommender) -> DataFrame:
    factors = recommender.model.itemFactors.select(F.col("id").alias("product_no"), F.col("features").alias("factors"))
    return factors.join(recommender.products, "product_no").select("product_id", "factors")


def evaluate_recommender(recommender: Recommender, test_pairs: DataFrame) -> DataFrame:
    """RMSE and MAE of predictions on hold-out pairs whose user and product were trained."""
    pred = recommender.model.transform(test_pairs).where(~F.isnan("prediction"))
    err = F.col("prediction") - F.col("interaction")
    return pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                    F.count(F.lit(1)).alias("n"))


def tune_recommender(matrix: DataFrame, folds: int = 5, seed: int = 42, parallelism: int | None = None,
                     ranks=RANK_GRID, regs=REG_GRID, alphas=ALPHA_GRID, blocks: int = SEARCH_BLOCKS) -> DataFrame:
    """Mean k-fold RMSE of every (rank, reg, alpha); ``best`` marks the lowest.

    A search runs ``parallelism`` fits at once, by default one for each core, so each one needs few ``blocks``. Raise
    them where a fit's factors don't fit a task's memory.
    """
    parallelism = parallelism or max(SEARCH_FITS, matrix.sparkSession.sparkContext.defaultParallelism)
    pairs, _, _ = numbered_pairs(matrix)
    fold = F.pmod(F.xxhash64("user_id", "product_id", F.lit(seed)), F.lit(folds)).cast("int")
    als = _als(seed=seed, blocks=blocks)
    grid = (ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs))
            .addGrid(als.alpha, list(alphas)).build())
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="interaction", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        seed=seed, parallelism=parallelism, foldCol="fold")
    fitted = cv.fit(pairs.withColumn("fold", fold))
    rows = [(int(pm[als.rank]), float(pm[als.regParam]), float(pm[als.alpha]), float(score))
            for pm, score in zip(grid, fitted.avgMetrics)]
    best = min(range(len(rows)), key=lambda i: (rows[i][3], i))
    spark = matrix.sparkSession
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "rank int, reg double, alpha double, mean_rmse double, best boolean")


def _factor_blocks(factors: DataFrame, key: str, blocks: int, name: str) -> DataFrame:
    """``{name}_block``, ``{name}_ids`` (ascending) and ``{name}_factors`` (one after the other) of so many blocks."""
    gathered = F.sort_array(F.collect_list(F.struct(F.col(key).alias("id"), "features")))
    return (factors.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias(f"{name}_block")).agg(gathered.alias("_rows"))
            .select(f"{name}_block", F.col("_rows.id").alias(f"{name}_ids"), F.flatten("_rows.features").alias(f"{name}_factors")))


def _best(products: np.ndarray, ratings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest ratings of each row and their products; equal ones in the order in which they stand.

    Only those k are sorted, as a row has many more.
    """
    if ratings.shape[1] > k:
        least = -np.partition(-ratings, k - 1, axis=1)[:, k - 1:k]
        kept = ratings >= least
        crowded = np.flatnonzero(np.count_nonzero(kept, axis=1) > k)
        above, equal = ratings[crowded] > least[crowded], ratings[crowded] == least[crowded]
        kept[crowded] = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        place = np.nonzero(kept)[1].reshape(-1, k)
        products, ratings = np.take_along_axis(products, place, axis=1), np.take_along_axis(ratings, place, axis=1)
    place = np.argsort(-ratings, axis=1, kind="stable")
    return np.take_along_axis(products, place, axis=1), np.take_along_axis(ratings, place, axis=1)


def _ranked_products(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranks products for blocks of users. The rows of a block of users follow each other, one for each block of products."""
    def rows(users: np.ndarray, products: np.ndarray, ratings: np.ndarray) -> pa.RecordBatch:
        ranks = np.tile(np.arange(1, products.shape[1] + 1, dtype=np.int32), len(users))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(users, products.shape[1])), pa.array(ranks), pa.array(products.ravel()),
             pa.array(ratings.ravel().astype(np.float64))], ["user_id", "rank", "product_id", "rating"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = users = products = ratings = None
        for batch in batches:
            for i, block in enumerate(batch["user_block"].to_pylist()):
                ids, own, items, theirs = (batch[c][i].values.to_numpy() for c in
                                           ("user_ids", "user_factors", "product_ids", "product_factors"))
                if block != current and current is not None:
                    yield rows(users, products, ratings)
                # Summed in double precision, so that equal factors give equal ratings at any place.
                scores = (own.reshape(len(ids), -1).astype(np.float64)
                          @ theirs.reshape(len(items), -1).astype(np.float64).T).astype(np.float32)
                found = _best(np.broadcast_to(items, scores.shape), scores, k)
                if block == current:
                    found = [np.concatenate(pair, axis=1) for pair in zip((products, ratings), found)]
                    order = np.argsort(found[0], axis=1)
                    found = _best(*(np.take_along_axis(x, order, axis=1) for x in found), k)
                current, users, (products, ratings) = block, ids, found
        if current is not None:
            yield rows(users, products, ratings)

    return rank


def recommend_for_users(recommender: Recommender, users: DataFrame, k: int = 500) -> DataFrame:
    """Top-k products per known user, rank 1 best, ties by smaller product id.

    Blocks of users meet blocks of products, and a task ranks all products for its users. Only factors are
    shuffled, never the lists, which hold far more.
    """
    known = users.select("user_id").distinct().join(recommender.users, "user_id")
    own = recommender.model.userFactors.withColumnRenamed("id", "user_no").join(known, "user_no")
    theirs = recommender.model.itemFactors.withColumnRenamed("id", "product_no").join(recommender.products, "product_no")
    user_blocks = math.ceil(recommender.model.userFactors.count() / USER_BLOCK) or 1
    product_blocks = math.ceil(recommender.model.itemFactors.count() / PRODUCT_BLOCK) or 1
    met = _factor_blocks(own, "user_id", user_blocks, "user").crossJoin(
        _factor_blocks(theirs, "product_id", product_blocks, "product").drop("product_block"))
    return (met.repartition(user_blocks, "user_block").sortWithinPartitions("user_block")
            .mapInArrow(_ranked_products(k), "user_id long, rank int, product_id long, rating double"))


def list_messages(ranked: DataFrame) -> DataFrame:
    """``user_id`` and the JSON message ``value`` that carries the user's list, best product first.

    ``ranked`` holds a few rows for each user, as ``recommend_for_users`` gives them.
    """
    items = F.sort_array(F.collect_list(F.struct("rank", "product_id", "rating")))
    listed = F.transform(items, lambda i: F.struct(i["product_id"].alias("product_id"), i["rating"].alias("rating")))
    return ranked.groupBy("user_id").agg(listed.alias("recommendations")).select(
        "user_id", F.to_json(F.struct("user_id", "recommendations")).alias("value"))


def _price_fit(target: Column, rp: Column) -> Column:
    return F.abs(target + F.lit(PRICE_BOOST) - (rp + F.lit(5.0)) / F.lit(10.0))


def _blend_score(base: Column, ppv: Column, target: Column, rp: Column, weights=SCORE_WEIGHTS) -> Column:
    w1, w2, w3 = weights
    return (F.lit(w1) * base + F.lit(w2) * ppv / F.lit(CONVERSION_SCALE)
            - F.lit(w3) * _price_fit(target, rp)) / F.lit(w1 + w2 + w3)


def rerank_for_users(candidates: DataFrame, product_rates: DataFrame, relative_prices: DataFrame,
                     users: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Blend each candidate's rating with its product's conversion and the user's price fit.

    Candidates whose product lacks a conversion rate or relative price drop
    out; a user without purchases counts as an average relative price of 0.
    """
    products = (product_rates.select("product_id", F.col("purchase_per_view").alias("_ppv"))
                .join(relative_prices.select("product_id", F.col("relative_price").alias("_rp")), "product_id")
                .where(F.col("_ppv").isNotNull() & F.col("_rp").isNotNull()))
    u = users.select("user_id", F.col("avg_relative_price_purchased").alias("_u"))
    joined = candidates.join(products, "product_id").join(u, "user_id", "left")
    target = (F.coalesce(F.col("_u"), F.lit(0.0)) + F.lit(1.0)) / F.lit(2.0)
    score = _blend_score(F.col("rating") / F.lit(2.0), F.col("_ppv"), target, F.col("_rp"), weights)
    return joined.select("user_id", "product_id", "rating", score.alias("recommendation_score"))


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop candidates the user has already touched in any way."""
    seen = history.select("user_id", "product_id").distinct()
    return candidates.join(seen, ["user_id", "product_id"], "left_anti")


def seen_among(history: DataFrame, products: DataFrame) -> DataFrame:
    """The part of ``history``, or of candidates, that concerns a small, bounded set of ``products``, cut before any shuffle."""
    return history.join(F.broadcast(products.select("product_id")), "product_id", "left_semi")


def item_vectors(factors: DataFrame, col: str = "factors") -> DataFrame:
    """Factors scaled to unit Euclidean length; all-zero factors stay zero."""
    v = F.transform(F.col(col), lambda e: e.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, e: acc + e * e))
    unit = F.when(norm > 0, F.transform(v, lambda e: e / norm)).otherwise(v)
    return factors.select("product_id", unit.alias("vector"))


def _distance(a: Column, b: Column) -> Column:
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, e: acc + e)
    return F.sqrt(sq)


def similar_items_exact(vectors: DataFrame, anchors: DataFrame, k: int = 50) -> DataFrame:
    """The k nearest products of each anchor by Euclidean distance, the anchor included.

    The anchor vectors are gathered into one scalar array, so every product
    row meets every anchor without a join; ``anchors`` must therefore be a
    small, bounded set (the 20 best sellers, say). The per-anchor top-k is
    ranked in hash slices.
    """
    anchor_list = (anchors.select("product_id").join(vectors, "product_id")
                   .agg(F.collect_list(F.struct(F.col("product_id").alias("anchor_id"),
                                                F.col("vector").alias("anchor_vector")))).scalar())
    pairs = vectors.select("product_id", "vector", F.explode(anchor_list).alias("_a"))
    scored = pairs.select(F.col("_a.anchor_id").alias("anchor_id"), "product_id",
                          _distance(F.col("vector"), F.col("_a.anchor_vector")).alias("distance"))
    order = [F.round("distance", DISTANCE_DECIMALS), F.col("product_id")]
    return top_k(scored, order, k, by=["anchor_id"]).select(
        "anchor_id", F.col("rank").cast("int"), "product_id", "distance")


def similar_items(vectors: DataFrame, anchors: DataFrame, k: int = 50, tables: int = 5,
                  bucket: float = 0.1, probes: int = 1, seed: int = 42) -> DataFrame:
    """Approximate k nearest products per anchor with multi-probe random-projection LSH.

    Each product gets one bucket per hash table. An anchor is compared only
    with products in its own bucket or within ``probes`` buckets of it in some
    table, found by an equi-join on (table, bucket), so the work scales with
    bucket sizes rather than products times anchors. Returned distances are
    exact; probing neighbouring buckets lifts recall at the same table count.
    """
    items = vectors.select("product_id", "vector", array_to_vector("vector").alias("features"))
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket,
                                      numHashTables=tables, seed=seed).fit(items)
    keys = lsh.transform(items).select(
        "product_id", "vector", F.posexplode("hashes").alias("table", "h")).select(
        "product_id", "vector", "table", vector_to_array("h")[0].cast("long").alias("bucket"))
    offsets = F.array(*[F.lit(o) for o in range(-probes, probes + 1)])
    probe = (keys.join(anchors.select("product_id"), "product_id")
             .select(F.col("product_id").alias("anchor_id"), F.col("vector").alias("anchor_vector"), "table",
                     F.explode(F.transform(offsets, lambda o: F.col("bucket") + o)).alias("bucket")))
    pairs = (probe.join(keys, ["table", "bucket"])
             .select("anchor_id", "anchor_vector", "product_id", "vector")
             .dropDuplicates(["anchor_id", "product_id"]))
    scored = pairs.select("anchor_id", "product_id",
                          _distance(F.col("vector"), F.col("anchor_vector")).alias("distance"))
    order = [F.round("distance", DISTANCE_DECIMALS), F.col("product_id")]
    return top_k(scored, order, k, by=["anchor_id"]).select("anchor_id", "product_id", "distance")


def rerank_similar_items(neighbours: DataFrame, product_rates: DataFrame, relative_prices: DataFrame,
                         weights=SCORE_WEIGHTS, rescale_anchor: bool = True) -> DataFrame:
    """Blend similarity with the neighbour's conversion and price fit; drop the anchor by id.

    The anchor's relative price is mapped to [0, 1] and, by default, mapped
    once more, which keeps the established score; ``rescale_anchor=False``
    maps it once.
    """
    rates = product_rates.select("product_id", F.col("purchase_per_view").alias("_ppv"))
    rp = relative_prices.select("product_id", F.col("relative_price").alias("_rp"))
    anchor_rp = relative_prices.select(F.col("product_id").alias("anchor_id"),
                                       F.col("relative_price").alias("_ra"))
    joined = (neighbours.where(F.col("product_id") != F.col("anchor_id"))
              .join(rates, "product_id").join(rp, "product_id").join(anchor_rp, "anchor_id", "left")
              .where(F.col("_ppv").isNotNull() & F.col("_rp").isNotNull()))
    once = (F.col("_ra") + F.lit(5.0)) / F.lit(10.0)
    target = (once + F.lit(5.0)) / F.lit(10.0) if rescale_anchor else once
    base = (F.lit(math.sqrt(2.0)) - F.col("distance")) / F.lit(math.sqrt(2.0))
    score = _blend_score(base, F.col("_ppv"), target, F.col("_rp"), weights)
    return joined.select("anchor_id", "product_id", "distance", score.alias("recommendation_score"))


def hybrid_scores(item_scores: DataFrame, user_scores: DataFrame, users: DataFrame) -> DataFrame:
    """Mean of the item-based and user-based score for each user, anchor and product.

    Every user meets every item row; the item rows (anchors times their
    neighbours) are gathered into one scalar array, so they must be a
    bounded set. User scores are first cut to the products of those rows and
    gathered per user (at most one entry per item product). All rows of a user
    and an anchor are then scored in one array, so the grid of users times item
    rows is neither shuffled nor sorted.
    A missing user score is 0.9 times the lowest matched one of the same
    (user, anchor); with none matched the item score stands alone.
    """
    rows = item_scores.select("anchor_id", "product_id", F.col("recommendation_score").alias("item_score"))
    anchors = rows.groupBy("anchor_id").agg(F.collect_list(F.struct("product_id", "item_score")).alias("items"))
    items = anchors.agg(F.collect_list(F.struct("anchor_id", "items"))).scalar()
    products = rows.select("product_id").distinct()
    scored = (user_scores.select("user_id", "product_id", F.col("recommendation_score").alias("user_score"))
              .join(F.broadcast(products), "product_id")
              .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("product_id", "user_score")))
                                      .alias("_scores")))
    matched = F.transform("_i.items", lambda i: F.struct(
        i["product_id"].alias("product_id"), i["item_score"].alias("item_score"),
        F.element_at("_scores", i["product_id"]).alias("user_score")))
    grid = (users.select("user_id").distinct().join(scored, "user_id", "left")
            .select("user_id", "_scores", F.explode(items).alias("_i"))
            .select("user_id", "_i.anchor_id", matched.alias("_rows"))
            .select("user_id", "anchor_id", F.array_min("_rows.user_score").alias("_lowest"), F.inline("_rows")))
    filled = F.coalesce(F.col("user_score"), F.lit(MISSING_USER_SCORE) * F.col("_lowest"))
    hybrid = F.when(filled.isNull(), F.col("item_score")).otherwise((F.col("item_score") + filled) / 2)
    return grid.select("user_id", "anchor_id", "product_id", hybrid.alias("hybrid_score"))


def hit_rates(bought: DataFrame, lists: DataFrame, best_sellers: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """How many later purchases the first k of each shopper's list hold, and the first k best sellers, for each k.

    ``bought`` has each tested ``user_id, product_id`` once. ``lists`` (``user_id, product_id, rank``) and
    ``best_sellers`` (``product_id, rank``) count from 1; the latter has as many rows as the largest size at most.
    ``recall`` is the share of purchases found and ``reach`` the share of shoppers with one found; null without purchases.
    """
    places = (bought.join(lists.select("user_id", "product_id", F.col("rank").alias("recommender")), ["user_id", "product_id"], "left")
              .join(F.broadcast(best_sellers.select("product_id", F.col("rank").alias("best_seller"))), "product_id", "left"))
    found = {f"{kind}_{k}": F.count_if(F.col(kind) <= k) for kind in ("recommender", "best_seller") for k in sizes}
    shoppers = places.groupBy("user_id").agg(F.count("*").alias("purchases"), *[c.alias(name) for name, c in found.items()])
    totals = shoppers.agg(F.count("*").alias("shoppers"), F.sum("purchases").alias("purchases"), *[
        F.struct((F.sum(name) / F.sum("purchases")).alias("recall"), F.avg((F.col(name) > 0).cast("double")).alias("reach")).alias(name)
        for name in found])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(k).alias("k"), "shoppers", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        *[F.col(f"{kind}_{k}.{rate}").alias(f"{kind}_{rate}") for rate in ("recall", "reach") for kind in ("recommender", "best_seller")])
        for k in sizes])))

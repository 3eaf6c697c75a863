"""Products that the same shoppers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table


def bought_together(purchases: DataFrame) -> DataFrame:
    """``product_id, other_product_id, shoppers, share, lift`` for every two products that one shopper bought, both ways.

    ``share`` is the part of the first product's buyers who bought the other too, ``lift`` how many times that is
    the other's share of all shoppers. Repeat purchases count once. Each pair is counted in one direction, within the
    tasks that join it, before counts are shuffled.
    """
    spark = purchases.sparkSession
    bought = purchases.select("user_id", "product_id").dropna().distinct()
    bought = checkpoint_table(bought, run_folder(spark, "products-bought"))
    other = bought.select("user_id", F.col("product_id").alias("other_product_id"))
    pairs = (bought.join(other, "user_id").where(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("shoppers")))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    everyone = bought.agg(F.count_distinct("user_id")).scalar()
    lift = F.col("shoppers") * everyone / (F.col("buyers") * F.col("other_buyers"))

    def way(first: str, second: str, count: str):
        return F.struct(F.col(first).alias("product_id"), F.col(second).alias("other_product_id"), "shoppers",
                        (F.col("shoppers") / F.col(count)).alias("share"), lift.alias("lift"))

    both = F.array(way("product_id", "other_product_id", "buyers"), way("other_product_id", "product_id", "other_buyers"))
    return pairs.join(buyers, "product_id").join(others, "other_product_id").select(F.inline(both))

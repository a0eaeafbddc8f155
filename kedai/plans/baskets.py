"""Products that members buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.sources import load, write_version

LEAST_PURCHASES = 5
#: One purchase in so many, if that is more.
LEAST_SHARE = 10_000


def products_bought_together(history: DataFrame) -> DataFrame:
    """For every frequent set of products and each product in it: how often the rest leads to it.

    Sets are found by pattern growth: each task gets the purchases of its products,
    cut down to the frequent ones, and no candidate sets are listed. ``lift`` above 1
    means that the products are bought together more often than apart.
    """
    baskets = write_version(history.where("item_code is not null").groupBy("ref").agg(F.collect_set("item_code").alias("items")), "baskets")
    total = baskets.count()
    if not total:
        return baskets.select(F.col("items").alias("bought"), F.lit("").alias("also_bought"), F.lit(0).cast("long").alias("purchases"),
                              F.lit(0.0).alias("confidence"), F.lit(0.0).alias("lift"))
    least = max(LEAST_PURCHASES, -(-total // LEAST_SHARE))
    # Half a purchase less, as the share is multiplied with the total again.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    sets = write_version(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("purchases")), "frequent_sets")
    bought = sets.select(F.col("items").alias("bought"), F.col("purchases").alias("_all"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("also_bought"), F.col("purchases").alias("_alone"))
    pairs = (sets.where("size(items) > 1").withColumn("also_bought", F.explode("items"))
             .withColumn("bought", F.array_remove("items", F.col("also_bought"))))
    return pairs.join(bought, "bought").join(single, "also_bought").select(
        "bought", "also_bought", "purchases", (F.col("purchases") / F.col("_all")).alias("confidence"),
        (F.col("purchases") * total / (F.col("_all") * F.col("_alone"))).alias("lift"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(load(spark, root, "member_history"))


#: The pairs alone; larger sets need a join for each further product.
PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT ref, item_code FROM member_history WHERE item_code IS NOT NULL),
t AS (SELECT count(DISTINCT ref) AS total FROM b), s AS (SELECT item_code, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item_code AS a, y.item_code AS c, count(*) AS n FROM b x JOIN b y ON x.ref = y.ref AND x.item_code <> y.item_code GROUP BY ALL)
SELECT p.a AS bought, p.c AS also_bought, p.n AS purchases, p.n / sa.n AS confidence, p.n * t.total / (sa.n * sc.n) AS lift
FROM p, t, s sa, s sc WHERE sa.item_code = p.a AND sc.item_code = p.c AND p.n >= 5 AND 10000 * p.n >= t.total
"""

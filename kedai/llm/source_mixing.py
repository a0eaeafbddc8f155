"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times, drawn from a Poisson
distribution whose mean is its source's repetition rate: target characters
over present characters. The draw inverts the distribution at a number
hashed from the document and a seed, so a rerun or a retried task repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_SOURCES = 10_000
STEP = 16.0


def source_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5) -> DataFrame:
    """``source, rate``: mean repetitions that bring each source to its weight.

    ``weights`` has ``source`` and a non-negative ``weight``; sources that it
    lacks get none. Without it, a source weighs its characters to the power
    ``flatten``: 1 keeps the present mix, 0 makes all sources equal. The
    mixed corpus has as many characters as ``docs``, on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(flatten)))
    else:
        own = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(own, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").na.fill(0, ["weight"])
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.coalesce(F.expr("try_divide(weight, all_weight)") * F.col("all_chars") / F.col("chars"), F.lit(0.0)).alias("rate"))


def poisson(rate: Column, key: Column) -> Column:
    """A Poisson number with mean ``rate``, fixed by ``key``.

    A large mean is drawn in steps of at most ``STEP``, whose sum has the same
    distribution, so that no probability underflows.
    """
    steps = F.greatest(F.lit(1), F.ceil(rate / STEP)).cast("int")
    mean = rate / steps

    def draw(total: Column, step: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64(key, step), 11) / F.lit(float(1 << 53))
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
        return total + F.aggregate(
            F.sequence(F.lit(1), F.lit(int(STEP * 5))), start,
            lambda s, k: F.struct((s.p * mean / k).alias("p"), (s.below + s.p * mean / k).alias("below"),
                                  (s.n + F.when(s.below <= at, 1).otherwise(0)).alias("n")),
            lambda s: s.n)

    return F.aggregate(F.sequence(F.lit(1), steps), F.lit(0), draw)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated to suit its source, in random order.

    All columns stay as they are. A null source is a source of its own.
    Equal rows are drawn alike. The order is a hash of row and copy: rows are
    dealt to partitions by it and sorted by it within them.
    """
    rates = source_rates(docs, weights, flatten)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                      F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.col("source").alias("from_source"))
    rows = rates.limit(MOST_SOURCES + 1).collect()
    if len(rows) <= MOST_SOURCES:  # a table of at most so many short rows may go to every executor
        rates = F.broadcast(docs.sparkSession.createDataFrame(rows, rates.schema))
    copies = (row.join(rates, F.col("from_source").eqNullSafe(F.col("source")))
              .withColumn("copies", poisson(F.col("rate"), F.col("key"))).where("copies > 0")
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "key")
              .select("doc", F.xxhash64("key", "copy").alias("place")))
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table with its large sources thinned and its small ones repeated."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))

"""Supply episodes: how long members stay supplied with an item without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.sources import load


def therapy_episodes(history: DataFrame) -> DataFrame:
    """Each member's refills of an item joined into unbroken supply episodes.

    A refill covers the days from its purchase to its finish date. Refills
    that share a day or follow each other without a free day belong to one
    episode. ``gap_days`` counts the free days until the next episode.

    Refills are first reduced to the longest cover per start day, so the
    windows hold at most one row per day, even for a very busy member.
    """
    keys = ["member_id", "item_code"]
    refills = history.where(F.col("item_code").isNotNull()).select(
        *keys, "ref", F.to_date("ref_time").alias("_start"), F.to_date("finish_date").alias("_end"),
    ).where(F.col("_end") >= F.col("_start"))
    days = refills.groupBy(*keys, "_start").agg(F.max("_end").alias("_end"))
    in_order = Window.partitionBy(*keys).orderBy("_start")
    covered = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(covered.isNull() | (F.col("_start") > F.date_add(covered, 1)), F.col("_start"))
    placed = days.withColumn("_opens", opens).withColumn(
        "start_date", F.max("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = placed.groupBy(*keys, "start_date").agg(F.max("_end").alias("end_date"))
    refs = refills.select(*keys, "_start", "ref").distinct().join(
        placed.select(*keys, "_start", "start_date"), [*keys, "_start"])
    counts = refs.groupBy(*keys, "start_date").agg(F.countDistinct("ref").alias("refills"))
    following = F.lead("start_date").over(Window.partitionBy(*keys).orderBy("start_date"))
    return episodes.join(counts, [*keys, "start_date"]).select(
        *keys, "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"), "refills",
        (F.datediff(following, "end_date") - 1).alias("gap_days"))


def therapy_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return therapy_episodes(load(spark, root, "member_history"))


# -- reference SQL (DuckDB): episodes found day by day --------------------------

THERAPY_EPISODES_SQL = """
WITH r AS (SELECT member_id, item_code, ref, CAST(ref_time AS DATE) AS a, CAST(finish_date AS DATE) AS b
           FROM member_history WHERE item_code IS NOT NULL AND CAST(finish_date AS DATE) >= CAST(ref_time AS DATE)),
d AS (SELECT DISTINCT member_id, item_code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY member_id, item_code ORDER BY day) AS INTEGER) AS run FROM d),
e AS (SELECT member_id, item_code, min(day) AS a, max(day) AS b FROM g GROUP BY member_id, item_code, run)
SELECT e.member_id, e.item_code, e.a AS start_date, e.b AS end_date, CAST(e.b - e.a + 1 AS INTEGER) AS days,
       (SELECT count(DISTINCT r.ref) FROM r WHERE r.member_id = e.member_id AND r.item_code = e.item_code
          AND r.a BETWEEN e.a AND e.b) AS refills,
       CAST(lead(e.a) OVER (PARTITION BY e.member_id, e.item_code ORDER BY e.a) - e.b - 1 AS INTEGER) AS gap_days
FROM e
"""

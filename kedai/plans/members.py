"""Members: how many buy, who comes back, and who is registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.dates import month_start
from kedai.operators.groups import least_member
from kedai.sources import load, write_version

#: 2 ** 14 registers: estimates are off by 0.8% on average.
SKETCH_BITS = 14
SHORTEST_PHONE = 9


def month_sketches(history: DataFrame) -> DataFrame:
    """A mergeable sketch of each month's different members, 16 KB at most."""
    return history.groupBy(month_start(F.col("ref_time")).cast("date").alias("month")).agg(
        F.hll_sketch_agg("member_id", F.lit(SKETCH_BITS)).alias("members"))


def member_reach(sketches: DataFrame) -> DataFrame:
    """Approximate number of different members in every span of months, from ``month_sketches`` alone."""
    last = sketches.select(F.col("month").alias("to_month"))
    within = sketches.select(F.col("month").alias("_month"), "members")
    spans = sketches.select(F.col("month").alias("from_month")).join(last, F.col("from_month") <= F.col("to_month"))
    return (spans.join(within, F.col("_month").between(F.col("from_month"), F.col("to_month"))).groupBy("from_month", "to_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members")))


def member_retention(history: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its members buy in each later month; months without any count 0."""
    months = history.select("member_id", month_start(F.col("ref_time")).cast("date").alias("month")).distinct()
    first = months.groupBy("member_id").agg(F.min("month").alias("cohort_month"))
    seen = months.join(first, "member_id").groupBy("cohort_month", "month").agg(F.count("*").alias("members"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    every = sizes.join(last).select("cohort_month", "cohort_size", F.explode(
        F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
    members = F.coalesce("members", F.lit(0))
    return every.join(seen, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"), "cohort_size",
        members.alias("members"), (members / F.col("cohort_size")).alias("retention"))


def _number(phone: Column) -> Column:
    """A phone's digits in international form."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.startswith("0"), F.concat(F.lit("62"), F.substring(digits, 2, 40))).otherwise(digits)


def duplicate_members(history: DataFrame) -> DataFrame:
    """``member_id, person_id``: registrations of one person share the least of their ids.

    Two registrations are one person's if they share a phone number, however it is
    written, and names that are equal but for one letter left out or replaced.
    Instead of comparing all names of a number, each is filed under itself and under
    what it is without any one letter. Blank names and phones match no other.
    """
    name = F.regexp_replace(F.lower("name"), r"[^\p{L}]", "")
    known = (history.select("member_id", _number(F.col("phone")).alias("number"), name.alias("name")).distinct()
             .where((F.length("number") >= SHORTEST_PHONE) & (F.length("name") > 1)))
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    filed = known.select("member_id", F.explode(F.transform(
        F.array_distinct(F.concat(F.array("name"), without)), lambda form: F.xxhash64("number", form))).alias("key"))
    return least_member(history.select("member_id").distinct(), filed.distinct(), "member_id", "key", "person_id")


def member_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return member_reach(write_version(month_sketches(load(spark, root, "member_history")), "member_sketches"))


def member_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return member_retention(load(spark, root, "member_history"))


MEMBER_REACH_EXACT_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', ref_time) AS DATE) AS month, member_id FROM member_history),
d AS (SELECT DISTINCT month FROM m)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT member_id) AS members
FROM d a JOIN d b ON a.month <= b.month JOIN m ON m.month BETWEEN a.month AND b.month GROUP BY ALL
"""

MEMBER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', ref_time) AS DATE) AS month, member_id FROM member_history),
c AS (SELECT member_id, min(month) AS cohort_month FROM m GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month FROM z),
s AS (SELECT cohort_month, month, count(*) AS members FROM m JOIN c USING (member_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_after, cohort_size,
       coalesce(members, 0) AS members, coalesce(members, 0) / cohort_size AS retention
FROM g LEFT JOIN s ON s.cohort_month = g.cohort_month AND s.month = g.month
"""

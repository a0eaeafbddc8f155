"""Outlet code hygiene: resolve re-coding chains and find codes no outlet answers to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators.recode import least_new_code, resolve_chains
from kedai.sources import load, load_all

# Feed tables and the column holding their outlet code.
FEEDS = {
    "outlet_revenue": "outlet_code",
    "outlet_day_sales": "outlet_code",
    "programme_results": "location_id",
    "purchase_headers": "outlet_id",
}


def recode_chain_resolve(code_map: DataFrame) -> DataFrame:
    """Final current code of every old code, with the number of hops and a cycle flag."""
    return resolve_chains(code_map)


def outlet_code_coverage(directory: DataFrame, code_map: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed codes that match no directory outlet, before or after one re-coding hop.

    ``feeds`` maps a feed name to a one-column DataFrame of its codes. The
    current code takes the least non-NULL new code when several exist.
    """
    counted = [
        df.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    ]
    codes = reduce(DataFrame.unionByName, counted)
    m = least_new_code(code_map).select(F.col("old_outlet_code").alias("_old"), F.col("new_outlet_code").alias("_new"))
    known = directory.select(F.col("outlet_code").alias("_known"))
    current = codes.join(m, codes["code"] == m["_old"], "left").withColumn(
        "current_code", F.coalesce("_new", "code"))
    k1 = known.withColumnRenamed("_known", "_k1")
    k2 = known.withColumnRenamed("_known", "_k2")
    out = (current.join(k1, current["code"] == k1["_k1"], "left")
           .join(k2, current["current_code"] == k2["_k2"], "left"))
    out = out.select("feed", "code", "current_code", F.col("_k1").isNotNull().alias("in_directory"),
                     F.col("_k2").isNotNull().alias("current_in_directory"), "rows")
    return out.where(~F.col("in_directory") | ~F.col("current_in_directory"))


def recode_chain_resolve_job(spark: SparkSession, root: str) -> DataFrame:
    return recode_chain_resolve(load(spark, root, "outlet_recode"))


def outlet_code_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    tables = load_all(spark, root, ("outlet_directory", "outlet_recode", *FEEDS))
    feeds = {name: tables[name].select(F.col(col).alias("code")) for name, col in FEEDS.items()}
    return outlet_code_coverage(tables["outlet_directory"], tables["outlet_recode"], feeds)


# -- reference SQL (DuckDB) over the same tables -------------------------------

RECODE_CHAIN_SQL = """
WITH RECURSIVE m AS (
  SELECT old_outlet_code AS old, min(new_outlet_code) AS new FROM outlet_recode
  WHERE new_outlet_code IS NOT NULL GROUP BY 1),
walk(start, cur, hops, seen, cyc) AS (
  SELECT DISTINCT old_outlet_code, old_outlet_code, 0, [old_outlet_code], false FROM outlet_recode
  UNION ALL
  SELECT w.start, m.new, w.hops + 1, list_append(w.seen, m.new), list_contains(w.seen, m.new)
  FROM walk w JOIN m ON w.cur = m.old
  WHERE NOT w.cyc),
ends AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(cyc, hops) AS cyc
  FROM walk GROUP BY start)
SELECT start AS old_outlet_code, CASE WHEN cyc THEN NULL ELSE cur END AS final_code,
       CASE WHEN cyc THEN NULL ELSE CAST(hops AS INTEGER) END AS hops, cyc AS cyclic
FROM ends
"""

OUTLET_CODE_COVERAGE_SQL = """
WITH codes AS (
  SELECT 'outlet_revenue' AS feed, outlet_code AS code, count(*) AS rows FROM outlet_revenue
    WHERE outlet_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'outlet_day_sales', outlet_code, count(*) FROM outlet_day_sales
    WHERE outlet_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'programme_results', location_id, count(*) FROM programme_results
    WHERE location_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'purchase_headers', outlet_id, count(*) FROM purchase_headers
    WHERE outlet_id IS NOT NULL GROUP BY 2),
m AS (SELECT old_outlet_code, min(new_outlet_code) AS new_code FROM outlet_recode
      WHERE new_outlet_code IS NOT NULL GROUP BY 1),
c AS (
  SELECT codes.*, coalesce(m.new_code, codes.code) AS current_code FROM codes
  LEFT JOIN m ON codes.code = m.old_outlet_code)
SELECT feed, code, current_code,
       code IN (SELECT outlet_code FROM outlet_directory) AS in_directory,
       current_code IN (SELECT outlet_code FROM outlet_directory) AS current_in_directory, rows
FROM c
WHERE NOT (code IN (SELECT outlet_code FROM outlet_directory))
   OR NOT (current_code IN (SELECT outlet_code FROM outlet_directory))
"""

"""Daily outlet sales feed: validation, re-coding, monthly totals and refresh.

``outlet_day_sales`` carries one amount per outlet and day key ``YYYYMMDD``.
Keys that are NULL, of another length or not a calendar date are set aside
in a quarantine table rather than silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.dates import as_date, parse_day_key, refresh_month
from kedai.functions.numeric import percent_change
from kedai.operators.recode import least_new_code, remap
from kedai.plans.sqlkit import round_ratio
from kedai.session import new_location
from kedai.sources import load, load_many, write_quarantine

DEFAULT_AS_OF = dt.date(2026, 6, 15)
AMOUNT = "average_omset_daily_as_of_date"


def with_sales_date(day_sales: DataFrame) -> DataFrame:
    """Add ``sales_date``, the date of the day key (NULL when the key is not a date)."""
    return day_sales.withColumn("sales_date", parse_day_key(F.col("dt")))


def day_sales_validate(day_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a valid day key and their date, and the rejected rows unchanged."""
    dated = with_sales_date(day_sales)
    good = dated.where(F.col("sales_date").isNotNull()).select("outlet_code", "dt", "sales_date", AMOUNT)
    bad = dated.where(F.col("sales_date").isNull()).select(*day_sales.columns)
    return good, bad


def day_sales_current_codes(day_sales: DataFrame, code_map: DataFrame) -> DataFrame:
    """Daily totals per current outlet code, folding old codes into their new code (one hop)."""
    dated = with_sales_date(day_sales).where(F.col("sales_date").isNotNull())
    recoded = remap(dated, code_map, "outlet_code", unmapped="keep")
    return recoded.groupBy("outlet_code", "sales_date").agg(
        F.sum(AMOUNT).cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("rows"))


def outlet_monthly_sales(day_sales: DataFrame) -> DataFrame:
    """Monthly amount and number of distinct sales days per outlet."""
    dated = with_sales_date(day_sales).where(F.col("sales_date").isNotNull())
    return dated.groupBy("outlet_code", F.trunc("sales_date", "month").alias("month")).agg(
        F.sum(AMOUNT).cast("decimal(28,2)").alias("amount"),
        F.countDistinct("sales_date").alias("days"),
    )


def manager_sales_rollup(day_sales: DataFrame, code_map: DataFrame, directory: DataFrame) -> DataFrame:
    """Monthly sales and growth of the chain, its regions, regional managers and area managers.

    Sales under an old outlet code count for its new code. Outlets missing
    from the directory, or without a manager, form groups of their own, so the
    amounts of every level add up to the chain's. Growth compares with the
    calendar month before.
    """
    monthly = with_sales_date(day_sales).where(F.col("sales_date").isNotNull()).groupBy(
        "outlet_code", F.trunc("sales_date", "month").alias("month")).agg(F.sum(AMOUNT).alias("amount"))
    outlets = remap(monthly, least_new_code(code_map), "outlet_code").groupBy("outlet_code", "month").agg(
        F.sum("amount").alias("amount"))
    managers = directory.select(F.col("outlet_code").alias("_code"), "region", "rom", "am")
    placed = outlets.join(managers, F.col("outlet_code") == F.col("_code"), "left")
    columns = ["month", "region", "rom", "am"]
    groups = placed.groupingSets([columns[:n] for n in range(1, 5)], *columns).agg(
        F.grouping_id().alias("_unused"), F.count("outlet_code").alias("outlets"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"))
    level = F.when(F.col("_unused") == 7, "all").when(F.col("_unused") == 3, "region").when(
        F.col("_unused") == 1, "rom").otherwise("am")
    months = Window.partitionBy("level", "region", "rom", "am").orderBy("month")
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("amount").over(months))
    return groups.withColumn("level", level).withColumn("_before", before).select(
        "month", "level", "region", "rom", "am", "outlets", "amount",
        percent_change(F.col("amount"), F.col("_before")).alias("growth"))


def refresh_rows(day_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of the month refreshed on ``as_of`` (none on days other than the 1st and 15th)."""
    month = refresh_month(as_of)
    if month is None:
        return day_sales.where(F.lit(False)).select(
            *day_sales.columns, F.lit(0).alias("year"), F.lit(0).alias("month"))
    year, m = month
    lo, hi = year * 10000 + m * 100 + 1, year * 10000 + m * 100 + 31
    dated = with_sales_date(day_sales.where(F.col("dt").between(lo, hi)))
    return dated.where(F.col("sales_date").isNotNull()).select(
        "outlet_code", "dt", AMOUNT,
        F.year("sales_date").alias("year"), F.month("sales_date").alias("month"))


def period_refresh(day_sales: DataFrame, as_of: dt.date, target: str) -> DataFrame:
    """Replace the refreshed month's partition of ``target``; other months stay.

    The target is partitioned by ``year`` and ``month``; only the chosen
    month's folder is overwritten, also when the month has no rows. Returns
    the rows written.
    """
    rows = refresh_rows(day_sales, as_of)
    month = refresh_month(as_of)
    if month is None:
        return rows
    year, m = month
    folder = f"{target}/year={year}/month={m}"
    kept = rows.select("outlet_code", "dt", AMOUNT)
    kept.write.mode("overwrite").parquet(folder)
    written = day_sales.sparkSession.read.schema(kept.schema).parquet(folder)
    return written.withColumns({"year": F.lit(year), "month": F.lit(m)})


# -- jobs over a table root ---------------------------------------------------


def day_sales_validate_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid rows with their date; rejected rows go to a quarantine table first."""
    good, bad = day_sales_validate(load(spark, root, "outlet_day_sales"))
    write_quarantine(bad, "day_sales_rejected", quarantine_path)
    return good


def day_sales_current_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return day_sales_current_codes(*load_many(spark, root, "outlet_day_sales", "outlet_recode"))


def outlet_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_monthly_sales(load(spark, root, "outlet_day_sales"))


def manager_sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_sales_rollup(*load_many(spark, root, "outlet_day_sales", "outlet_recode", "outlet_directory"))


def period_refresh_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    target = target or new_location(spark, "tables", "day_sales_by_month")
    return period_refresh(load(spark, root, "outlet_day_sales"), as_date(as_of), target)


# -- reference SQL (DuckDB) over the same tables -------------------------------

_DATED_SQL = """
SELECT *, CASE WHEN dt BETWEEN 10000000 AND 99999999
               THEN CAST(try_strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sales_date
FROM outlet_day_sales
"""

DAY_SALES_VALIDATE_SQL = f"""
SELECT outlet_code, dt, sales_date, average_omset_daily_as_of_date FROM ({_DATED_SQL}) x
WHERE sales_date IS NOT NULL
"""

DAY_SALES_CURRENT_CODES_SQL = f"""
SELECT coalesce(c.new_outlet_code, s.outlet_code) AS outlet_code, s.sales_date,
       CAST(sum(s.average_omset_daily_as_of_date) AS DECIMAL(28,2)) AS amount, count(*) AS rows
FROM ({_DATED_SQL}) s LEFT JOIN outlet_recode c ON s.outlet_code = c.old_outlet_code
WHERE s.sales_date IS NOT NULL
GROUP BY 1, 2
"""

OUTLET_MONTHLY_SALES_SQL = f"""
SELECT outlet_code, CAST(date_trunc('month', sales_date) AS DATE) AS month,
       CAST(sum(average_omset_daily_as_of_date) AS DECIMAL(28,2)) AS amount, count(DISTINCT sales_date) AS days
FROM ({_DATED_SQL}) x WHERE sales_date IS NOT NULL
GROUP BY 1, 2
"""

PERIOD_REFRESH_SQL = f"""
SELECT outlet_code, dt, average_omset_daily_as_of_date, CAST(year(sales_date) AS INTEGER) AS year,
       CAST(month(sales_date) AS INTEGER) AS month
FROM ({_DATED_SQL}) x
WHERE sales_date >= DATE '2026-06-01' AND sales_date < DATE '2026-07-01'
"""

MANAGER_SALES_ROLLUP_SQL = f"""
WITH c AS (SELECT old_outlet_code, min(new_outlet_code) AS code FROM outlet_recode GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', x.sales_date) AS DATE) AS month, coalesce(c.code, x.outlet_code) AS outlet,
             x.average_omset_daily_as_of_date AS amount
      FROM ({_DATED_SQL}) x LEFT JOIN c ON c.old_outlet_code = x.outlet_code WHERE x.sales_date IS NOT NULL),
p AS (SELECT s.*, region, rom, am FROM s LEFT JOIN outlet_directory o ON o.outlet_code = s.outlet),
g AS (SELECT month, 'all' AS level, NULL AS region, NULL AS rom, NULL AS am, count(DISTINCT outlet) AS outlets,
             sum(amount) AS amount FROM p GROUP BY month
      UNION ALL SELECT month, 'region', region, NULL, NULL, count(DISTINCT outlet), sum(amount) FROM p GROUP BY month, region
      UNION ALL SELECT month, 'rom', region, rom, NULL, count(DISTINCT outlet), sum(amount) FROM p
                GROUP BY month, region, rom
      UNION ALL SELECT month, 'am', region, rom, am, count(DISTINCT outlet), sum(amount) FROM p
                GROUP BY month, region, rom, am)
SELECT g.month, g.level, g.region, g.rom, g.am, g.outlets, CAST(g.amount AS DECIMAL(28,2)) AS amount,
       {round_ratio("100 * (g.amount - b.amount)", "b.amount", 2)} AS growth
FROM g LEFT JOIN g b ON b.month = g.month - INTERVAL 1 MONTH AND b.level = g.level
  AND b.region IS NOT DISTINCT FROM g.region AND b.rom IS NOT DISTINCT FROM g.rom AND b.am IS NOT DISTINCT FROM g.am
"""

"""Demand forecasts from the ledger's issues, to plan purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.dates import as_date, midnight, ts_lit
from kedai.sources import load

DEFAULT_AS_OF = dt.date(2026, 6, 1)
WEEKS_AHEAD = 4
HISTORY_WEEKS = 52


def demand_forecast_weekly(ledger: DataFrame, as_of: dt.date, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Expected issues of each product in the four weeks from ``as_of`` on.

    Most products are issued in few weeks, so the last weeks say little on
    their own. The forecast is the average weekly issue since the product was
    first issued, over ``history_weeks`` at most. A product not issued in that
    time gets 0. Only rows dated before ``as_of`` are read, and one partial
    aggregate per product is all that is shuffled.
    """
    day = dt.timedelta(days=1)
    start = midnight(as_of) - history_weeks * 7 * day
    issues = ledger.where(F.col("product_code").isNotNull() & (F.col("transaction_date") < ts_lit(midnight(as_of)))
                          & (F.col("qty_changes") < 0))
    recent = F.when(F.col("transaction_date") >= ts_lit(start), -F.col("qty_changes"))
    age = F.ceil(F.datediff(F.lit(as_of), F.to_date("_first")) / 7)
    per_product = issues.groupBy("product_code").agg(
        F.coalesce(F.sum(recent), F.lit(0)).cast("double").alias("_issued"), F.min("transaction_date").alias("_first"))
    weeks = F.array(*[F.lit(as_of + 7 * i * day) for i in range(WEEKS_AHEAD)])
    return per_product.select(
        "product_code", F.explode(weeks).alias("week_start"),
        (F.col("_issued") / F.least(age, F.lit(history_weeks))).alias("forecast"))


def demand_forecast_weekly_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return demand_forecast_weekly(load(spark, root, "stock_ledger"), as_date(as_of))

"""Refill reminders from the purchase history read as a stream.

A reminder is due three days before the supply of a member and item ends. A
purchase that lasts longer moves it. Time counts whole days: what is bought on a
day takes effect on the next.

Each batch joins the supplies that still waited after the one before with its own
purchases. So what is kept between batches is a table, as large as the reminders
still to come, and Spark works on all members and items at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.text import valid_phone_length
from kedai.session import new_location
from kedai.sources.tables import table_glob
from kedai.streaming.aggregates import read_stream

LEAD_DAYS = 3
SUPPLIES = "member_id string, item_code string, day date, supply_end date"
REMINDERS = "member_id string, item_code string, remind_on date, supply_end date"


def usable_purchases(history: DataFrame) -> DataFrame:
    """``member_id, item_code, day, supply_end`` of the rows with an item, an end and a usable phone."""
    used = history.where(F.col("item_code").isNotNull() & F.col("finish_date").isNotNull() & valid_phone_length(F.col("phone")))
    return used.select("member_id", "item_code", F.to_date("ref_time").alias("day"), F.to_date("finish_date").alias("supply_end"))


def follow_supplies(waiting: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reminders that fall due up to the last day of ``purchases``, and the supplies that wait after it.

    Both inputs have the columns ``SUPPLIES``. So has the result, with ``due`` and
    ``remind_on``. Purchases may come in any order, but those of days before the last
    one in ``waiting`` are too late and left out. That day's supplies are always kept.
    """
    before = waiting.agg(F.max("day")).first()[0]
    rows = waiting.unionByName(purchases if before is None else purchases.where(F.col("day") >= F.lit(before)))
    today = F.lit(rows.agg(F.max("day")).first()[0]).cast("date")
    days = Window.partitionBy("member_id", "item_code").orderBy("day")
    remind_on = F.date_sub("supply_end", LEAD_DAYS)
    supplies = (rows.groupBy("member_id", "item_code", "day").agg(F.max("supply_end").alias("supply_end"))
                .withColumns({"supply_end": F.max("supply_end").over(days), "next_day": F.lead("day").over(days)})
                .withColumn("remind_on", remind_on))
    due = (F.col("remind_on") > F.col("day")) & (F.col("remind_on") <= F.coalesce("next_day", today))
    waits = F.col("next_day").isNull() & ((F.col("remind_on") > today) | (F.col("day") == today))
    return supplies.withColumn("due", due).where(due | waits).drop("next_day")


def refill_watch(spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the history in ``source`` as far as it goes; return all reminders so far.

    ``source`` must arrive in order of ``ref_time``; rows of one batch may come in any
    order. Each batch writes the reminders that fell due (``due=true``) and the supplies
    that still wait to a folder of its own under ``output``. Starting again on the same
    ``checkpoint`` goes on where it stopped; a batch that was cut off is done again.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        waiting = (session.read.schema(SUPPLIES + ", due boolean").parquet(f"{output}/batch={batch_id - 1}").where("not due").drop("due")
                   if batch_id else session.createDataFrame([], SUPPLIES))
        follow_supplies(waiting, usable_purchases(batch)).write.mode("overwrite").partitionBy("due").parquet(f"{output}/batch={batch_id}")

    history = read_stream(spark, "member_history", source, max_files_per_trigger)
    (history.writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(publish).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(REMINDERS + ", batch long, due boolean").parquet(output).where("due").drop("batch", "due")


def refill_watch_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "streams", "refill_watch")
    return refill_watch(spark, table_glob(root, "member_history"), f"{base}/checkpoint", f"{base}/reminders")


REFILL_WATCH_SQL = """
WITH h AS (
  SELECT member_id, item_code, CAST(ref_time AS DATE) AS day, max(CAST(finish_date AS DATE)) AS lasts
  FROM member_history WHERE item_code IS NOT NULL AND finish_date IS NOT NULL AND length(phone) BETWEEN 10 AND 15
  GROUP BY ALL),
s AS (SELECT *, max(lasts) OVER (PARTITION BY member_id, item_code ORDER BY day) AS supply_end,
             lead(day) OVER (PARTITION BY member_id, item_code ORDER BY day) AS next_day,
             (SELECT max(day) FROM h) AS last_day FROM h)
SELECT DISTINCT member_id, item_code, supply_end - 3 AS remind_on, supply_end FROM s
WHERE supply_end - 3 > day AND supply_end - 3 <= coalesce(next_day, last_day) AND supply_end - 3 <= last_day
"""

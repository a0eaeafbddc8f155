"""Invoiced purchase lines matched with their deliveries while both arrive.

Each batch joins its lines and receipts with those of the last days before it.
These are kept between batches as a table: what is kept is bounded by the waiting
time, and the join can spill to disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.dates import ts_lit

WAIT_DAYS = 14
OUTCOMES = "purchase_invoice_detail_id string, status string, invoiced_at timestamp_ntz, received_at timestamp_ntz"
LINES = "purchase_invoice_detail_id string, invoiced_at timestamp_ntz"
RECEIPTS = "purchase_invoice_detail_id string, received_at timestamp_ntz"


def _outcome(line: Column, receipt: Column) -> Column:
    return F.when(line.isNull(), "late receipt").when(receipt.isNull(), "not received").otherwise("received")


def _reached(events: DataFrame) -> dt.datetime | None:
    """The time up to which both lines and receipts have arrived."""
    invoiced, received = events.agg(F.max("invoiced_at"), F.max("received_at")).first()
    return min(invoiced, received) if invoiced and received else None


def match_receipts(known: DataFrame, arrived: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Outcomes that ``arrived`` settles, and the lines and receipts to keep for the next batch.

    Outcomes are a line and its receipt, a line that waited in vain, or a receipt whose
    line no longer waits. Both inputs have the columns ``OUTCOMES``, with a time of
    either kind and no status; so have the rows to keep, which are those not ``settled``.
    """
    before = _reached(known)
    events = known.withColumn("new", F.lit(False)).unionByName(arrived.withColumn("new", F.lit(True)))
    now = _reached(events)
    passed = lambda time, limit: F.lit(False) if limit is None else time < ts_lit(limit)
    wait = F.expr(f"INTERVAL {wait_days} DAYS")
    lines = events.where("invoiced_at is not null").select("purchase_invoice_detail_id", "invoiced_at", F.col("new").alias("new_line"))
    receipts = events.where("received_at is not null").select(
        F.col("purchase_invoice_detail_id").alias("id"), "received_at", F.col("new").alias("new_receipt"))
    line, receipt = F.col("invoiced_at"), F.col("received_at")
    both = lines.join(receipts, (F.col("purchase_invoice_detail_id") == F.col("id")) & receipt.between(line, line + wait), "full_outer")
    settled = (F.when(receipt.isNull(), passed(line + wait, now))
               .when(line.isNull(), passed(receipt, now) & (F.col("new_receipt") | ~passed(receipt, before)))
               .otherwise(F.col("new_line") | F.col("new_receipt")))
    outcomes = both.where(settled).select(
        F.coalesce("purchase_invoice_detail_id", "id").alias("purchase_invoice_detail_id"),
        _outcome(line, receipt).alias("status"), "invoiced_at", "received_at", F.lit(True).alias("settled"))
    kept = events.where(~passed(F.coalesce(line, receipt) + wait, now)).drop("new").withColumn("settled", F.lit(False))
    return outcomes.unionByName(kept)


def receipt_watch(spark: SparkSession, lines: str, receipts: str, checkpoint: str, output: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Read both folders as far as they go; return what is settled or overdue so far.

    Lines and receipts must arrive in order of time; those of one batch may come in any
    order. Each batch writes its outcomes (``settled=true``) and what it keeps for the next
    to a folder of its own under ``output``, so none is lost or repeated when the job
    starts again on the same ``checkpoint``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = (session.read.schema(OUTCOMES + ", settled boolean").parquet(f"{output}/batch={batch_id - 1}").where("not settled").drop("settled")
                 if batch_id else session.createDataFrame([], OUTCOMES))
        arrived = batch.where("invoiced_at is not null or received_at is not null").withColumn("status", F.lit(None).cast("string"))
        match_receipts(known, arrived, wait_days).write.mode("overwrite").partitionBy("settled").parquet(f"{output}/batch={batch_id}")

    streams = [spark.readStream.schema(schema).parquet(path) for schema, path in ((LINES, lines), (RECEIPTS, receipts))]
    (streams[0].unionByName(streams[1], allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(publish).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(OUTCOMES + ", batch long, settled boolean").parquet(output).where("settled").drop("batch", "settled")


def close_watch(outcomes: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """``outcomes`` with the lines and receipts that still wait, for a report when nothing more will come."""
    key = "purchase_invoice_detail_id"
    waiting = lines.join(outcomes.where("invoiced_at is not null").select(key), key, "left_anti")
    unclaimed = receipts.join(outcomes.where("received_at is not null").select(key), key, "left_anti")
    return outcomes.unionByName(waiting.withColumn("status", F.lit("not received")), allowMissingColumns=True).unionByName(
        unclaimed.withColumn("status", F.lit("late receipt")), allowMissingColumns=True)

"""Streaming aggregates over ledger postings, daily sales and the call log.

Each job reads a folder of Parquet files as a stream with the table's
declared schema, keeps its running aggregate in Spark's state store and
after every micro-batch writes the totals that changed.
Offsets and state live under ``checkpoint``: a stopped job restarted on the
same checkpoint resumes where it stopped, neither losing nor re-counting a
file. Each batch id has its own folder, so a batch re-run after a crash
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.functions.text import field_text
from kedai.operators.latest import latest_per_key
from kedai.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` (a folder of Parquet files, or one file) as a stream of ``table`` rows."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_table(agg: DataFrame, keys: list[str], checkpoint: str, output: str,
                 trigger_available_now: bool = True) -> DataFrame:
    """Run a streaming aggregate until the source is drained; return the current totals.

    Every micro-batch writes the totals of the keys it changed to a folder of
    its own under ``output``; a key's current total is its latest one.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    query = writer.start()
    query.awaitTermination()
    changes = agg.sparkSession.read.schema(T.StructType([*agg.schema.fields, T.StructField("batch", T.LongType())]))
    return latest_per_key(changes.parquet(output), keys, ["batch"]).select(*agg.columns)


def stock_balance(postings: DataFrame) -> DataFrame:
    """Quantity on hand, postings and latest dates per product."""
    return postings.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.sum("qty_changes").cast("decimal(28,2)").alias("qty_on_hand"),
        F.count(F.lit(1)).alias("postings"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.max("entered_at").alias("last_entered_at"),
    )


def late_postings(postings: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Per product, postings entered more than ``grace_hours`` after their transaction."""
    late = postings.where(
        F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull()
        & (F.col("entered_at") > F.col("transaction_date") + F.expr(f"INTERVAL {grace_hours} HOURS")))
    # The interval between zone-less times has no clock changes in it.
    gap = F.col("entered_at") - F.col("transaction_date")
    delay = F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)
    return late.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("transaction_date").alias("earliest_late_date"),
        F.max("entered_at").alias("latest_entered_at"),
        F.max(delay).cast("bigint").alias("max_delay_hours"),
    )


def day_sales_totals(sales: DataFrame) -> DataFrame:
    """Amount and row count per outlet and day key (day keys kept as given)."""
    return sales.where(F.col("dt").isNotNull()).groupBy("outlet_code", "dt").agg(
        F.sum("average_omset_daily_as_of_date").cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).alias("rows"),
    )


def call_status(calls: DataFrame) -> DataFrame:
    """Calls per site and endpoint, and the status of the latest (by time, then id)."""
    last = F.struct("called_at", "call_id", field_text(F.col("body"), "status").alias("status"))
    agg = calls.groupBy("site", "endpoint").agg(F.count(F.lit(1)).alias("calls"), F.max(last).alias("_last"))
    return agg.select("site", "endpoint", "calls", F.col("_last.call_id").alias("last_call_id"),
                      F.col("_last.called_at").alias("last_called_at"), F.col("_last.status").alias("last_status"))


def stock_balance_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ledger postings from ``source`` into per-product balances at ``output``."""
    stream = read_stream(spark, "stock_ledger", source, max_files_per_trigger)
    return run_to_table(stock_balance(stream), ["product_code"], checkpoint, output)


def ledger_late_rows_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ledger postings and keep per-product counts of back-dated ones."""
    stream = read_stream(spark, "stock_ledger", source, max_files_per_trigger)
    return run_to_table(late_postings(stream), ["product_code"], checkpoint, output)


def day_sales_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the daily sales feed into totals per outlet and day key."""
    stream = read_stream(spark, "outlet_day_sales", source, max_files_per_trigger)
    return run_to_table(day_sales_totals(stream), ["outlet_code", "dt"], checkpoint, output)


def call_status_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the API call log into call counts and latest status per site and endpoint."""
    stream = read_stream(spark, "api_call_log", source, max_files_per_trigger)
    return run_to_table(call_status(stream), ["site", "endpoint"], checkpoint, output)


# -- reference SQL (DuckDB) over the whole tables ------------------------------

STOCK_BALANCE_STREAM_SQL = """
SELECT product_code, CAST(sum(qty_changes) AS DECIMAL(28,2)) AS qty_on_hand, count(*) AS postings,
       max(transaction_date) AS last_transaction_date, max(entered_at) AS last_entered_at
FROM stock_ledger WHERE product_code IS NOT NULL GROUP BY product_code
"""

LEDGER_LATE_ROWS_SQL = """
SELECT product_code, count(*) AS late_rows, min(transaction_date) AS earliest_late_date,
       max(entered_at) AS latest_entered_at,
       max(CAST(floor(epoch_us(entered_at - transaction_date) / 3600000000) AS BIGINT)) AS max_delay_hours
FROM stock_ledger
WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL
  AND entered_at > transaction_date + INTERVAL 24 HOUR
GROUP BY product_code
"""

DAY_SALES_STREAM_SQL = """
SELECT outlet_code, dt, CAST(sum(average_omset_daily_as_of_date) AS DECIMAL(28,2)) AS amount, count(*) AS rows
FROM outlet_day_sales WHERE dt IS NOT NULL GROUP BY outlet_code, dt
"""

CALL_STATUS_STREAM_SQL = """
SELECT site, endpoint, count(*) AS calls, arg_max(call_id, (called_at, call_id)) AS last_call_id,
       max(called_at) AS last_called_at,
       arg_max_null(CASE WHEN body LIKE '%"status":"%' THEN regexp_extract(body, '"status":"([^"]*)', 1) END,
               (called_at, call_id)) AS last_status
FROM api_call_log GROUP BY site, endpoint
"""


# -- jobs over a table root: stream each table file from the start --------------


def _stream_job(spark: SparkSession, root: str, table: str, name: str, build, keys: list[str]) -> DataFrame:
    from kedai.session import new_location
    from kedai.sources.tables import table_glob

    base = new_location(spark, "streams", name)
    stream = read_stream(spark, table, table_glob(root, table))
    return run_to_table(build(stream), keys, f"{base}/checkpoint", f"{base}/output")


def stock_balance_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "stock_ledger", "stock_balance", stock_balance, ["product_code"])


def ledger_late_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "stock_ledger", "ledger_late_rows", late_postings, ["product_code"])


def day_sales_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "outlet_day_sales", "day_sales", day_sales_totals, ["outlet_code", "dt"])


def call_status_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "api_call_log", "call_status", call_status, ["site", "endpoint"])

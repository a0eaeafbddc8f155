"""Keep a repaired ledger current as postings arrive, including back-dated ones.

The repaired ledger is kept by product bucket (a hash of the product code) and
month, in a folder on shared storage:

- ``v=<batch id>/rows/bucket=<k>/month=<m>``  the repaired rows after that batch
- ``v=<batch id>/sums/bucket=<k>/month=<m>``  what each product moved in that month
- ``_commits``  one row per batch, bucket and month, appended last

A batch rewrites the buckets of the products it carries, each from the
earliest month it has postings for. The months before stay as they are: their
sums give the opening balances. So a day's postings cost the current month, and
a back-dated one the months since. The current ledger is, for each bucket and
month, the files of the latest batch that committed them.

Re-applying a committed batch id is a no-op, and a batch that crashed
before its commit rows is redone from the previous commits (its version
folder is overwritten), so a retry never loses or double-counts postings.
``run_stream`` drives ``apply`` from a file stream; Structured Streaming's
checkpoint remembers which files each batch id held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.dates import ts_lit
from kedai.plans.inventory import LEDGER_COLUMNS, stock_recalculate
from kedai.sources.tables import SCHEMAS

COMMITS = "batch_id long, buckets int, bucket int, month string"
SUMS = "product_code string, qty_changes decimal(28,2)"
# What is read back of written rows, and of written sums, with the place that their folder names tell.
MOVED = "product_code string, qty_changes decimal(18,2), bucket int, month string"
PLACES = "bucket int, month string"

# Month of rows without a date; sorts after every real month, as their balances do.
UNDATED = "undated"
# Transaction id of the rows that carry opening balances into a repair.
OPENING = "(opening balance)"


class IncrementalLedger:
    """A repaired ledger maintained batch by batch under ``state``.

    ``buckets`` is fixed by the first batch; opening the state with another
    count raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, state: str, buckets: int = 16):
        self.spark = spark
        self.state = state.rstrip("/")
        self.buckets = buckets
        stored = self._commits().select("buckets").first()
        if stored and stored.buckets != buckets:
            raise ValueError(f"{self.state} has {stored.buckets} buckets, not {buckets}")

    def _place(self, rows: DataFrame) -> DataFrame:
        product = F.coalesce("product_code", "inventory_transaction_id")
        return rows.withColumns({
            "bucket": F.pmod(F.xxhash64(product), F.lit(self.buckets)).cast("int"),
            "month": F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit(UNDATED))})

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.state}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMITS)

    def committed(self) -> list[int]:
        """Batch ids whose rows are complete."""
        return sorted(r.batch_id for r in self._commits().select("batch_id").distinct().collect())

    def _latest(self) -> dict[tuple[int, str], int]:
        """The batch holding the current rows of each bucket and month."""
        latest = self._commits().groupBy("bucket", "month").agg(F.max("batch_id").alias("batch_id"))
        return {(r.bucket, r.month): r.batch_id for r in latest.collect()}

    def _read(self, kind: str, schema, parts: dict[tuple[int, str], int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.state}/v={v}/{kind}/bucket={bucket}/month={month}" for (bucket, month), v in parts.items()])

    def current(self) -> DataFrame:
        """The repaired ledger as of the latest committed batch (empty before the first)."""
        return self._read("rows", SCHEMAS["stock_ledger"], self._latest())

    def _opening_rows(self, earlier: dict[tuple[int, str], int]) -> DataFrame:
        """One movement per product, dated before all others, that sums up the months left alone."""
        values = {"inventory_transaction_id": F.lit(OPENING), "product_code": F.col("product_code"),
                  "transaction_date": ts_lit(dt.datetime.min), "qty_changes": F.col("qty")}
        sums = self._read("sums", SUMS, earlier).where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
            F.sum("qty_changes").alias("qty")).where(F.col("qty").isNotNull())
        return sums.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in SCHEMAS["stock_ledger"].fields])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of postings into the repaired ledger."""
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return
        batch = batch.select(*LEDGER_COLUMNS)
        if batch.isEmpty():
            return
        # The first load has no earlier rows to find, so it isn't read for its months.
        if latest := self._latest():
            months = self._place(batch).groupBy("bucket").agg(F.min("month").alias("month"))
            first = {r.bucket: r.month for r in months.collect()}
            latest = {part: v for part, v in latest.items() if part[0] in first}
        later = {part: v for part, v in latest.items() if part[1] >= first[part[0]]}
        earlier = {part: v for part, v in latest.items() if part not in later}
        rows = self._read("rows", SCHEMAS["stock_ledger"], later).unionByName(batch)
        repaired = stock_recalculate(rows.unionByName(self._opening_rows(earlier))).where(
            ~F.col("inventory_transaction_id").eqNullSafe(OPENING))
        version = f"{self.state}/v={batch_id}"
        (self._place(repaired).hint("rebalance", F.col("bucket"), F.col("month"))
         .write.mode("overwrite").partitionBy("bucket", "month").parquet(f"{version}/rows"))
        written = self.spark.read.schema(MOVED).parquet(f"{version}/rows")
        sums = written.groupBy("bucket", "month", "product_code").agg(
            F.sum("qty_changes").cast("decimal(28,2)").alias("qty_changes"))
        (sums.hint("rebalance", F.col("bucket"), F.col("month"))
         .write.mode("overwrite").partitionBy("bucket", "month").parquet(f"{version}/sums"))
        # Every part with rows has sums, and these are far fewer.
        marks = self.spark.read.schema(PLACES).parquet(f"{version}/sums").select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(self.buckets).alias("buckets"),
            "bucket", "month").distinct()
        marks.coalesce(1).write.mode("append").parquet(f"{self.state}/_commits")

    def run_stream(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Apply every file under ``source`` not yet processed; return the current ledger."""
        reader = self.spark.readStream.schema(SCHEMAS["stock_ledger"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(self.apply).trigger(availableNow=True).start())
        query.awaitTermination()
        return self.current()

"""Skew-safe running totals per key.

A running sum over one window partitioned by product sorts each product's
whole history in one task; one hot product would then dominate the job. The
operator here never does that to a product with many rows:

1. rows are pre-aggregated per ``(key, order)`` with partial (map-side)
   aggregation, so rows sharing a time collapse before any shuffle;
2. the timeline of each key with more than ``SPLIT_ABOVE`` rows is cut into
   buckets (days by default), and a small window over per-bucket totals gives
   every bucket its opening offset; other keys are one bucket without an offset;
3. the running sum inside a bucket is a window partitioned by
   ``(key, bucket)``, so a hot key is spread over many tasks.

Order values follow ``ORDER BY order ASC NULLS LAST`` with a ``RANGE`` frame:
equal values are peers and share one total, and NULL orders form one last
peer group. Only non-NULL values are summed; ``count`` tells a total of no
values (NULL) from a total of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_SUM = "run_sum"
RUN_COUNT = "run_count"
_B = "_bucket"
# A key with more rows is cut into buckets. Fewer take a small part of one task's
# memory, and at most one key in so many rows has to be known to every task.
SPLIT_ABOVE = 250_000


def running_totals(df: DataFrame, key: str, order: str, value: str,
                   bucket: Column | None = None, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Running sum of ``value`` per ``key`` at each distinct ``order``.

    Returns ``key, order, step_sum, step_count, run_sum, run_count``: the
    sums of the rows at that order and of all rows at or before it. Rows with
    a NULL key are ignored. ``bucket`` is an expression over the ``order``
    column alone that never decreases as ``order`` grows (NULL for NULL
    order); it defaults to the calendar day. Keys with more than
    ``split_above`` rows are summed bucket by bucket.
    """
    bucket = F.to_date(F.col(order)) if bucket is None else bucket
    rows = df.where(F.col(key).isNotNull()).select(key, order, value)
    large = F.broadcast(rows.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
                        .where(F.col("_rows") > split_above).select("_large"))
    # Never NULL for a large key: plain equality lets the join below use the windows' partitioning.
    name = F.coalesce(bucket.cast("string"), F.lit(""))
    steps = (
        rows.groupBy(key, order)
        .agg(F.sum(value).alias("step_sum"), F.count(value).alias("step_count"))
        .join(large, F.col(key) == F.col("_large"), "left")
        .withColumn(_B, F.when(F.col("_large").isNotNull(), name))
    )
    in_bucket = Window.partitionBy(key, _B).orderBy(F.col(order).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = steps.select(
        key, order, _B, "step_sum", "step_count",
        F.sum("step_sum").over(in_bucket).alias("_in_sum"),
        F.sum("step_count").over(in_bucket).alias("_in_count"),
    )
    # Bucket totals are a partial aggregate straight from the large keys' rows,
    # so the per-time steps are not computed twice; only this small table is
    # re-partitioned by key for the offsets window.
    before = Window.partitionBy("_ok").orderBy(F.col(_B).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        rows.join(large, F.col(key) == F.col("_large"))
        .groupBy(F.col(key).alias("_ok"), bucket.alias(_B), name.alias("_ob"))
        .agg(F.sum(value).alias("_b_sum"), F.count(value).alias("_b_count"))
        .select(
            "_ok", "_ob",
            F.sum("_b_sum").over(before).alias("_off_sum"),
            F.sum("_b_count").over(before).alias("_off_count"),
        )
    )
    joined = within.join(offsets, (F.col(key) == F.col("_ok")) & (F.col(_B) == F.col("_ob")), "left")
    # NULL until the first non-NULL value, told from the sums alone: callers that
    # use no counts then neither move nor sort them.
    summed = F.col("_off_sum").isNotNull() | F.col("_in_sum").isNotNull()
    total_sum = F.coalesce(F.col("_off_sum"), F.lit(0)) + F.coalesce(F.col("_in_sum"), F.lit(0))
    total_count = F.coalesce(F.col("_off_count"), F.lit(0)) + F.col("_in_count")
    return joined.select(
        F.col(key),
        F.col(order),
        F.col("step_sum"),
        F.col("step_count"),
        F.when(summed, total_sum).alias(RUN_SUM),
        total_count.alias(RUN_COUNT),
    )


def attach_running(rows: DataFrame, totals: DataFrame, key: str, order: str) -> DataFrame:
    """Left-join each row to the running total at its ``(key, order)``.

    NULL orders match the NULL-order total; rows with a NULL key get none.
    """
    t = totals.select(
        F.col(key).alias("_t_key"), F.col(order).alias("_t_order"),
        F.col(RUN_SUM), F.col(RUN_COUNT),
    )
    cond = (rows[key] == t["_t_key"]) & rows[order].eqNullSafe(t["_t_order"])
    return rows.join(t, cond, "left").drop("_t_key", "_t_order")

"""Outlet re-coding through the old-to-new crosswalk.

Outlets changed code when their legal form changed; feeds still file rows
under old codes. The crosswalk ``outlet_recode(old_outlet_code,
new_outlet_code)`` is applied one hop at a time, as the reports do, or
resolved to final codes by ``resolve_chains``.

The crosswalk is a small dimension; joins against it are left to Spark,
which broadcasts it when its measured size is under the broadcast threshold
and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.session import shared_root


def remap(df: DataFrame, code_map: DataFrame, col: str, unmapped: str = "keep",
          out: str | None = None) -> DataFrame:
    """Replace ``col`` by its new code, one hop only.

    Each row of ``df`` meets every crosswalk row with ``old_outlet_code =
    col``; repeated crosswalk rows therefore repeat the row. The new code is
    ``new_outlet_code``, or the old code when that is NULL. Rows with no
    crosswalk row get: ``keep`` their own code, ``null`` a NULL code, or are
    dropped (``drop``). The result goes to ``out`` (default ``col``).
    """
    if unmapped not in ("keep", "null", "drop"):
        raise ValueError(f"unmapped must be keep, null or drop, not {unmapped!r}")
    out = out or col
    cm = code_map.select(F.col("old_outlet_code").alias("_old"), F.col("new_outlet_code").alias("_new"))
    how = "inner" if unmapped == "drop" else "left"
    joined = df.join(cm, df[col] == cm["_old"], how)
    fallback = F.col(col) if unmapped == "keep" else F.col("_old")
    return joined.withColumn(out, F.coalesce(F.col("_new"), fallback)).drop("_old", "_new")


def least_new_code(code_map: DataFrame) -> DataFrame:
    """One row per old code that has a non-NULL new code: the least of them."""
    return (
        code_map.where(F.col("new_outlet_code").isNotNull())
        .groupBy("old_outlet_code")
        .agg(F.min("new_outlet_code").alias("new_outlet_code"))
    )


def resolve_chains(code_map: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow re-codings to the final code of every old code.

    Pointer jumping: each round joins the current pointer table to itself,
    doubling the distance every pointer covers, so ``n`` chained codes
    resolve in ``log2(n)`` joins. A pointer reaching a code with no mapping
    stops there; one still moving after the chain length exceeds the number
    of mapped codes lies on or leads into a cycle.

    Returns ``old_outlet_code, final_code, hops, cyclic``; ``final_code`` is
    NULL for cyclic chains and ``hops`` counts the steps taken.
    """
    if checkpoint:
        shared_root(code_map.sparkSession)
    m = least_new_code(code_map)
    olds = code_map.select("old_outlet_code").distinct()
    mapped = m.count()
    # pointer table: code -> code reached after `hops` steps
    ptr = m.select(
        F.col("old_outlet_code").alias("code"),
        F.col("new_outlet_code").alias("target"),
        F.lit(1).alias("hops"),
    )
    heads = m.select(F.col("old_outlet_code").alias("head"))
    reach = 1
    while True:
        step = ptr.alias("a").join(ptr.alias("b"), F.col("a.target") == F.col("b.code"), "left").select(
            F.col("a.code").alias("code"),
            F.coalesce(F.col("b.target"), F.col("a.target")).alias("target"),
            (F.col("a.hops") + F.coalesce(F.col("b.hops"), F.lit(0))).alias("hops"),
        )
        if checkpoint:
            step = step.checkpoint()
        reach *= 2
        moving = step.join(heads, step["target"] == heads["head"], "left_semi")
        if moving.isEmpty() or reach > mapped:
            ptr = step
            break
        ptr = step
    final = ptr.join(heads, ptr["target"] == heads["head"], "left").select(
        F.col("code"),
        F.when(F.col("head").isNull(), F.col("target")).alias("final_code"),
        F.when(F.col("head").isNull(), F.col("hops")).alias("hops"),
        F.col("head").isNotNull().alias("cyclic"),
    )
    res = olds.join(final, olds["old_outlet_code"] == final["code"], "left").select(
        "old_outlet_code",
        F.when(F.col("code").isNull(), F.col("old_outlet_code")).otherwise(F.col("final_code")).alias("final_code"),
        F.when(F.col("code").isNull(), F.lit(0)).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.coalesce(F.col("cyclic"), F.lit(False)).alias("cyclic"),
    )
    return res

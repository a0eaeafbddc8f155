"""What changed between two snapshots of a table, and the later one rebuilt from it.

A snapshot is a multiset of rows. Each is reduced to its different rows and
their numbers before anything moves, so repeats cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.sources import write_version


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row of either snapshot with its number in each: ``old_rows``, ``new_rows``. NULL equals NULL."""
    sides = [side.select(before.columns).withColumns({"_old": F.lit(old), "_new": F.lit(1 - old)}) for side, old in ((before, 1), (after, 0))]
    return sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))


def stored_changes(before: DataFrame, after: DataFrame, path: str | None = None) -> DataFrame:
    """The rows whose number changed, as a written table; ``added`` is the difference. This is all that a backup need keep."""
    changes = row_changes(before, after).where("old_rows <> new_rows")
    return write_version(changes.withColumn("added", F.col("new_rows") - F.col("old_rows")).drop("old_rows", "new_rows"), "snapshot_changes", path)


def rebuild(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The later snapshot, from the earlier one and ``stored_changes``."""
    rows = before.withColumn("added", F.lit(1).cast("long")).unionByName(changes).groupBy(*before.columns).agg(F.sum("added").alias("_n"))
    return rows.where("_n > 0").withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(before.columns)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    return not row_changes(one, other).where("old_rows <> new_rows").take(1)


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """One row per ``key`` whose rows differ: kind of change, rows in each snapshot, and the columns whose values differ.

    The changes are written first and the later snapshot is rebuilt from them; a
    difference raises an error.
    """
    if not same_rows(rebuild(before, stored_changes(before, after, path)), after):
        raise RuntimeError("the stored changes do not lead to the later snapshot")
    rest = [c for c in before.columns if c != key]
    values = lambda c, side: F.array_sort(F.collect_set(F.when(F.col(side) > 0, F.struct(F.col(c)))))
    keys = row_changes(before, after).groupBy(key).agg(
        F.max(F.col("old_rows") != F.col("new_rows")).alias("_changed"), F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"),
        F.concat_ws(",", *[F.when(values(c, "old_rows") != values(c, "new_rows"), F.lit(c)) for c in rest]).alias("_columns"))
    change = F.when(F.col("new_rows") == 0, "delete").when(F.col("old_rows") == 0, "insert").otherwise("update")
    return keys.where("_changed").select(key, change.alias("change"), "old_rows", "new_rows",
                                         F.when(change == "update", F.col("_columns")).alias("changed_columns"))

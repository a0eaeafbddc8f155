"""Groups of members that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.sources import write_version


def least_member(members: DataFrame, shared: DataFrame, member: str, key: str, name: str) -> DataFrame:
    """``members`` with the least member of each one's group as ``name``.

    ``shared`` lists each member's keys. A pass takes the least label among all
    that share a key, then the label of that label, so long chains shrink fast;
    labels are summed up per key before they move, however many share it.
    """
    own = write_version(shared.select(member, key), "shared_keys")
    labels = write_version(members.select(member, F.col(member).alias(name)), "group_labels")
    while True:
        least = own.join(labels, member).groupBy(key).agg(F.min(name).alias("_least"))
        near = own.join(least, key).groupBy(member).agg(F.min("_least").alias("_least"))
        moved = labels.join(near, member, "left").withColumn("_new", F.least(name, "_least"))
        ahead = moved.select(F.col(member).alias("_new"), F.col("_new").alias("_next"))
        passed = write_version(moved.join(ahead, "_new", "left").select(member, F.least("_new", "_next").alias(name),
                                                                        (F.least("_new", "_next") < F.col(name)).alias("_moved")), "group_labels")
        labels = passed.drop("_moved")
        if not passed.where("_moved").take(1):
            return labels

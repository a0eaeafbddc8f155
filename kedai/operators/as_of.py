"""As-of join: for each row the latest event of its key at or before its time.

A key's whole history is never sorted in one task. Events are first reduced to
each day's last one; a window over these days, few for any key, tells what each
day starts with. Rows and events then meet day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a struct ``name``: the columns of the latest of ``events`` with an equal ``key``.

    Events at one time are told apart by ``order``, the greatest first. Rows whose
    key or time is NULL, or that no event precedes, get NULL. Every row stays once.
    """
    rest = [c for c in events.columns if c not in (key, event_time, *order)]
    event = F.struct(event_time, *order, *rest)
    events = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    closing = events.groupBy(F.col(key).alias("_key"), F.to_date(event_time).alias("_day")).agg(F.max(event).alias("_event"))
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    days = rows.where(dated).select(F.col(key).alias("_key"), F.to_date(time).alias("_day")).distinct()
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (closing.unionByName(days, allowMissingColumns=True).groupBy("_key", "_day").agg(F.max("_event").alias("_event"))
               .withColumn("_event", F.last("_event", ignorenulls=True).over(before)).where("_event is not null")
               .select("_key", "_day", F.lit(None).cast("timestamp_ntz").alias("_at"), "_event"))
    during = events.select(F.col(key).alias("_key"), F.to_date(event_time).alias("_day"), F.col(event_time).alias("_at"), event.alias("_event"))
    asked = rows.where(dated).select(F.col(key).alias("_key"), F.to_date(time).alias("_day"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = opening.unionByName(during).unionByName(asked, allowMissingColumns=True)
    # The day's opening event has no time and comes first; at one time, events come before rows.
    upto = (Window.partitionBy("_key", "_day").orderBy(F.asc_nulls_first("_at"), F.col("_row").isNotNull(), "_event")
            .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_event", F.last("_event", ignorenulls=True).over(upto)).where("_row is not null")
    return found.select("_row.*", F.col("_event").alias(name)).unionByName(rows.where(~dated), allowMissingColumns=True)

"""Days on which an outlet's sales level changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.functions.dates import parse_day_key

#: Days with sales that a level must last.
LEAST_DAYS = 14
#: Least change of the level, as a factor up or down.
LEAST_CHANGE = 1.2
#: How much better two levels must fit than one, in units of the day-to-day variance.
EVIDENCE = 25.0
BREAKS = "outlet_code string, break_date date, level_before double, level_after double"


def level_changes(logs: np.ndarray) -> list[int]:
    """Where the level of a series of logarithms changes: the first place of each new level.

    The series is split where two levels fit it best, and each part again, as long
    as the gain exceeds what the usual change from day to day explains.
    """
    if len(logs) < 2 * LEAST_DAYS:
        return []
    noise = max(np.median(np.abs(np.diff(logs))) / 0.954, 0.01) ** 2
    found, parts = [], [(0, len(logs))]
    while parts:
        a, b = parts.pop()
        n = b - a
        if n < 2 * LEAST_DAYS:
            continue
        left = np.arange(1, n)
        sums = np.cumsum(logs[a:b])
        change = (sums[-1] - sums[:-1]) / (n - left) - sums[:-1] / left
        gain = np.where((left >= LEAST_DAYS) & (n - left >= LEAST_DAYS), change ** 2 * left * (n - left) / n, 0)
        k = int(gain.argmax())
        if gain[k] > EVIDENCE * noise and abs(change[k]) >= np.log(LEAST_CHANGE):
            found.append(a + k + 1)
            parts += [(a, a + k + 1), (a + k + 1, b)]
    return sorted(found)


def _breaks_of_outlet(sales: pd.DataFrame) -> pd.DataFrame:
    sales = sales.sort_values("day")
    amounts = sales["amount"].to_numpy()
    at = level_changes(np.log(amounts))
    levels = [float(np.median(part)) for part in np.split(amounts, at)]
    found = sales.iloc[at][["outlet_code", "day"]].rename(columns={"day": "break_date"})
    return found.assign(level_before=levels[:-1], level_after=levels[1:])


def outlet_sales_breaks(day_sales: DataFrame) -> DataFrame:
    """One row per lasting change: its first day and the median daily amount on either side, up to the next change.

    Days without sales, with an invalid key or a NULL amount are gaps, not changes.
    A day's repeated rows count once. An outlet's series has one row a day, so it
    fits in a task.
    """
    days = (day_sales.select("outlet_code", parse_day_key(F.col("dt")).alias("day"), F.col("average_omset_daily_as_of_date").alias("amount"))
            .where("day is not null and amount > 0").distinct().groupBy("outlet_code", "day").agg(F.avg("amount").cast("double").alias("amount")))
    return days.groupBy("outlet_code").applyInPandas(_breaks_of_outlet, BREAKS)

"""How far meters' clocks run ahead of or behind the time at which their documents land, and how they drift.

A clock that runs ahead closes the streamed grid's buckets early for all sites.  Documents can land
late by days, so everything rests on medians, which late rows hardly move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywatts.functions.timegrid import utc_day


def _daily_medians(readings: DataFrame) -> DataFrame:
    """Per site and day of the reading time, the number of readings, the median and the largest microseconds ahead.

    Equal distances are counted before the shuffle, and running totals over them can spill, so busy days need no more memory.
    """
    ahead = F.unix_micros("when_recorded") - F.unix_micros("received_at")
    day = F.datediff(utc_day("when_recorded"), F.lit("1970-01-01"))
    counts = readings.groupBy("site_id", day.alias("day"), ahead.alias("ahead")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("site_id", "day")
    counts = counts.withColumn("below", F.sum("n").over(whole.orderBy("ahead"))).withColumn("all", F.sum("n").over(whole))
    median = F.min(F.when(F.col("below") * 2 >= F.col("all"), F.col("ahead")))
    return counts.groupBy("site_id", "day").agg(F.sum("n").alias("n"), median.alias("median"), F.max("ahead").alias("most"))


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """The smallest value whose weight, together with that of all smaller ones, reaches half of the total."""
    order = np.argsort(values, kind="stable")
    below = np.cumsum(weights[order])
    return float(values[order[np.searchsorted(below * 2, below[-1])]])


def _site_drift(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    day, ahead, n = days["day"].to_numpy(), days["median"].to_numpy() / 1e6, days["n"].to_numpy().astype(float)
    drift = None
    if len(days) > 1:
        a, b = np.triu_indices(len(days), 1)
        drift = weighted_median((ahead[b] - ahead[a]) / (day[b] - day[a]), n[a] * n[b])
    now = weighted_median(ahead + (drift or 0.0) * (day[-1] - day), n)
    row = (days["site_id"].iloc[0], int(n.sum()), len(days), now, drift, days["most"].max() / 1e6)
    names = ["site_id", "readings", "days", "ahead_seconds", "drift_seconds_per_day", "max_ahead_seconds"]
    return pd.DataFrame([row], columns=names).astype({"drift_seconds_per_day": float})


def clock_drift(readings: DataFrame) -> DataFrame:
    """Per site, how many seconds its clock is ahead on the newest day (negative: behind) and what it gains per day.

    ``readings`` has ``site_id``, ``received_at`` and ``when_recorded``; readings without a time don't count.  The drift is the
    median slope between any two days' medians, weighted by their readings, and NULL for a single day.  A site has one row
    per day here, whatever it sends.
    """
    days = _daily_medians(readings.where(F.col("when_recorded").isNotNull()))
    schema = "site_id long, readings long, days long, ahead_seconds double, drift_seconds_per_day double, max_ahead_seconds double"
    found = days.groupBy("site_id").applyInPandas(_site_drift, schema)
    return found.withColumn("drift_seconds_per_day", F.nanvl("drift_seconds_per_day", F.lit(None).cast("double")))

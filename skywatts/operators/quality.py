"""Data-quality profiles of the position and weather tables.

The exact-time join and the latest-weather view rely on one row per site and
time, which nothing enforces at write time.  These reports find the rows
that break it.  Each counts exact copies first (a ``groupBy`` over all
columns, combined on the executors before the shuffle), so a key with a huge
number of copies shrinks to one row per distinct value early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatts.functions.timegrid import bucket_label, is_on_grid


def _copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``_c`` copies; NULL groups with NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))


def key_violations(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys held by more than one row, and per site the rows with a NULL time.

    ``n`` is the number of rows with that key and ``distinct_rows`` how many
    different rows they are (1 means exact repeats only).
    """
    keys = keys or ["site_id", "when_recorded"]
    per_key = _copies(df).groupBy(*keys).agg(
        F.sum("_c").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.where((F.col("n") > 1) | F.col(keys[-1]).isNull())


def moon_position_anomalies(moon: DataFrame) -> DataFrame:
    """Per site: rows, NULL-time rows, off-grid rows, repeated rows and crowded buckets."""
    copies = _copies(moon)
    t = F.col("when_recorded")
    per_site = copies.groupBy("site_id").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.sum(F.when(t.isNull(), F.col("_c")).otherwise(0)).cast("bigint").alias("null_time_rows"),
        F.sum(F.when(t.isNotNull() & ~is_on_grid(t), F.col("_c")).otherwise(0)).cast("bigint").alias("off_grid_rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
    crowded = (
        copies.where(t.isNotNull())
        .groupBy("site_id", bucket_label(t).alias("_bucket"))
        .agg(F.sum("_c").alias("_n"))
        .where(F.col("_n") >= 2)
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("crowded_buckets"))
    )
    return per_site.join(crowded, "site_id", "left").select(
        "site_id",
        "rows",
        "null_time_rows",
        "off_grid_rows",
        "repeated_rows",
        F.coalesce(F.col("crowded_buckets"), F.lit(0)).cast("bigint").alias("crowded_buckets"),
    )


def outages(times: DataFrame, newest: Column, min_gap: int = 3600) -> DataFrame:
    """When each source of each site stopped for more than ``min_gap`` seconds, and until when.

    ``times`` has ``site_id``, ``source`` and ``time``; ``newest`` is the moment up to which an outage
    that still lasts is counted.  Times are first reduced to the earliest and latest in slots of
    ``min_gap``, within which no outage fits, so a busy site leaves no more rows than there are slots.
    """
    slot = F.floor(F.unix_micros("time") / (min_gap * 1_000_000))
    slots = times.where(F.col("time").isNotNull()).groupBy("site_id", "source", slot.alias("slot"))
    slots = slots.agg(F.min("time").alias("first"), F.max("time").alias("outage_start"))
    following = F.lead("first").over(Window.partitionBy("site_id", "source").orderBy("slot"))
    found = slots.withColumn("outage_end", following)
    micros = F.unix_micros(F.coalesce("outage_end", newest)) - F.unix_micros("outage_start")
    found = found.withColumn("micros", micros).where(F.col("micros") > min_gap * 1_000_000)
    return found.select("site_id", "source", "outage_start", "outage_end", F.floor(F.col("micros") / 1_000_000).cast("bigint").alias("seconds"))

"""Energy and capacity: grid watts turned into kWh per local day, and Moon effects per kW.

A grid bucket stands for five minutes, so its mean watts times 1/12 hour is
its energy in watt-hours.  Days are the site's own calendar days (the local
date of each bucket label), so a daylight-saving day has 23 or 25 hours of
capacity.  Buckets without a reading add nothing: energy covers the buckets
that were seen, and ``coverage`` tells how much of the day that is.

Everything is one aggregate per (site, day) with partial aggregation on the
grid, which holds at most 288 buckets per site and day however often a site
reports; the sites side has one row per site and is broadcast or shuffled
as the optimizer measures it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.functions.timegrid import BUCKET_SECONDS, bucket_label, local_wall_clock, seconds_between
from skywatts.operators.cohorts import clean
from skywatts.operators.grid import LABEL

BUCKETS_PER_HOUR = 3600 // BUCKET_SECONDS


def _utc_of_local_midnight(day: F.Column, zone: F.Column) -> F.Column:
    """The UTC wall clock of 00:00 on ``day`` in ``zone``."""
    return F.convert_timezone(zone, F.lit("UTC"), day.cast("timestamp_ntz"))


def daily_capacity_factor(grid: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy, coverage and capacity factor per site and local day.

    ``grid`` has ``site_id``, ``when_recorded_rounded`` and ``watts``;
    ``sites`` has ``site_id``, ``zone`` and ``capacity_kw``.  Sites missing
    from ``sites`` have no zone and are left out.  ``buckets`` counts
    buckets with watts; ``energy_kwh`` is NULL when there are none.
    ``capacity_factor`` is energy over capacity times the day's hours, NULL
    for a NULL or non-positive capacity.  Night readings slightly below zero
    are kept as measured.
    """
    located = grid.join(sites.select("site_id", "zone", "capacity_kw"), "site_id", "inner")
    days = located.select(
        "site_id",
        F.to_date(local_wall_clock(LABEL, "zone")).alias("day"),
        "zone",
        "capacity_kw",
        clean("watts").alias("_w"),
    )
    per_day = days.groupBy("site_id", "day", "zone", "capacity_kw").agg(
        F.count("_w").alias("buckets"),
        (F.sum("_w") / BUCKETS_PER_HOUR / 1000.0).alias("energy_kwh"),
    )
    start = _utc_of_local_midnight(F.col("day"), F.col("zone"))
    end = _utc_of_local_midnight(F.date_add(F.col("day"), 1), F.col("zone"))
    hours = seconds_between(start, end) / 3600.0
    cap = clean("capacity_kw")
    return per_day.withColumn("day_hours", hours).select(
        "site_id",
        "day",
        F.col("buckets").cast("bigint").alias("buckets"),
        "day_hours",
        (F.col("buckets") / (F.col("day_hours") * BUCKETS_PER_HOUR)).alias("coverage"),
        "energy_kwh",
        F.col("capacity_kw").cast("double").alias("capacity_kw"),
        F.when(cap > 0, F.col("energy_kwh") / (cap * F.col("day_hours"))).alias("capacity_factor"),
    )


def impact_per_kw(impact: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's Moon impact (watts up minus down) divided by its capacity in kW.

    Every site of ``impact`` is kept; the ratio is NULL for a site without
    a positive capacity.
    """
    cap = clean("capacity_kw")
    return impact.join(sites.select("site_id", "capacity_kw"), "site_id", "left").select(
        "site_id",
        F.col("capacity_kw").cast("double").alias("capacity_kw"),
        "moon_impact",
        F.when(cap > 0, F.col("moon_impact") / cap).alias("moon_impact_per_kw"),
    )


def daily_balance(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy produced, consumed, fed into the mains and drawn from it, per site and local day.

    ``readings`` has production and consumption times and watts.  Both are averaged on the
    five-minute grid, and only buckets with both count; gaps are not filled.
    """
    both = F.array(
        *(F.struct(F.col(f"{k}_time").alias("time"), F.col(f"{k}_watts").alias("watts"), F.lit(k).alias("kind")) for k in ("production", "consumption"))
    )
    each = readings.select("site_id", F.inline(both)).where(F.col("time").isNotNull())
    mean = lambda kind: F.avg(F.when(F.col("kind") == kind, F.col("watts")))
    grid = each.groupBy("site_id", bucket_label("time").alias(LABEL)).agg(mean("production").alias("p"), mean("consumption").alias("c"))
    grid = grid.where("p is not null and c is not null").join(sites.select("site_id", "zone"), "site_id")
    kwh = lambda watts: F.sum(watts) / BUCKETS_PER_HOUR / 1000.0
    over = F.col("p") - F.col("c")
    return grid.groupBy("site_id", F.to_date(local_wall_clock(LABEL, "zone")).alias("local_day")).agg(
        F.count("*").alias("buckets"),
        kwh(F.col("p")).alias("produced_kwh"),
        kwh(F.col("c")).alias("consumed_kwh"),
        kwh(F.greatest(over, F.lit(0.0))).alias("exported_kwh"),
        kwh(F.greatest(-over, F.lit(0.0))).alias("imported_kwh"),
    )

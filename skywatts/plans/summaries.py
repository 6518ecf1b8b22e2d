"""Stored daily summaries of production readings, which answer for any range of days without the raw documents.

A summary holds a site's readings of one UTC day by their number, extremes, sum and 200 values at evenly
spaced ranks, each of which stands for an equal share of the day.  The values of several days
are combined by these shares.  The rank of a quartile is then off by a quarter of a percent of the readings at most, and by a
ten-thousandth for finding the values, however many days are combined.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywatts.functions.timegrid import utc_day
from skywatts.operators.cohorts import clean
from skywatts.plans.jobs import read_readings
from skywatts.session import TemporaryTables

SUMMARY_SCHEMA = "site_id long, readings long, low double, high double, total double, points array<double>, day date"
#: Values kept of each site and day.
POINTS = 200
#: Ranks of these values are exact to one part in so many.
ACCURACY = 10_000


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One summary per site and UTC day of the readings' own time; readings without a time or watts don't count."""
    rows = readings.select("site_id", utc_day("when_recorded").alias("day"), clean("watts").alias("watts")).dropna(subset=["day", "watts"])
    shares = [(k + 0.5) / POINTS for k in range(POINTS)]
    return rows.groupBy("site_id", "day").agg(
        F.count("*").alias("readings"),
        F.min("watts").alias("low"),
        F.max("watts").alias("high"),
        F.sum("watts").alias("total"),
        F.percentile_approx("watts", shares, ACCURACY).alias("points"),
    )


def _write(summaries: DataFrame, path: str, mode: str) -> None:
    by_day = summaries.repartitionByRange("day", "site_id").sortWithinPartitions("day", "site_id")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(path)


def store_summaries(readings: DataFrame, path: str) -> None:
    """Replace the stored summaries by those of these readings."""
    _write(daily_summaries(readings), path, "static")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def renew_summaries(spark: SparkSession, readings_path: str, load: int, path: str) -> None:
    """Summarize anew the sites' days that a load of the stored readings touches; all others stay as they are.

    The load is one that ``store_readings`` has written.  Running this again gives the same summaries.
    """
    readings = read_readings(spark, readings_path).withColumn("taken", utc_day("when_recorded"))
    touched = readings.where(F.col("load") == load).select("site_id", "taken").distinct()
    days = [r.taken for r in touched.select("taken").distinct().collect()]
    if not days:
        return
    # Readings are stored by the day of their grid label, which is the next one for the last two minutes of a day.
    labelled = sorted({day + timedelta(days=k) for day in days for k in (0, 1)})
    renewed = daily_summaries(readings.where(F.col("day").isin(labelled)).join(touched, ["site_id", "taken"], "left_semi"))
    stored = read_summaries(spark, path).where(F.col("day").isin(days))
    kept = stored.join(touched.withColumnRenamed("taken", "day"), ["site_id", "day"], "left_anti")
    with TemporaryTables(spark, "summaries") as temporary:
        _write(temporary.store(kept.unionByName(renewed)), path, "dynamic")


def watts_quartiles(summaries: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Per site, number, extremes, mean and approximate quartiles of the readings from ``first_day`` to ``last_day``, both inclusive.

    Each quartile is the watts of one of these readings.  Without a bound all days on that side count.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    totals = summaries.groupBy("site_id").agg(
        F.sum("readings").alias("readings"),
        F.min("low").alias("min_watts"),
        F.max("high").alias("max_watts"),
        (F.sum("total") / F.sum("readings")).alias("mean_watts"),
    )
    # A day's points weigh as much as it has readings, so all of a site's weigh POINTS times its readings.
    points = summaries.select("site_id", "readings", F.explode("points").alias("watts"))
    points = points.groupBy("site_id", "watts").agg(F.sum("readings").alias("weight"))
    order = Window.partitionBy("site_id").orderBy("watts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = points.withColumn("upto", F.sum("weight").over(order)).join(totals.select("site_id", "readings"), "site_id")
    reached = lambda quarter: F.when(F.col("upto") * 4 >= F.col("readings") * (quarter * POINTS), F.col("watts"))
    quartiles = ranked.groupBy("site_id").agg(*(F.min(reached(k)).alias(f"q{25 * k}") for k in (1, 2, 3)))
    return totals.join(quartiles, "site_id").select("site_id", "readings", "min_watts", "q25", "q50", "q75", "max_watts", "mean_watts")

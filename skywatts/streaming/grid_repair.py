"""Brings closed buckets of the streamed grid up to what all readings give.

The stream drops readings that land too late, for good.  The stream's own files belong to its checkpoint, so
repaired buckets are stored in a table beside them, which takes precedence when the grid is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatts.functions.timegrid import BUCKET_LEAD_SECONDS, BUCKET_SECONDS, bucket_label
from skywatts.operators.grid import LABEL
from skywatts.operators.readings import production
from skywatts.session import TemporaryTables, path_exists
from skywatts.streaming.telemetry_streams import GRID_SCHEMA, read_streamed_grid


def read_repaired_grid(spark: SparkSession, grid_path: str, repairs_path: str) -> DataFrame:
    """The streamed grid, with repaired buckets in place of the stream's."""
    streamed = read_streamed_grid(spark, grid_path)
    if not path_exists(spark, repairs_path):
        return streamed
    repaired = spark.read.schema(GRID_SCHEMA).parquet(repairs_path)
    return streamed.join(repaired, ["site_id", LABEL], "left_anti").unionByName(repaired)


def repair_streamed_grid(raw: DataFrame, grid_path: str, repairs_path: str, delay: str = "10 minutes") -> DataFrame:
    """Give each closed bucket that missed readings its mean over all of them, also where the stream has no row for it.

    ``raw`` holds all documents and ``delay`` is the stream's.  A bucket is closed once its end is ``delay`` behind the newest reading;
    open ones are left to the stream, which can go on meanwhile.  The repairs are computed anew each time, so a second run changes
    nothing, and one after a stop completes them.

    Returns these buckets with ``missed_readings``, and their watts before (``streamed_watts``) and after.
    """
    spark = raw.sparkSession
    wait = F.expr(f"INTERVAL {delay}")
    in_time = F.coalesce(F.col("received_at") <= F.col("when_recorded") + wait, F.lit(False))
    buckets = production(raw).where("when_recorded is not null").groupBy("site_id", bucket_label("when_recorded").alias(LABEL))
    with TemporaryTables(spark, "grid-repair") as temporary:
        full = temporary.store(
            buckets.agg(
                F.avg("watts").alias("watts"),
                F.count(F.when(~in_time, 1)).alias("missed_readings"),
                F.max(F.unix_micros("when_recorded")).alias("newest"),
            )
        )
        newest = F.timestamp_micros(F.lit(full.agg(F.max("newest")).first()[0]).cast("long"))
        end = F.col(LABEL) + F.make_dt_interval(secs=F.lit(BUCKET_SECONDS - BUCKET_LEAD_SECONDS))
        missed = full.where((F.col("missed_readings") > 0) & (end <= newest - wait))
        before = read_repaired_grid(spark, grid_path, repairs_path).withColumnRenamed("watts", "streamed_watts")
        changes = missed.join(before, ["site_id", LABEL], "left").select("site_id", LABEL, "missed_readings", "streamed_watts", "watts")
        changes = temporary.keep(changes)
        changes.select("site_id", LABEL, "watts").write.mode("overwrite").parquet(repairs_path)
    return changes

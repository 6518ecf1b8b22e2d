"""How far the Moon backfill trails the streamed grid, kept up to date as buckets are emitted.

Each micro-batch writes one version of a small table: a row per site with its totals, and a row for each bucket that still
lacks a Moon position.  The next batch starts from that version, so it reads neither the grid's history nor more
of the Moon table than the time range of pending buckets.  A replayed batch replaces its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skywatts.functions.timegrid import BUCKET_LEAD_SECONDS, BUCKET_SECONDS
from skywatts.operators.align import missing_buckets
from skywatts.operators.grid import LABEL
from skywatts.session import path_exists, remove_own_folder

SCHEMA = f"site_id long, emitted long, newest timestamp, {LABEL} timestamp"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, version long").parquet(path)


def _pending(buckets: DataFrame, moon_path: str) -> DataFrame:
    """The buckets without a Moon row, which others may have written since."""
    spark = buckets.sparkSession
    first, last = buckets.agg(F.unix_seconds(F.min(LABEL)), F.unix_seconds(F.max(LABEL))).first()
    if first is None:
        return buckets
    since, until = (F.timestamp_seconds(F.lit(s)) for s in (first - BUCKET_LEAD_SECONDS, last + BUCKET_SECONDS - BUCKET_LEAD_SECONDS))
    moon = spark.read.parquet(moon_path).select("site_id", "when_recorded")
    return missing_buckets(buckets, moon.where((F.col("when_recorded") >= since) & (F.col("when_recorded") < until)))


def start_backfill_lag(grid_source: DataFrame, moon_path: str, lag_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of emitted grid buckets; ``read_backfill_lag`` gives the result at any time.

    The Moon table is only read.  A bucket counts as filled once it had a Moon row.
    """
    spark, written = grid_source.sparkSession, []

    def write(batch: DataFrame, batch_id: int) -> None:
        state = batch.select("site_id", F.lit(1).cast("long").alias("emitted"), F.col(LABEL).alias("newest"), LABEL)
        if path_exists(spark, lag_path):
            before = _versions(spark, lag_path).where(F.col("version") < batch_id)
            before = before.where(F.col("version") == F.lit(before.agg(F.max("version")).first()[0]))
            state = state.unionByName(before.drop("version"))
        totals = state.groupBy("site_id").agg(F.sum("emitted").alias("emitted"), F.max("newest").alias("newest"))
        pending = _pending(state.where(F.col(LABEL).isNotNull()).select("site_id", LABEL), moon_path)
        path = f"{lag_path}/version={batch_id}"
        totals.unionByName(pending, allowMissingColumns=True).write.mode("overwrite").parquet(path)
        # The version before this one stays, for this batch may be replayed.
        written.append(path)
        if len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    writer = grid_source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_backfill_lag(spark: SparkSession, lag_path: str, moon_path: str) -> DataFrame:
    """Per site, its emitted and pending buckets, the newest emitted and the oldest pending one, as the Moon table now stands."""
    versions = _versions(spark, lag_path)
    state = versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0])).drop("version")
    pending = _pending(state.where(F.col(LABEL).isNotNull()).select("site_id", LABEL), moon_path)
    return (
        state.where(F.col(LABEL).isNull())
        .unionByName(pending, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            F.sum("emitted").alias("emitted_buckets"),
            F.count(LABEL).alias("pending_buckets"),
            F.max("newest").alias("newest_emitted"),
            F.min(LABEL).alias("oldest_pending"),
        )
    )

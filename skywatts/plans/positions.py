"""Jobs that complete and repair the stored Sun and Moon positions.

Both tables are Parquet folders with one sub-folder per load, as the Moon backfill writes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywatts.functions.timegrid import is_on_grid
from skywatts.operators.align import missing_buckets
from skywatts.operators.cohorts import clean
from skywatts.operators.grid import LABEL
from skywatts.operators.misplaced import ERROR, with_moon_error, with_sun_error
from skywatts.operators.moon import backfill_rows
from skywatts.operators.sun import sun_rows
from skywatts.plans.jobs import LOAD_COLUMN, MOON_TABLE_COLUMNS, load_path, read_grid, read_moon_table, refresh_grid
from skywatts.session import TemporaryTables, path_exists
from skywatts.sources.tables import SUN_COLUMNS


def create_sun_table(positions: DataFrame, sun_path: str) -> None:
    """Start a Sun table from existing positions (kept as they are)."""
    positions.select(*SUN_COLUMNS).write.mode("overwrite").parquet(load_path(sun_path, "initial"))


def read_sun_table(spark: SparkSession, sun_path: str) -> DataFrame:
    """The Sun table with its ``load_id`` column."""
    return spark.read.schema(f"site_id long, when_recorded timestamp, azimuth double, elevation double, {LOAD_COLUMN} string").parquet(sun_path)


def sun_backfill(
    raw: DataFrame, sites: DataFrame, sun_path: str, grid_path: str, refresh: bool = True, load_id: str | None = None
) -> DataFrame:
    """Append the Sun's position for each grid bucket that has no sample of its site in the same bucket.

    The astronomy export drops buckets without a Sun sample, so gaps of the service that writes these lose readings.
    The grid is rebuilt first unless ``refresh`` is False.  A rerun appends nothing; a rerun
    with the same ``load_id`` replaces that load.  Sites that aren't in ``sites`` get no rows.  Returns the appended rows.
    """
    spark = raw.sparkSession
    load_id = load_id or f"backfill-{uuid.uuid4().hex[:12]}"
    grid = refresh_grid(raw, grid_path) if refresh else read_grid(spark, grid_path)
    stored = read_sun_table(spark, sun_path).where(F.col(LOAD_COLUMN) != load_id)
    with TemporaryTables(spark, "sun-backfill") as temporary:
        rows = temporary.store(sun_rows(missing_buckets(grid, stored), sites))
        rows.write.mode("overwrite").parquet(load_path(sun_path, load_id))
    return spark.read.schema(rows.schema).parquet(load_path(sun_path, load_id))


# ---------------------------------------------------------------- repairs

# A repair is numbered and goes through three steps, each of which leaves a folder under the repair path:
# ``rows`` (the repaired table) and ``quarantine`` (what it leaves out) are complete before the table is touched,
# and ``done`` says that the table was replaced.  After a stop in between, the next run finishes the
# replacement from ``rows``, so no row is lost or quarantined twice.


def _repair_path(repair_path: str, step: str, number: int) -> str:
    return f"{repair_path.rstrip('/')}/{step}/repair={number}"


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _next_repair(spark: SparkSession, repair_path: str) -> int:
    number = 1
    while _complete(spark, _repair_path(repair_path, "done", number)):
        number += 1
    return number


def _ranked_rows(moon: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies ``n``; ``place`` is 1 for the sound row that stays at each site and label."""
    sound = is_on_grid("when_recorded")
    for name in ("altitude", "azimuth", "phase"):
        sound = sound & clean(name).isNotNull()
    rows = moon.groupBy(*MOON_TABLE_COLUMNS, LOAD_COLUMN).agg(F.count("*").alias("n"))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    # Only sound rows are ranked, so rows without a time, which all share a key, are never gathered.
    order = Window.partitionBy("site_id", "when_recorded").orderBy(*MOON_TABLE_COLUMNS[2:], LOAD_COLUMN)
    ranked = rows.where("sound").withColumn("place", F.row_number().over(order))
    return ranked.unionByName(rows.where("not sound").withColumn("place", F.lit(0))).drop("sound")


def _replace_table(rows: DataFrame, path: str) -> None:
    rows.repartitionByRange(LOAD_COLUMN, "site_id", "when_recorded").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(LOAD_COLUMN).parquet(path)


def repair_moon_positions(raw: DataFrame, sites: DataFrame, moon_path: str, grid_path: str, repair_path: str) -> DataFrame:
    """Leave one sound Moon position per site and five-minute label, and compute those that the grid lacks.

    Repeated rows double buckets in the astronomy export, and rows off their label hide that a bucket has no
    position of its own.  A row is sound if its time is exactly a label and its altitude, azimuth and phase are numbers.
    All others and surplus ones move unchanged to the quarantine under ``repair_path``, which ``read_quarantine`` reads.
    The grid is rebuilt first.  A run that finds nothing to do leaves the table as it is.

    Readers of the table should wait while it is replaced.  Returns the whole table; ``origin`` is 'computed' for this run's own rows, else 'stored'.
    """
    spark = raw.sparkSession
    number = _next_repair(spark, repair_path)
    load_id = f"repair-{number}"
    staged = _repair_path(repair_path, "rows", number)
    grid = refresh_grid(raw, grid_path)
    if not _complete(spark, staged):
        moon = read_moon_table(spark, moon_path)
        with TemporaryTables(spark, "moon-repair") as temporary:
            ranked = temporary.store(_ranked_rows(moon))
            kept = ranked.where("place = 1").drop("place", "n")
            surplus = F.col("n") - (F.col("place") == 1).cast("long")
            removed = ranked.withColumn("n", surplus).where("n > 0").withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).drop("place", "n")
            buckets = grid.select("site_id", LABEL).join(kept.select("site_id", F.col("when_recorded").alias(LABEL)), ["site_id", LABEL], "left_anti")
            missing = buckets.join(sites, "site_id", "left_semi")
            computed = temporary.store(backfill_rows(missing, sites).withColumn(LOAD_COLUMN, F.lit(load_id)))
            if removed.isEmpty() and computed.isEmpty():
                return _with_origin(read_moon_table(spark, moon_path), "")
            removed.write.mode("overwrite").parquet(_repair_path(repair_path, "quarantine", number))
            kept.unionByName(computed).write.mode("overwrite").parquet(staged)
    _replace_table(read_moon_table(spark, staged), moon_path)
    spark.range(0).write.mode("overwrite").parquet(_repair_path(repair_path, "done", number))
    return _with_origin(read_moon_table(spark, moon_path), load_id)


def _with_origin(moon: DataFrame, load_id: str) -> DataFrame:
    origin = F.when(F.col(LOAD_COLUMN) == load_id, "computed").otherwise("stored")
    return moon.select(*MOON_TABLE_COLUMNS, origin.alias("origin"))


def read_quarantine(spark: SparkSession, repair_path: str) -> DataFrame:
    """The rows that repairs took out of the Moon table, with the number of the ``repair``."""
    return spark.read.parquet(f"{repair_path.rstrip('/')}/quarantine").select(*MOON_TABLE_COLUMNS, "repair")


# ---------------------------------------------------------------- misplaced positions


def _take_out(table: DataFrame, path: str, repair_path: str, judge: Callable[[DataFrame], DataFrame], max_error: float) -> DataFrame:
    """Move the table's misplaced rows to a quarantine, in the same steps as a repair of the Moon table; return them."""
    spark = table.sparkSession
    number = _next_repair(spark, repair_path)
    staged, taken = (_repair_path(repair_path, step, number) for step in ("rows", "quarantine"))
    if not _complete(spark, staged):
        with TemporaryTables(spark, "misplaced") as temporary:
            judged = temporary.store(judge(table))
            wrong = F.coalesce(F.col(ERROR) > max_error, F.lit(False))
            judged.where(wrong).write.mode("overwrite").parquet(taken)
            if judged.where(wrong).isEmpty():
                return spark.read.parquet(taken)
            judged.where(~wrong).drop(ERROR).write.mode("overwrite").parquet(staged)
    _replace_table(spark.read.schema(table.schema).parquet(staged), path)
    spark.range(0).write.mode("overwrite").parquet(_repair_path(repair_path, "done", number))
    return spark.read.parquet(taken)


def quarantine_misplaced_positions(
    spark: SparkSession, sites: DataFrame, sun_path: str, moon_path: str, repair_path: str, max_error: float = 5.0
) -> DataFrame:
    """Take Sun and Moon positions out of their tables that are more than ``max_error`` degrees from the body's true place.

    Misread coordinates or clocks produce such rows, and while they are there the backfills take their buckets for done.
    Rows of unknown sites, without a time or with an angle that is no number can't be judged and stay.
    The rows move unchanged to ``quarantine`` in the folders ``sun`` and ``moon`` under ``repair_path``.  A run that
    was stopped is finished by the next one; readers of a table should wait while it is replaced.

    Returns the misplaced rows, each with its error and its angles as stored: degrees for the Sun, radians for the Moon.
    """
    judge_sun, judge_moon = (lambda rows, judge=judge: judge(rows, sites) for judge in (with_sun_error, with_moon_error))
    sun = _take_out(read_sun_table(spark, sun_path), sun_path, f"{repair_path}/sun", judge_sun, max_error)
    moon = _take_out(read_moon_table(spark, moon_path), moon_path, f"{repair_path}/moon", judge_moon, max_error)
    columns = ["site_id", "when_recorded", "azimuth", "altitude", ERROR]
    sun = sun.withColumnRenamed("elevation", "altitude").select(F.lit("sun").alias("body"), *columns)
    return sun.unionByName(moon.select(F.lit("moon").alias("body"), *columns))

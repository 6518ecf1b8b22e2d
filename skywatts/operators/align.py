"""Aligning the production grid with Sun and Moon positions.

Two kinds of match exist.  Gap detection and sky painting compare buckets:
a position counts for the bucket its time falls in.  The astronomy export
compares exact times: a position matches only when its time equals the
label, so an off-grid sample is neither missing nor exported, and repeated
position rows multiply export rows.

All joins are equi-joins on (site_id, label), so the grid's own hash
partitioning is reused and each position table shuffles once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywatts.functions.timegrid import bucket_label, is_on_grid
from skywatts.operators.grid import LABEL, moon_grid, sun_grid
from skywatts.session import materialize

KEYS = ["site_id", LABEL]

ASTRONOMY_COLUMNS = [
    "site_id",
    LABEL,
    "watts",
    "moon_azimuth",
    "moon_altitude",
    "moon_phase",
    "sun_azimuth",
    "sun_elevation",
]


def sky_paint(grid: DataFrame, sun: DataFrame) -> DataFrame:
    """Each grid bucket paired with every raw Sun sample in that bucket."""
    samples = sun.where(F.col("when_recorded").isNotNull()).select(
        "site_id", bucket_label("when_recorded").alias(LABEL), "azimuth", "elevation"
    )
    return grid.join(samples, KEYS, "inner").select("site_id", LABEL, "watts", "azimuth", "elevation")


def astronomy(grid: DataFrame, sun: DataFrame, moon: DataFrame) -> DataFrame:
    """Grid rows with the Sun and Moon rows stored at exactly their label.

    Off-grid and NULL times can never equal a label, so they are dropped
    before the shuffle.
    """
    s = sun.where(is_on_grid("when_recorded")).select(
        "site_id",
        F.col("when_recorded").alias(LABEL),
        F.col("azimuth").alias("sun_azimuth"),
        F.col("elevation").alias("sun_elevation"),
    )
    m = moon.where(is_on_grid("when_recorded")).select(
        "site_id",
        F.col("when_recorded").alias(LABEL),
        F.col("azimuth").alias("moon_azimuth"),
        F.col("altitude").alias("moon_altitude"),
        F.col("phase").alias("moon_phase"),
    )
    return grid.join(s, KEYS, "inner").join(m, KEYS, "inner").select(*ASTRONOMY_COLUMNS)


def astronomy_by_bucket(grid: DataFrame, sun: DataFrame, moon: DataFrame) -> DataFrame:
    """Grid rows with the per-bucket mean Sun and Moon positions.

    Off-grid samples match their bucket, and repeated samples do not
    multiply rows.  Moon rows without a time are ignored.
    """
    s = sun_grid(sun).select(
        "site_id", LABEL, F.col("azimuth").alias("sun_azimuth"), F.col("elevation").alias("sun_elevation")
    )
    m = moon_grid(moon.where(F.col("when_recorded").isNotNull())).select(
        "site_id",
        LABEL,
        F.col("azimuth").alias("moon_azimuth"),
        F.col("altitude").alias("moon_altitude"),
        F.col("phase").alias("moon_phase"),
    )
    return grid.join(s, KEYS, "inner").join(m, KEYS, "inner").select(*ASTRONOMY_COLUMNS)


def missing_buckets(grid: DataFrame, positions: DataFrame) -> DataFrame:
    """Grid buckets of a site with no position of that site in the same bucket.

    Positions with a NULL time are ignored, so they can neither hide a bucket
    nor empty the list.
    """
    present = positions.where(F.col("when_recorded").isNotNull()).select(
        "site_id", bucket_label("when_recorded").alias(LABEL)
    )
    return grid.where(F.col(LABEL).isNotNull()).select(*KEYS).join(present, KEYS, "left_anti")


def numbered_backlog(missing: DataFrame, limit: int | None = None) -> DataFrame:
    """Missing buckets numbered oldest first (label, then site_id), optionally the first ``limit``.

    Positions are computed without a single global sort partition: buckets
    are counted per label, the running total over labels gives each label's
    offset (one row per distinct label, bounded by the time span rather than
    by the number of sites), and sites are numbered within their label.
    The list is materialized once, as both steps read it; its other columns are kept.
    """
    missing = materialize(missing)
    per_label = missing.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_label.select(
        LABEL,
        (F.sum("_n").over(Window.orderBy(LABEL).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    within = Window.partitionBy(LABEL).orderBy("site_id")
    numbered = missing.join(offsets, LABEL, "inner").select(
        (F.col("_offset") + F.row_number().over(within)).alias("position"), *missing.columns
    )
    if limit:
        numbered = numbered.where(F.col("position") <= limit)
    return numbered

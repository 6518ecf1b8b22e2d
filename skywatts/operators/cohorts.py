"""Cutting astronomy rows into the study's subsets.

Midnight is local: a row is a midnight row when its bucket label falls in
hour 23 or 0 on the wall clock of the site's own zone, daylight saving
included.  The Moon is down when its altitude is below zero; an altitude of
exactly zero, NULL or NaN counts as up.  Bright and dark Moon are phase
above 90 and below 10, with no horizon condition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.functions.timegrid import local_hour
from skywatts.operators.grid import LABEL

MIDNIGHT_HOURS = (23, 0)
BRIGHT_PHASE = 90.0
DARK_PHASE = 10.0


def clean(c: Column | str) -> Column:
    """The column with NaN turned into NULL, so comparisons and aggregates skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def below_horizon(altitude: Column | str = "moon_altitude") -> Column:
    """True when the altitude is below zero; zero, NULL and NaN give False."""
    return F.coalesce(clean(altitude) < 0, F.lit(False))


def cohort(altitude: Column | str = "moon_altitude") -> Column:
    """'down' for a Moon below the horizon, else 'up'."""
    return F.when(below_horizon(altitude), F.lit("down")).otherwise(F.lit("up"))


def with_moon_degrees(df: DataFrame) -> DataFrame:
    """Add Moon altitude and azimuth in degrees and the below-horizon flag."""
    return df.withColumns(
        {
            "moon_altitude_degrees": F.col("moon_altitude") * (180.0 / math.pi),
            "moon_azimuth_degrees": F.col("moon_azimuth") * (180.0 / math.pi),
            "moon_below_horizon": below_horizon("moon_altitude"),
        }
    )


def with_local_hour(df: DataFrame, sites: DataFrame, time_col: str = LABEL) -> DataFrame:
    """Add ``local_hour`` of ``time_col`` in each row's site zone.

    The sites table has one row per site; the optimizer broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    zones = sites.select("site_id", F.col("zone").alias("_zone"))
    return df.join(zones, "site_id", "left").withColumn("local_hour", local_hour(time_col, "_zone")).drop("_zone")


def midnight_rows(df: DataFrame, sites: DataFrame, time_col: str = LABEL, hours=MIDNIGHT_HOURS) -> DataFrame:
    """Rows whose label falls between 23:00 and 00:59 local time, with ``local_hour``."""
    return with_local_hour(df, sites, time_col).where(F.col("local_hour").isin(*hours))


def bright_moon(df: DataFrame) -> DataFrame:
    """Rows with phase strictly above 90 (NULL and NaN are out)."""
    return df.where(clean("moon_phase") > BRIGHT_PHASE)


def dark_moon(df: DataFrame) -> DataFrame:
    """Rows with phase strictly below 10 (NULL and NaN are out)."""
    return df.where(clean("moon_phase") < DARK_PHASE)


def horizon_cohorts(df: DataFrame) -> DataFrame:
    """Every row with ``cohort`` set to 'down' or 'up'."""
    return df.withColumn("cohort", cohort("moon_altitude"))

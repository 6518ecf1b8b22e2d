"""How far stored Sun and Moon positions are from where these bodies truly stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.functions.ephemeris import SUN_PARALLAX, add_geocentric_sun, topocentric
from skywatts.operators.moon import with_moon_position

ERROR = "error_degrees"


def degrees_apart(azimuth: Column, altitude: Column, other_azimuth: Column, other_altitude: Column) -> Column:
    """The angle on the sky between two directions in radians, in degrees; NULL if an angle is missing or infinite."""
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    part = half(altitude, other_altitude) + F.cos(altitude) * F.cos(other_altitude) * half(azimuth, other_azimuth)
    known = F.abs(azimuth + altitude + other_azimuth + other_altitude) < float("inf")
    return F.when(known, F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))))))


def with_sun_error(sun: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of the Sun table (degrees) with ``error_degrees``, NULL where site, time or an angle is missing."""
    located = sun.join(sites.select("site_id", "latitude", "longitude"), "site_id", "left")
    sky = add_geocentric_sun(located.withColumn("_epoch", F.unix_micros("when_recorded") / 1e6), "_epoch", "_")
    true = topocentric(F.col("_ra"), F.col("_dec"), F.col("_gmst"), F.lit(SUN_PARALLAX), F.col("latitude"), F.col("longitude"))
    error = degrees_apart(F.radians("azimuth"), F.radians("elevation"), true["azimuth"], true["altitude"])
    return sky.select(*sun.columns, error.alias(ERROR))


def with_moon_error(moon: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of the Moon table (radians) with ``error_degrees``, NULL where site, time or an angle is missing."""
    rows = moon.select("site_id", "when_recorded", F.struct(*moon.columns).alias("stored"))
    located = rows.join(sites.select("site_id", "latitude", "longitude"), "site_id", "left")
    true = with_moon_position(located, "when_recorded")
    error = degrees_apart(F.col("stored.azimuth"), F.col("stored.altitude"), F.col("azimuth"), F.col("altitude"))
    return true.select("stored.*", error.alias(ERROR))

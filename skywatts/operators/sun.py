"""The Sun's place in each site's sky, for buckets without a stored position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.functions.ephemeris import SUN_PARALLAX, add_geocentric_sun, topocentric
from skywatts.operators.grid import LABEL


def sun_rows(buckets: DataFrame, sites: DataFrame) -> DataFrame:
    """A row for the Sun table for each (site_id, label) of a site in ``sites``, in degrees like the stored samples.

    The solar terms are few, so unlike the Moon's they are computed row by row rather than once for each time.
    """
    located = buckets.join(sites.select("site_id", "latitude", "longitude"), "site_id")
    sky = add_geocentric_sun(located.withColumn("_epoch", F.unix_seconds(LABEL)), "_epoch", "_")
    place = topocentric(F.col("_ra"), F.col("_dec"), F.col("_gmst"), F.lit(SUN_PARALLAX), F.col("latitude"), F.col("longitude"))
    return sky.select(
        "site_id",
        F.col(LABEL).alias("when_recorded"),
        F.degrees(place["azimuth"]).alias("azimuth"),
        F.degrees(place["altitude"]).alias("elevation"),
    )

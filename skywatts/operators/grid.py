"""Five-minute grids: mean production, Sun and Moon positions per site and bucket.

Each grid is one ``groupBy`` with partial aggregation, so readings of a busy
site are combined on the executors that read them before anything shuffles.
The output is hash-partitioned on (site_id, label), which later joins on the
same keys reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.functions.timegrid import bucket_label
from skywatts.operators.readings import production

LABEL = "when_recorded_rounded"


def production_grid(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean watts per site and bucket over production readings with a time.

    ``readings`` has ``when_recorded`` and ``watts``.  Repeated readings all
    count; a bucket whose readings all lack watts has NULL watts; buckets
    without readings are absent.
    """
    keys = keys or ["site_id"]
    return (
        readings.where(F.col("when_recorded").isNotNull())
        .groupBy(*keys, bucket_label("when_recorded").alias(LABEL))
        .agg(F.avg("watts").alias("watts"))
    )


def production_grid_from_raw(raw: DataFrame) -> DataFrame:
    """The grid straight from raw documents (element 1 of ``production``)."""
    return production_grid(production(raw))


def sun_grid(sun: DataFrame) -> DataFrame:
    """Arithmetic means of azimuth and elevation per site and bucket of the sample times."""
    return sun.groupBy("site_id", bucket_label("when_recorded").alias(LABEL)).agg(
        F.avg("azimuth").alias("azimuth"), F.avg("elevation").alias("elevation")
    )


def moon_grid(moon: DataFrame) -> DataFrame:
    """Means of the five stored Moon values per site and bucket.

    Rows with a NULL time form one more group per site with a NULL label.
    """
    return moon.groupBy("site_id", bucket_label("when_recorded").alias(LABEL)).agg(
        F.avg("right_ascension").alias("right_ascension"),
        F.avg("declination").alias("declination"),
        F.avg("altitude").alias("altitude"),
        F.avg("azimuth").alias("azimuth"),
        F.avg("phase").alias("phase"),
    )

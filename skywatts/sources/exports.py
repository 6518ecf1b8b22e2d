"""CSV exports and their readers, and the snapshot store.

Executors write their partitions directly, so an export is a folder of CSV
part files, each beginning with the header.  Times are written as text with
their UTC offset: astronomy labels on the wall clock of the site's zone
(``2024-01-25 23:55:00+11:00``) or of UTC when no zones are given, weather
times on the UTC wall clock with their fraction of a second when they have
one (``2024-06-22 00:05:01.123456+00:00``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from skywatts.functions.timegrid import format_offset, local_wall_clock, utc_offset_seconds, utc_wall_clock
from skywatts.operators.align import ASTRONOMY_COLUMNS

ASTRONOMY_CSV_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("when_recorded_rounded", StringType()),
        StructField("watts", DoubleType()),
        StructField("moon_azimuth", DoubleType()),
        StructField("moon_altitude", DoubleType()),
        StructField("moon_phase", DoubleType()),
        StructField("sun_azimuth", DoubleType()),
        StructField("sun_elevation", DoubleType()),
    ]
)

WEATHER_CSV_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("when_recorded", StringType()),
        StructField("clouds", DoubleType()),
    ]
)

# Text forms of times in the exports.
OFFSET_TIME_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"
FRACTION_OFFSET_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def _wall_text(wall: Column) -> Column:
    """A wall clock to the second.  Unlike a format pattern, the cast doesn't look for it in the session's zone."""
    return F.substring(wall.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def local_time_text(ts: Column, zone: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+hh:mm`` on the zone's wall clock."""
    wall = _wall_text(local_wall_clock(ts, zone))
    return F.concat(wall, format_offset(utc_offset_seconds(ts, zone)))


def utc_time_text(ts: Column) -> Column:
    """UTC wall clock with the fraction of a second (trailing zeros dropped) and ``+00:00``."""
    wall = _wall_text(utc_wall_clock(ts))
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")))
    return F.concat(wall, F.coalesce(fraction, F.lit("")), F.lit("+00:00"))


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def write_astronomy_csv(astronomy: DataFrame, path: str, sites: DataFrame | None = None) -> None:
    """Overwrite ``path`` with the astronomy rows, labels as text with their offset.

    With ``sites``, each label is on its site's wall clock; without, on UTC.
    """
    if sites is not None:
        with_zone = astronomy.join(sites.select("site_id", F.col("zone").alias("_zone")), "site_id", "left")
        zone = F.coalesce(F.col("_zone"), F.lit("UTC"))
    else:
        with_zone, zone = astronomy, F.lit("UTC")
    text = with_zone.select(
        *[local_time_text(F.col(c), zone).alias(c) if c == "when_recorded_rounded" else F.col(c) for c in ASTRONOMY_COLUMNS]
    )
    write_csv(text, path)


def write_weather_csv(weather: DataFrame, path: str) -> None:
    """Overwrite ``path`` with site_id, when_recorded (UTC text with fraction) and clouds."""
    write_csv(weather.select("site_id", utc_time_text(F.col("when_recorded")).alias("when_recorded"), "clouds"), path)


def read_astronomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load an astronomy export with a declared schema.

    ``when_recorded_rounded`` becomes the instant the text denotes and
    ``local_hour`` the hour as written.  Empty fields are NULL.
    """
    text = spark.read.schema(ASTRONOMY_CSV_SCHEMA).option("header", True).csv(path)
    s = F.col("when_recorded_rounded")
    return text.select(
        "site_id",
        F.to_timestamp(s, OFFSET_TIME_PATTERN).alias("when_recorded_rounded"),
        *ASTRONOMY_COLUMNS[2:],
        F.substring(s, 12, 2).cast("int").alias("local_hour"),
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a weather export; times parse with 0 to 6 fraction digits and an offset."""
    text = spark.read.schema(WEATHER_CSV_SCHEMA).option("header", True).csv(path)
    return text.select(
        "site_id", F.to_timestamp(F.col("when_recorded"), FRACTION_OFFSET_TIME_PATTERN).alias("when_recorded"), "clouds"
    )


def replace_table(df: DataFrame, store: str, name: str) -> str:
    """Create or fully replace table ``name`` (a Parquet folder) in a store folder."""
    path = f"{store.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def replace_jdbc_table(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None) -> None:
    """Create or replace a table in a relational store, keeping its definition (truncate) when it exists."""
    props = dict(properties or {})
    df.write.mode("overwrite").option("truncate", "true").option("batchsize", "1000").jdbc(url, name, properties=props)

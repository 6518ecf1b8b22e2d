"""Readers for the project's tables, one Parquet dataset per table.

A data folder holds ``sites``, ``raw_blob``, ``sun_position``,
``moon_position`` and ``weather``.  Each reader selects the declared columns
so that Spark prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITES_COLUMNS = ["site_id", "name", "latitude", "longitude", "zone", "capacity_kw", "installed_on"]
RAW_BLOB_COLUMNS = ["site_id", "received_at", "blob"]
SUN_COLUMNS = ["site_id", "when_recorded", "azimuth", "elevation"]
MOON_COLUMNS = ["site_id", "when_recorded", "right_ascension", "declination", "altitude", "azimuth", "phase"]
WEATHER_COLUMNS = [
    "site_id",
    "when_recorded",
    "weather_main",
    "description",
    "temperature",
    "feels_like",
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_gusts",
    "clouds",
    "sunrise",
    "sunset",
]


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites", SITES_COLUMNS)


def raw_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_blob", RAW_BLOB_COLUMNS)


def sun_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sun_position", SUN_COLUMNS)


def moon_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "moon_position", MOON_COLUMNS)


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather", WEATHER_COLUMNS)

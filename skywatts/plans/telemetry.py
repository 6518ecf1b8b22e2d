"""Telemetry, weather and alignment reports that read a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatts.functions.timegrid import utc_wall_clock
from skywatts.operators import align, clocks, energy, grid, quality, readings
from skywatts.operators import weather as wx
from skywatts.operators.grid import LABEL
from skywatts.operators.moon import moon_positions_for_grid as positions_for_grid
from skywatts.sources import tables


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid.production_grid_from_raw(tables.raw_blobs(spark, folder))


def malformed_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return readings.malformed_blobs(tables.raw_blobs(spark, folder))


def telemetry_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.telemetry_readings(tables.raw_blobs(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return readings.ingest_counts(tables.raw_blobs(spark, folder))


def latest_production(spark: SparkSession, folder: str) -> DataFrame:
    return readings.latest_production(tables.raw_blobs(spark, folder))


def latest_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return readings.latest_consumption(tables.raw_blobs(spark, folder))


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return wx.latest_weather(tables.weather(spark, folder))


def weather_sun_times(spark: SparkSession, folder: str) -> DataFrame:
    return wx.with_sun_times(tables.weather(spark, folder))


def current_site_status(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site: newest production, consumption and weather, NULL where a site has none."""
    site_rows = tables.sites(spark, folder).select("site_id", "name", "zone")
    latest = readings.latest_readings_both(tables.raw_blobs(spark, folder))
    weather = wx.latest_weather(tables.weather(spark, folder)).select(
        "site_id", F.col("when_recorded").alias("weather_time"), "weather_main", "clouds"
    )
    return site_rows.join(latest, "site_id", "left").join(weather, "site_id", "left").select(
        "site_id",
        "name",
        "zone",
        "production_time",
        "production_watts",
        "consumption_time",
        "consumption_watts",
        "weather_time",
        "weather_main",
        "clouds",
    )


def sun_grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid.sun_grid(tables.sun_positions(spark, folder))


def moon_grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid.moon_grid(tables.moon_positions(spark, folder))


def sky_paint(spark: SparkSession, folder: str) -> DataFrame:
    return align.sky_paint(_grid(spark, folder), tables.sun_positions(spark, folder))


def missing_sun_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return align.missing_buckets(_grid(spark, folder), tables.sun_positions(spark, folder))


def missing_moon_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return align.missing_buckets(_grid(spark, folder), tables.moon_positions(spark, folder))


def moon_backlog(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """The backfill's work list, oldest first, with the UTC wall clock of each label."""
    missing = align.missing_buckets(_grid(spark, folder), tables.moon_positions(spark, folder))
    numbered = align.numbered_backlog(missing, limit)
    return numbered.select(
        F.col("position").cast("bigint").alias("position"), "site_id", utc_wall_clock(LABEL).alias("gmt_when"), LABEL
    )


def moon_positions_for_grid(spark: SparkSession, folder: str) -> DataFrame:
    return positions_for_grid(_grid(spark, folder), tables.sites(spark, folder))


def astronomy_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return align.astronomy_by_bucket(
        _grid(spark, folder), tables.sun_positions(spark, folder), tables.moon_positions(spark, folder)
    )


def sun_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(tables.sun_positions(spark, folder))


def weather_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(tables.weather(spark, folder))


def moon_position_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.moon_position_anomalies(tables.moon_positions(spark, folder))


def site_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and local day: kWh from the production grid, coverage and capacity factor."""
    return energy.daily_capacity_factor(_grid(spark, folder), tables.sites(spark, folder))


def energy_balance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and local day: kWh produced, consumed, exported to the mains and imported."""
    return energy.daily_balance(readings.telemetry_readings(tables.raw_blobs(spark, folder)), tables.sites(spark, folder))


def collection_outages(spark: SparkSession, folder: str, min_gap: int = 3600) -> DataFrame:
    """When production readings or weather fetches of a site stopped coming, and for how long."""
    raw = tables.raw_blobs(spark, folder)
    times = readings.telemetry_readings(raw).select("site_id", F.lit("production").alias("source"), F.col("production_time").alias("time"))
    fetches = tables.weather(spark, folder).select("site_id", F.lit("weather").alias("source"), F.col("when_recorded").alias("time"))
    newest = raw.agg(F.max(F.unix_micros("received_at"))).first()[0]
    return quality.outages(times.union(fetches), F.timestamp_micros(F.lit(newest)), min_gap)


def telemetry_clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each meter's clock is ahead of landing times, and how fast it drifts."""
    return clocks.clock_drift(readings.production(tables.raw_blobs(spark, folder)))

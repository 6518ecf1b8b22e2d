"""Weather observations: sun times, latest observation, arrival stamping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.functions.telemetry import instant
from skywatts.sources.tables import WEATHER_COLUMNS


def with_sun_times(weather: DataFrame) -> DataFrame:
    """Add ``sunrise_tstamp`` and ``sunset_tstamp`` from the epoch-second columns.

    NULL and seconds that no TIMESTAMP can hold give NULL.
    """
    return weather.withColumns({f"{name}_tstamp": instant(F.col(name)) for name in ("sunrise", "sunset")})


def latest_weather(weather: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per site, the newest observation with all columns and its sun times.

    Ties on time go to the higher temperature (NULL lowest); exact repeats
    are interchangeable.  ``max`` over a struct is a partial aggregate, so no
    site's rows are gathered in one place.
    """
    keys = keys or ["site_id"]
    rest = [c for c in WEATHER_COLUMNS if c not in keys and c not in ("when_recorded", "temperature")]
    order = F.struct(F.col("when_recorded"), F.col("temperature"), *[F.col(c) for c in rest])
    best = weather.where(F.col("when_recorded").isNotNull()).groupBy(*keys).agg(F.max(order).alias("_b"))
    out = best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in WEATHER_COLUMNS if c not in keys])
    return with_sun_times(out)


def stamp_arrivals(df: DataFrame, column: str = "when_recorded", arrival: Column | None = None) -> DataFrame:
    """Give rows that arrive without their time column the arrival time.

    A batch whose schema lacks ``column`` gets it filled with ``arrival``
    (the current time by default); a batch that carries the column keeps it
    as is, so an explicit NULL stays NULL.
    """
    if column in df.columns:
        return df
    stamp = arrival if arrival is not None else F.current_timestamp()
    return df.withColumn(column, stamp.cast("timestamp"))


def weather_at(labels: DataFrame, weather: DataFrame, columns: list[str], max_age: int = 3600) -> DataFrame:
    """``labels`` (site_id and a time) with ``columns`` of the newest observation up to then, ``max_age`` seconds old at most.

    Observations that lack one of the columns are ignored; where several share a time, the one with the highest values counts,
    the first column before the next.  Labels without an observation are left out.  Each observation is matched in the two slots of ``max_age``
    that it can serve, so the join is on equal keys.
    """
    time = next(c for c in labels.columns if c != "site_id")
    slot = lambda t: F.floor(F.unix_micros(t) / (max_age * 1_000_000))
    seen = weather.select("site_id", "when_recorded", *(F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in columns)).dropna(subset=columns)
    seen = seen.withColumn("_slot", F.explode(F.array(slot("when_recorded"), slot("when_recorded") + 1)))
    age = F.unix_micros(time) - F.unix_micros("when_recorded")
    met = labels.distinct().withColumn("_slot", slot(time)).join(seen, ["site_id", "_slot"]).where(age.between(0, max_age * 1_000_000))
    best = met.groupBy("site_id", time).agg(F.max(F.struct("when_recorded", *columns)).alias("_best"))
    return best.select("site_id", time, *(F.col(f"_best.{c}").alias(c) for c in columns))


def clouds_at(labels: DataFrame, weather: DataFrame, max_age: int = 3600) -> DataFrame:
    """``labels`` with ``clouds`` of the newest observation up to then; the cloudiest counts where several share a time."""
    return weather_at(labels, weather, ["clouds"], max_age)

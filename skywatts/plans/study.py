"""The midnight Moon study, one function per report, each reading a data folder.

All reports start from the astronomy rows: grid buckets joined to the Sun
and Moon rows stored at exactly their label (repeats multiply), over the
whole time range.  Midnight rows are those whose label falls in hour 23 or 0
on the site's own wall clock.  The grid is computed from raw telemetry in
the same plan unless a report is given a stored one.  Rows are stored on the way only
where a report reads them more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatts.operators import cohorts as co
from skywatts.operators import energy, night_series, nights
from skywatts.operators import stats
from skywatts.operators.align import ASTRONOMY_COLUMNS, astronomy
from skywatts.operators.grid import LABEL, production_grid_from_raw
from skywatts.operators.moon import with_moon_position
from skywatts.operators.night_regression import regression
from skywatts.operators.weather import clouds_at, weather_at
from skywatts.session import materialize
from skywatts.sources import tables

DESCRIBED_COLUMNS = [
    "watts",
    "moon_azimuth",
    "moon_altitude",
    "moon_phase",
    "sun_azimuth",
    "sun_elevation",
    "moon_altitude_degrees",
    "moon_azimuth_degrees",
]


def _grid(spark: SparkSession, folder: str, grid: DataFrame | None) -> DataFrame:
    return grid if grid is not None else production_grid_from_raw(tables.raw_blobs(spark, folder))


def _with_sky(spark: SparkSession, folder: str, grid: DataFrame) -> DataFrame:
    return astronomy(grid, tables.sun_positions(spark, folder), tables.moon_positions(spark, folder))


def astronomy_rows(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Grid buckets with the Sun and Moon rows stored at exactly their label."""
    return _with_sky(spark, folder, _grid(spark, folder, grid))


def midnights(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Midnight astronomy rows with ``local_hour``; the grid is cut to midnight before the joins."""
    sites = tables.sites(spark, folder)
    at_midnight = co.midnight_rows(_grid(spark, folder, grid), sites).drop("local_hour")
    return co.with_local_hour(_with_sky(spark, folder, at_midnight), sites)


def midnight_cohorts(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return co.horizon_cohorts(midnights(spark, folder, grid).drop("local_hour"))


def moon_horizon_flags(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return co.with_moon_degrees(astronomy_rows(spark, folder, grid))


def midnight_astronomy(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return midnights(spark, folder, grid).select(*ASTRONOMY_COLUMNS, F.col("local_hour").cast("int"))


def bright_moon_midnights(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return co.bright_moon(midnights(spark, folder, grid)).select(*ASTRONOMY_COLUMNS)


def dark_moon_midnights(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return co.dark_moon(midnights(spark, folder, grid)).select(*ASTRONOMY_COLUMNS)


def horizon_cohorts(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return midnight_cohorts(spark, folder, grid).select(*ASTRONOMY_COLUMNS, "cohort")


def sample_astronomy(spark: SparkSession, folder: str, n: int = 5, seed: int = 0, grid: DataFrame | None = None) -> DataFrame:
    return stats.sample_rows(astronomy_rows(spark, folder, grid), n, seed)


def mean_watts_by_horizon(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    flagged = midnights(spark, folder, grid).withColumn("moon_below_horizon", co.below_horizon("moon_altitude"))
    return stats.mean_by_horizon(flagged)


def cohort_centres(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.cohort_centres(midnight_cohorts(spark, folder, grid))


def cohort_medians_approx(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.cohort_centres(midnight_cohorts(spark, folder, grid), approx=True)


def moon_impact(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.moon_impact(midnight_cohorts(spark, folder, grid))


def moon_impact_per_kw(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """The midnight Moon impact per kW of panel capacity, to compare sites of different sizes."""
    return energy.impact_per_kw(stats.moon_impact(midnight_cohorts(spark, folder, grid)), tables.sites(spark, folder))


def moon_effect_across_sites(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """The Moon's effect on midnight production over all sites together, and how sure it is."""
    return nights.effect_across_sites(midnight_cohorts(spark, folder, grid), tables.sites(spark, folder))


def moon_effect_permutation_test(spark: SparkSession, folder: str, seed: int = 0, grid: DataFrame | None = None) -> DataFrame:
    """The Moon's effect per site, tested by shuffling whole nights."""
    return nights.permutation_test(midnight_cohorts(spark, folder, grid), tables.sites(spark, folder), seed)


def top_percent_up(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    c = materialize(midnight_cohorts(spark, folder, grid))
    up = c.where(F.col("cohort") == "up")
    return stats.top_percent(up, up, ASTRONOMY_COLUMNS)


def top_percent_down(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Moon-down extremes with k taken from the Moon-up count, as the original study did."""
    c = materialize(midnight_cohorts(spark, folder, grid))
    return stats.top_percent(c.where(F.col("cohort") == "down"), c.where(F.col("cohort") == "up"), ASTRONOMY_COLUMNS)


def top_percent_up_approx(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    c = materialize(midnight_cohorts(spark, folder, grid))
    return stats.top_percent_approx(c.where(F.col("cohort") == "up"), ASTRONOMY_COLUMNS)


def describe_astronomy(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.describe(co.with_moon_degrees(astronomy_rows(spark, folder, grid)), DESCRIBED_COLUMNS)


def describe_astronomy_approx(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.describe(co.with_moon_degrees(astronomy_rows(spark, folder, grid)), DESCRIBED_COLUMNS, approx=True)


def describe_bright_moon(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.describe(co.with_moon_degrees(co.bright_moon(midnights(spark, folder, grid))), DESCRIBED_COLUMNS)


def watts_correlations_by_horizon(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    rows = co.with_moon_degrees(midnight_cohorts(spark, folder, grid)).withColumnRenamed("cohort", "subset")
    return stats.correlations(
        rows, ["watts", "moon_altitude_degrees", "moon_phase", "moon_azimuth_degrees"], subset_col="subset"
    )


def altitude_correlation_bright_dark(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    rows = co.with_moon_degrees(midnights(spark, folder, grid))
    phase = co.clean("moon_phase")
    tagged = rows.withColumn(
        "subset", F.explode(stats.subset_tags({"bright": phase > co.BRIGHT_PHASE, "dark": phase < co.DARK_PHASE}))
    )
    return stats.correlations(tagged, ["watts", "moon_altitude_degrees"], subset_col="subset")


def horizon_t_test(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.t_test(midnight_cohorts(spark, folder, grid))


def horizon_mann_whitney(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.mann_whitney(materialize(midnight_cohorts(spark, folder, grid)))


def midnight_watts_histogram(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.histogram(materialize(midnights(spark, folder, grid)), "watts", 100)


def cohort_watts_density(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    return stats.density(materialize(midnight_cohorts(spark, folder, grid)), "watts", 200)


def watts_phase_cells(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    rows = midnights(spark, folder, grid)
    return stats.cells(rows, F.col("moon_phase"), 5.0, stats.rounded("watts"), 10.0)


def watts_altitude_cells(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    rows = co.with_moon_degrees(midnights(spark, folder, grid))
    phase = co.clean("moon_phase")
    subsets = {
        "up": ~co.below_horizon("moon_altitude"),
        "bright": F.coalesce(phase > co.BRIGHT_PHASE, F.lit(False)),
        "dark": F.coalesce(phase < co.DARK_PHASE, F.lit(False)),
    }
    return stats.cells(rows, F.col("moon_altitude_degrees"), 5.0, stats.rounded("watts"), 10.0, subsets=subsets)


def moon_sky_map(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Mean watts over Moon azimuth and altitude cells, for all rows and the midnight cohorts."""
    rows = co.with_local_hour(co.with_moon_degrees(astronomy_rows(spark, folder, grid)), tables.sites(spark, folder))
    return _sky_cells(rows)


def _sky_cells(rows: DataFrame) -> DataFrame:
    midnight = F.col("local_hour").isin(*co.MIDNIGHT_HOURS)
    down = co.below_horizon("moon_altitude")
    subsets = {"all": F.lit(True), "down": midnight & down, "up": midnight & ~down}
    return stats.cells(
        rows,
        F.col("moon_azimuth_degrees"),
        10.0,
        F.col("moon_altitude_degrees"),
        5.0,
        subsets=subsets,
        value=F.col("watts"),
        value_name="mean_watts",
    )


def phase_watts_altitude_map(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    rows = co.with_moon_degrees(midnights(spark, folder, grid))
    return stats.cells(
        rows,
        F.col("moon_phase"),
        5.0,
        stats.rounded("watts"),
        10.0,
        value=F.col("moon_altitude_degrees"),
        value_name="mean_altitude",
    )


def midnight_moon_report(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Midnight production with the Moon up against down, Moon positions computed for every bucket.

    Stored Moon rows are not used: each grid bucket gets the Moon seen from
    its site, so no bucket is lost to the backfill backlog.
    """
    grid = _grid(spark, folder, grid)
    site_rows = tables.sites(spark, folder)
    located = grid.join(site_rows.select("site_id", "latitude", "longitude", "zone"), "site_id", "inner")
    located = located.where(co.local_hour("when_recorded_rounded", "zone").isin(*co.MIDNIGHT_HOURS))
    moon = with_moon_position(located, "when_recorded_rounded")
    w = co.clean("watts")
    phase = co.clean("phase")
    return (
        moon.withColumn("cohort", co.cohort("altitude"))
        .groupBy("site_id", "cohort")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(w).alias("mean_watts"),
            F.median(w).cast("double").alias("median_watts"),
            F.count(F.when(phase > co.BRIGHT_PHASE, 1)).alias("bright_rows"),
            F.count(F.when(phase < co.DARK_PHASE, 1)).alias("dark_rows"),
        )
    )


def moon_study_notebook(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """The whole analysis as one long table of (site_id, section, item, value).

    The astronomy rows are stored once, and every section is an aggregate over them:
    summaries of all, midnight, bright and dark Moon rows, cohort centres, Moon impact, both tests,
    correlations, the sizes of the top-percent lists, and the cells of the sky map.
    """
    rows = co.with_local_hour(co.with_moon_degrees(astronomy_rows(spark, folder, grid)), tables.sites(spark, folder))
    rows = materialize(rows)
    base = rows.where(F.col("local_hour").isin(*co.MIDNIGHT_HOURS)).drop("local_hour")
    cohorts = co.horizon_cohorts(base)
    cells = _sky_cells(rows)

    def long(df: DataFrame, section: str, item_cols: list[str], value_cols: list[str]) -> DataFrame:
        item = F.concat_ws(":", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit("")
        pairs = F.array(
            *[F.struct(F.concat_ws(":", item, F.lit(v)).alias("item"), F.col(v).cast("double").alias("value")) for v in value_cols]
        )
        return df.select("site_id", F.lit(section).alias("section"), F.inline(pairs))

    parts = [
        long(stats.describe(rows, DESCRIBED_COLUMNS), "describe_all", ["column_name"], stats.DESCRIBE_STATS),
        long(stats.describe(co.bright_moon(base), DESCRIBED_COLUMNS), "describe_bright", ["column_name"], stats.DESCRIBE_STATS),
        long(stats.describe(co.dark_moon(base), DESCRIBED_COLUMNS), "describe_dark", ["column_name"], stats.DESCRIBE_STATS),
        long(cells, "sky_map", [c for c in cells.columns if c not in ("site_id", "mean_watts")], ["mean_watts"]),
        long(stats.describe(base, DESCRIBED_COLUMNS), "describe", ["column_name"], stats.DESCRIBE_STATS),
        long(stats.cohort_centres(cohorts), "cohort_centres", ["cohort"], ["rows", "mean_watts", "median_watts"]),
        long(stats.moon_impact(cohorts), "moon_impact", [], ["moon_impact"]),
        long(stats.t_test(cohorts), "t_test", [], ["n1", "n2", "t", "df", "p"]),
        long(stats.mann_whitney(cohorts), "mann_whitney", [], ["n1", "n2", "u", "z", "p"]),
        long(
            stats.correlations(
                cohorts.withColumnRenamed("cohort", "subset"),
                ["moon_altitude_degrees", "moon_phase", "moon_azimuth_degrees"],
                subset_col="subset",
            ),
            "correlation",
            ["subset", "column_name"],
            ["pairs", "r"],
        ),
    ]
    up = cohorts.where(F.col("cohort") == "up")
    down = cohorts.where(F.col("cohort") == "down")
    extremes = (
        stats.top_percent(up, up, ["site_id"]).withColumn("cohort", F.lit("up"))
        .unionByName(stats.top_percent(down, up, ["site_id"]).withColumn("cohort", F.lit("down")))
        .groupBy("site_id", "cohort")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parts.append(long(extremes, "top_percent", ["cohort"], ["rows"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def moon_effect_by_cloud(spark: SparkSession, folder: str, grid: DataFrame | None = None, max_age: int = 3600) -> DataFrame:
    """Midnight watts with the Moon up against down, separately under clear and cloudy skies.

    Up to a quarter of cloud cover is clear; without an observation in the last ``max_age`` seconds the sky is unknown.
    """
    cohorts = materialize(midnight_cohorts(spark, folder, grid).select("site_id", LABEL, "cohort", co.clean("watts").alias("watts")))
    clouds = clouds_at(cohorts.select("site_id", LABEL), tables.weather(spark, folder), max_age)
    sky = F.when(F.col("clouds") <= 25, "clear").when(F.col("clouds") > 25, "cloudy").otherwise("unknown")
    rows = cohorts.join(clouds, ["site_id", LABEL], "left").groupBy("site_id", sky.alias("sky"))
    own = lambda cohort, value: F.when(F.col("cohort") == cohort, value)
    result = rows.agg(
        F.count(own("up", F.lit(1))).alias("up_rows"),
        F.count(own("down", F.lit(1))).alias("down_rows"),
        F.avg(own("up", F.col("watts"))).alias("up_mean_watts"),
        F.avg(own("down", F.col("watts"))).alias("down_mean_watts"),
    )
    return result.withColumn("moon_impact", F.col("up_mean_watts") - F.col("down_mean_watts"))


def midnight_watts_regression(spark: SparkSession, folder: str, grid: DataFrame | None = None, max_age: int = 3600) -> DataFrame:
    """Midnight watts explained by the Moon's altitude and phase, clouds and temperature together.

    Rows without an observation of the weather in the last ``max_age`` seconds are left out.
    """
    rows = co.with_moon_degrees(midnight_cohorts(spark, folder, grid))
    rows = materialize(rows.select("site_id", LABEL, "watts", "moon_altitude_degrees", "moon_phase"))
    seen = weather_at(rows.select("site_id", LABEL), tables.weather(spark, folder), ["temperature", "clouds"], max_age)
    terms = ["moon_altitude_degrees", "moon_phase", "clouds", "temperature"]
    return regression(rows.join(seen, ["site_id", LABEL]), tables.sites(spark, folder), terms)


def midnight_periodogram(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """Waves of 3 to 60 days in each site's midnight production, among them the Moon's."""
    return night_series.periodogram(night_series.nightly_watts(_grid(spark, folder, grid), tables.sites(spark, folder)))


def midnight_baselines(spark: SparkSession, folder: str, grid: DataFrame | None = None) -> DataFrame:
    """The nights when a site's midnight level shifted, as with a new or recalibrated meter."""
    return night_series.baselines(night_series.nightly_watts(_grid(spark, folder, grid), tables.sites(spark, folder)))

"""Reference SQL for the reports, written for DuckDB over the same tables.

Each constant states, independently of the Spark code, what one report
returns; the tests run both and compare.  The tables are visible as views
named ``sites``, ``raw_blob``, ``sun_position``, ``moon_position`` and
``weather``.  Shared steps are common table expressions built below.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _text(path: str) -> str:
    return f"trim(json_extract_string(blob, '{path}'))"


def _epoch(path: str) -> str:
    t = _text(path)
    return f"(CASE WHEN well_formed AND regexp_full_match({t}, '-?[0-9]+') THEN to_timestamp(TRY_CAST({t} AS BIGINT)) END)"


def _number(path: str) -> str:
    v = f"TRY_CAST({_text(path)} AS DOUBLE)"
    return f"(CASE WHEN well_formed THEN {_clean(v)} END)"


def _bucket(ts: str) -> str:
    return f"to_timestamp((floor(epoch({ts}))::BIGINT + 120) // 300 * 300)"


DOCS = """docs AS (
  SELECT site_id, received_at, blob,
         coalesce(CASE WHEN json_valid(blob) THEN json_type(blob) = 'OBJECT' END, false) AS well_formed
  FROM raw_blob
)"""

READINGS = f"""readings AS (
  SELECT site_id, received_at, well_formed,
         {_epoch('$.production[1].readingTime')} AS production_time,
         {_number('$.production[1].wNow')} AS production_watts,
         {_epoch('$.consumption[0].readingTime')} AS consumption_time,
         {_number('$.consumption[0].wNow')} AS consumption_watts
  FROM docs
)"""

GRID = f"""grid AS (
  SELECT site_id, {_bucket('production_time')} AS when_recorded_rounded, avg(production_watts) AS watts
  FROM readings WHERE well_formed AND production_time IS NOT NULL
  GROUP BY ALL
)"""

ASTRO = """astro AS (
  SELECT g.site_id, g.when_recorded_rounded, g.watts,
         m.azimuth AS moon_azimuth, m.altitude AS moon_altitude, m.phase AS moon_phase,
         s.azimuth AS sun_azimuth, s.elevation AS sun_elevation
  FROM grid g
  JOIN sun_position s ON s.site_id = g.site_id AND s.when_recorded = g.when_recorded_rounded
  JOIN moon_position m ON m.site_id = g.site_id AND m.when_recorded = g.when_recorded_rounded
)"""

MID = """mid AS (
  SELECT a.*, hour(a.when_recorded_rounded AT TIME ZONE st.zone) AS local_hour
  FROM astro a JOIN sites st ON st.site_id = a.site_id
  WHERE hour(a.when_recorded_rounded AT TIME ZONE st.zone) IN (23, 0)
)"""

COHORT = f"(CASE WHEN coalesce({_clean('moon_altitude')} < 0, false) THEN 'down' ELSE 'up' END)"

COHORTS = f"""coh AS (
  SELECT site_id, when_recorded_rounded, watts, moon_azimuth, moon_altitude, moon_phase,
         sun_azimuth, sun_elevation, {COHORT} AS cohort
  FROM mid
)"""

ASTRO_COLS = "site_id, when_recorded_rounded, watts, moon_azimuth, moon_altitude, moon_phase, sun_azimuth, sun_elevation"
DEG = "(180.0 / pi())"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STUDY = _with(DOCS, READINGS, GRID, ASTRO, MID, COHORTS)
GRIDDED = _with(DOCS, READINGS, GRID)
ASTRONOMY = _with(DOCS, READINGS, GRID, ASTRO)

# ------------------------------------------------------------------ telemetry

MALFORMED_BLOBS_SQL = _with(DOCS) + "SELECT site_id, received_at, blob FROM docs WHERE NOT well_formed"

TELEMETRY_READINGS_SQL = (
    _with(DOCS, READINGS)
    + "SELECT site_id, received_at, production_time, production_watts, consumption_time, consumption_watts "
    "FROM readings WHERE well_formed"
)

INGEST_COUNTS_SQL = (
    _with(DOCS, READINGS)
    + """SELECT site_id, count(*) AS n_rows,
       count(*) FILTER (WHERE well_formed) AS n_parsed,
       count(*) FILTER (WHERE NOT well_formed) AS n_quarantined,
       count(*) FILTER (WHERE well_formed AND (production_time IS NULL OR production_watts IS NULL)) AS n_no_production,
       count(*) FILTER (WHERE well_formed AND (consumption_time IS NULL OR consumption_watts IS NULL)) AS n_no_consumption
FROM readings GROUP BY site_id"""
)


def _latest(kind: str) -> str:
    return (
        _with(DOCS, READINGS)
        + f"""SELECT site_id, when_recorded, watts FROM (
  SELECT site_id, {kind}_time AS when_recorded, {kind}_watts AS watts,
         row_number() OVER (PARTITION BY site_id ORDER BY {kind}_time DESC, {kind}_watts DESC NULLS LAST) AS rn
  FROM readings WHERE well_formed AND {kind}_time IS NOT NULL
) WHERE rn = 1"""
    )


LATEST_PRODUCTION_SQL = _latest("production")
LATEST_CONSUMPTION_SQL = _latest("consumption")

WEATHER_COLS = (
    "site_id, when_recorded, weather_main, description, temperature, feels_like, pressure, humidity, "
    "visibility, wind_speed, wind_gusts, clouds, sunrise, sunset"
)

WEATHER_SUN_TIMES_SQL = (
    f"SELECT {WEATHER_COLS}, to_timestamp(sunrise) AS sunrise_tstamp, to_timestamp(sunset) AS sunset_tstamp FROM weather"
)

LATEST_WEATHER_SQL = f"""SELECT {WEATHER_COLS}, to_timestamp(sunrise) AS sunrise_tstamp, to_timestamp(sunset) AS sunset_tstamp
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY when_recorded DESC, temperature DESC NULLS LAST) AS rn
      FROM weather WHERE when_recorded IS NOT NULL) WHERE rn = 1"""

CURRENT_SITE_STATUS_SQL = f"""WITH p AS ({LATEST_PRODUCTION_SQL}),
c AS ({LATEST_CONSUMPTION_SQL}),
w AS ({LATEST_WEATHER_SQL})
SELECT s.site_id, s.name, s.zone, p.when_recorded AS production_time, p.watts AS production_watts,
       c.when_recorded AS consumption_time, c.watts AS consumption_watts,
       w.when_recorded AS weather_time, w.weather_main, w.clouds
FROM sites s LEFT JOIN p ON p.site_id = s.site_id LEFT JOIN c ON c.site_id = s.site_id
LEFT JOIN w ON w.site_id = s.site_id"""

# ------------------------------------------------------------------ grids and alignment

PRODUCTION_GRID_SQL = GRIDDED + "SELECT site_id, when_recorded_rounded, watts FROM grid"

SUN_GRID_SQL = f"""SELECT site_id, {_bucket('when_recorded')} AS when_recorded_rounded,
       avg(azimuth) AS azimuth, avg(elevation) AS elevation
FROM sun_position GROUP BY ALL"""

MOON_GRID_SQL = f"""SELECT site_id, {_bucket('when_recorded')} AS when_recorded_rounded,
       avg(right_ascension) AS right_ascension, avg(declination) AS declination,
       avg(altitude) AS altitude, avg(azimuth) AS azimuth, avg(phase) AS phase
FROM moon_position GROUP BY ALL"""

SKY_PAINT_SQL = (
    GRIDDED
    + f"""SELECT g.site_id, g.when_recorded_rounded, g.watts, s.azimuth, s.elevation
FROM grid g JOIN sun_position s ON s.site_id = g.site_id AND {_bucket('s.when_recorded')} = g.when_recorded_rounded"""
)


def _missing(table: str) -> str:
    return (
        GRIDDED
        + f"""SELECT g.site_id, g.when_recorded_rounded FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM {table} p WHERE p.site_id = g.site_id AND p.when_recorded IS NOT NULL
                  AND {_bucket('p.when_recorded')} = g.when_recorded_rounded)"""
    )


MISSING_SUN_BUCKETS_SQL = _missing("sun_position")
MISSING_MOON_BUCKETS_SQL = _missing("moon_position")

MOON_BACKLOG_SQL = f"""WITH missing AS ({MISSING_MOON_BUCKETS_SQL})
SELECT row_number() OVER (ORDER BY when_recorded_rounded, site_id) AS position, site_id,
       (when_recorded_rounded AT TIME ZONE 'UTC') AS gmt_when, when_recorded_rounded
FROM missing"""

ASTRONOMY_BY_BUCKET_SQL = (
    GRIDDED
    + f""", sg AS ({SUN_GRID_SQL}),
mg AS ({MOON_GRID_SQL.replace('FROM moon_position', 'FROM moon_position WHERE when_recorded IS NOT NULL')})
SELECT g.site_id, g.when_recorded_rounded, g.watts, mg.azimuth AS moon_azimuth, mg.altitude AS moon_altitude,
       mg.phase AS moon_phase, sg.azimuth AS sun_azimuth, sg.elevation AS sun_elevation
FROM grid g JOIN sg ON sg.site_id = g.site_id AND sg.when_recorded_rounded = g.when_recorded_rounded
JOIN mg ON mg.site_id = g.site_id AND mg.when_recorded_rounded = g.when_recorded_rounded"""
)


def _key_violations(table: str) -> str:
    return f"""WITH k AS (SELECT site_id, when_recorded, count(*) AS n FROM {table} GROUP BY ALL),
d AS (SELECT site_id, when_recorded, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL)
SELECT k.site_id, k.when_recorded, k.n, d.distinct_rows FROM k
JOIN d ON d.site_id = k.site_id AND d.when_recorded IS NOT DISTINCT FROM k.when_recorded
WHERE k.n > 1 OR k.when_recorded IS NULL"""


SUN_KEY_VIOLATIONS_SQL = _key_violations("sun_position")
WEATHER_KEY_VIOLATIONS_SQL = _key_violations("weather")

MOON_POSITION_ANOMALIES_SQL = f"""WITH r AS (
  SELECT site_id, count(*) AS rows,
         count(*) FILTER (WHERE when_recorded IS NULL) AS null_time_rows,
         count(*) FILTER (WHERE when_recorded IS NOT NULL AND epoch_us(when_recorded) % 300000000 <> 0) AS off_grid_rows
  FROM moon_position GROUP BY site_id),
d AS (SELECT site_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM moon_position) GROUP BY site_id),
c AS (SELECT site_id, count(*) AS crowded_buckets FROM (
        SELECT site_id, {_bucket('when_recorded')} AS b FROM moon_position WHERE when_recorded IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 2) GROUP BY site_id)
SELECT r.site_id, r.rows, r.null_time_rows, r.off_grid_rows, r.rows - d.distinct_rows AS repeated_rows,
       coalesce(c.crowded_buckets, 0) AS crowded_buckets
FROM r JOIN d ON d.site_id = r.site_id LEFT JOIN c ON c.site_id = r.site_id"""

# ------------------------------------------------------------------ exports

EXPORT_ASTRONOMY_SQL = ASTRONOMY + f"SELECT {ASTRO_COLS} FROM astro"

EXPORT_WEATHER_SQL = "SELECT site_id, when_recorded, clouds FROM weather"

EXPORT_SNAPSHOT_SQL = (
    ASTRONOMY
    + """SELECT 'weather' AS table_name, (SELECT count(*) FROM weather) AS row_count
UNION ALL SELECT 'astronomy', (SELECT count(*) FROM astro)"""
)

RELOAD_ASTRONOMY_EXPORT_SQL = (
    ASTRONOMY
    + f"""SELECT a.site_id, a.when_recorded_rounded, a.watts, a.moon_azimuth, a.moon_altitude, a.moon_phase,
       a.sun_azimuth, a.sun_elevation, hour(a.when_recorded_rounded AT TIME ZONE st.zone) AS local_hour
FROM astro a JOIN sites st ON st.site_id = a.site_id"""
)

# ------------------------------------------------------------------ study

MOON_HORIZON_FLAGS_SQL = (
    ASTRONOMY
    + f"""SELECT {ASTRO_COLS}, moon_altitude * {DEG} AS moon_altitude_degrees, moon_azimuth * {DEG} AS moon_azimuth_degrees,
       coalesce({_clean('moon_altitude')} < 0, false) AS moon_below_horizon
FROM astro"""
)

MIDNIGHT_ROWS_SQL = STUDY + f"SELECT {ASTRO_COLS}, local_hour FROM mid"
BRIGHT_MOON_MIDNIGHTS_SQL = STUDY + f"SELECT {ASTRO_COLS} FROM mid WHERE {_clean('moon_phase')} > 90"
DARK_MOON_MIDNIGHTS_SQL = STUDY + f"SELECT {ASTRO_COLS} FROM mid WHERE {_clean('moon_phase')} < 10"
HORIZON_COHORTS_SQL = STUDY + f"SELECT {ASTRO_COLS}, cohort FROM coh"

MEAN_WATTS_BY_HORIZON_SQL = (
    STUDY
    + f"SELECT site_id, cohort = 'down' AS moon_below_horizon, avg({_clean('watts')}) AS watts FROM coh GROUP BY ALL"
)

COHORT_CENTRES_SQL = (
    STUDY
    + f"""SELECT site_id, cohort, count(*) AS rows, avg({_clean('watts')}) AS mean_watts,
       quantile_cont({_clean('watts')}, 0.5) AS median_watts
FROM coh GROUP BY ALL"""
)

MOON_IMPACT_SQL = (
    STUDY
    + f"""SELECT site_id, avg({_clean('watts')}) FILTER (WHERE cohort = 'up') - avg({_clean('watts')}) FILTER (WHERE cohort = 'down') AS moon_impact
FROM coh GROUP BY site_id"""
)

MOON_IMPACT_PER_KW_SQL = f"""WITH i AS ({MOON_IMPACT_SQL})
SELECT i.site_id, st.capacity_kw, i.moon_impact,
       CASE WHEN st.capacity_kw > 0 THEN i.moon_impact / st.capacity_kw END AS moon_impact_per_kw
FROM i LEFT JOIN sites st ON st.site_id = i.site_id"""


def _top_percent(cohort: str) -> str:
    w = f"round({_clean('watts')}, 9)"
    return (
        STUDY
        + f""", k AS (SELECT site_id, count(*) // 100 AS k FROM coh WHERE cohort = 'up' GROUP BY site_id),
target AS (SELECT * FROM coh WHERE cohort = '{cohort}'),
ranked AS (SELECT site_id, {w} AS v, row_number() OVER (PARTITION BY site_id ORDER BY {w} DESC) AS rn
           FROM target WHERE {w} IS NOT NULL),
thr AS (SELECT r.site_id, min(r.v) AS thr FROM ranked r JOIN k ON k.site_id = r.site_id
        WHERE k.k >= 1 AND r.rn <= k.k GROUP BY r.site_id)
SELECT t.site_id, t.when_recorded_rounded, t.watts, t.moon_azimuth, t.moon_altitude, t.moon_phase,
       t.sun_azimuth, t.sun_elevation
FROM target t JOIN thr ON thr.site_id = t.site_id WHERE round({_clean('t.watts')}, 9) >= thr.thr"""
    )


TOP_PERCENT_UP_SQL = _top_percent("up")
TOP_PERCENT_DOWN_SQL = _top_percent("down")

DESCRIBED = [
    ("watts", "watts"),
    ("moon_azimuth", "moon_azimuth"),
    ("moon_altitude", "moon_altitude"),
    ("moon_phase", "moon_phase"),
    ("sun_azimuth", "sun_azimuth"),
    ("sun_elevation", "sun_elevation"),
    ("moon_altitude_degrees", f"moon_altitude * {DEG}"),
    ("moon_azimuth_degrees", f"moon_azimuth * {DEG}"),
]


def _describe(source: str) -> str:
    parts = []
    for name, expr in DESCRIBED:
        v = _clean(expr)
        parts.append(
            f"""SELECT site_id, '{name}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
       min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50,
       quantile_cont({v}, 0.75) AS q75, max({v}) AS max
FROM {source} GROUP BY site_id"""
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_ASTRONOMY_SQL = STUDY + _describe("astro")
DESCRIBE_BRIGHT_MOON_SQL = STUDY + _describe(f"(SELECT * FROM mid WHERE {_clean('moon_phase')} > 90)")


def _correlation(source: str, subset: str, columns: list[tuple[str, str]]) -> str:
    y = _clean("watts")
    parts = []
    for name, expr in columns:
        x = _clean(expr)
        parts.append(
            f"""SELECT site_id, {subset} AS subset, '{name}' AS column_name,
       count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
             AND min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)
             AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL)
            THEN greatest(least(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 1.0), -1.0) END AS r
FROM {source} GROUP BY ALL"""
        )
    return "\nUNION ALL\n".join(parts)


WATTS_CORRELATIONS_BY_HORIZON_SQL = STUDY + _correlation(
    "coh",
    "cohort",
    [
        ("watts", "watts"),
        ("moon_altitude_degrees", f"moon_altitude * {DEG}"),
        ("moon_phase", "moon_phase"),
        ("moon_azimuth_degrees", f"moon_azimuth * {DEG}"),
    ],
)

ALTITUDE_CORRELATION_BRIGHT_DARK_SQL = STUDY + _correlation(
    f"""(SELECT *, 'bright' AS subset FROM mid WHERE {_clean('moon_phase')} > 90
      UNION ALL SELECT *, 'dark' AS subset FROM mid WHERE {_clean('moon_phase')} < 10)""",
    "subset",
    [("watts", "watts"), ("moon_altitude_degrees", f"moon_altitude * {DEG}")],
)

MIDNIGHT_WATTS_HISTOGRAM_SQL = (
    STUDY
    + f""", vals AS (SELECT site_id, round({_clean('watts')}, 9) AS v FROM mid WHERE {_clean('watts')} IS NOT NULL),
rng AS (SELECT site_id,
               CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals GROUP BY site_id),
bins AS (SELECT site_id, lo, hi, (hi - lo) / 100 AS w, i AS bin FROM rng, range(1, 101) t(i))
SELECT b.site_id, b.bin::INTEGER AS bin, b.lo + (b.bin - 1) * b.w AS lo,
       CASE WHEN b.bin = 100 THEN b.hi ELSE b.lo + b.bin * b.w END AS hi, count(v.v) AS n
FROM bins b LEFT JOIN vals v ON v.site_id = b.site_id AND v.v >= b.lo + (b.bin - 1) * b.w
     AND (v.v < b.lo + b.bin * b.w OR (b.bin = 100 AND v.v <= b.hi))
GROUP BY ALL"""
)

COHORT_WATTS_DENSITY_SQL = (
    STUDY
    + f""", vals AS (SELECT site_id, cohort, {_clean('watts')} AS v FROM coh WHERE {_clean('watts')} IS NOT NULL),
st AS (SELECT site_id, cohort, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
       FROM vals GROUP BY ALL HAVING count(*) >= 2 AND min(v) < max(v)),
pts AS (SELECT site_id, cohort, n, h, i AS point, lo - 3 * h + (i - 1) * (hi - lo + 6 * h) / 199 AS x
        FROM st, range(1, 201) t(i))
SELECT p.site_id, p.cohort, p.point::INTEGER AS point, p.x,
       sum(exp(-0.5 * pow((p.x - v.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM pts p JOIN vals v ON v.site_id = p.site_id AND v.cohort = p.cohort
GROUP BY p.site_id, p.cohort, p.point, p.x, p.n, p.h"""
)


def _cells(source: str, x: str, dx: float, y: str, dy: float, subset: str | None = None, value: str | None = None, value_name: str = "") -> str:
    xs, ys = _clean(x), _clean(y)
    sub = f"{subset} AS subset, " if subset else ""
    val = f", avg({_clean(value)}) AS {value_name}" if value else ""
    return f"""SELECT site_id, {sub}floor({xs} / {dx}) * {dx} AS x_lo, floor({ys} / {dy}) * {dy} AS y_lo, count(*) AS n{val}
FROM {source} WHERE {xs} IS NOT NULL AND {ys} IS NOT NULL GROUP BY ALL"""


WATTS_PHASE_CELLS_SQL = STUDY + _cells("mid", "moon_phase", 5.0, f"round({_clean('watts')}, 9)", 10.0)

WATTS_ALTITUDE_CELLS_SQL = STUDY + _cells(
    f"""(SELECT *, 'up' AS subset FROM coh WHERE cohort = 'up'
      UNION ALL SELECT *, 'bright' FROM coh WHERE {_clean('moon_phase')} > 90
      UNION ALL SELECT *, 'dark' FROM coh WHERE {_clean('moon_phase')} < 10)""",
    f"moon_altitude * {DEG}",
    5.0,
    f"round({_clean('watts')}, 9)",
    10.0,
    subset="subset",
)

MOON_SKY_MAP_SQL = STUDY + _cells(
    f"""(SELECT {ASTRO_COLS}, 'all' AS subset FROM astro
      UNION ALL SELECT {ASTRO_COLS}, cohort FROM coh)""",
    f"moon_azimuth * {DEG}",
    10.0,
    f"moon_altitude * {DEG}",
    5.0,
    subset="subset",
    value="watts",
    value_name="mean_watts",
)

PHASE_WATTS_ALTITUDE_MAP_SQL = STUDY + _cells(
    "mid", "moon_phase", 5.0, f"round({_clean('watts')}, 9)", 10.0, value=f"moon_altitude * {DEG}", value_name="mean_altitude"
)

# ------------------------------------------------------------------ streaming

STREAM_PRODUCTION_GRID_SQL = (
    _with(DOCS, READINGS)
    + f""", seen AS (SELECT production_time AS t, production_watts AS w, site_id, received_at
          FROM readings WHERE well_formed AND production_time IS NOT NULL),
wm AS (SELECT max(t) - INTERVAL 10 MINUTE AS watermark FROM seen),
kept AS (SELECT * FROM seen WHERE received_at <= t + INTERVAL 10 MINUTE)
SELECT site_id, {_bucket('t')} AS when_recorded_rounded, avg(w) AS watts
FROM kept, wm
GROUP BY site_id, {_bucket('t')}, wm.watermark
HAVING {_bucket('t')} + INTERVAL 3 MINUTE <= wm.watermark"""
)

SITE_CAPACITY_FACTOR_SQL = (
    GRIDDED
    + f""", days AS (
  SELECT g.site_id, CAST(g.when_recorded_rounded AT TIME ZONE st.zone AS DATE) AS day, st.zone, st.capacity_kw,
         {_clean('g.watts')} AS w
  FROM grid g JOIN sites st ON st.site_id = g.site_id
), per_day AS (
  SELECT site_id, day, zone, capacity_kw, count(w) AS buckets, sum(w) / 12 / 1000.0 AS energy_kwh,
         (epoch(CAST(day + 1 AS TIMESTAMP) AT TIME ZONE zone) - epoch(CAST(day AS TIMESTAMP) AT TIME ZONE zone)) / 3600.0
           AS day_hours
  FROM days GROUP BY ALL
)
SELECT site_id, day, buckets, day_hours, buckets / (day_hours * 12) AS coverage, energy_kwh, capacity_kw,
       CASE WHEN capacity_kw > 0 THEN energy_kwh / (capacity_kw * day_hours) END AS capacity_factor
FROM per_day"""
)

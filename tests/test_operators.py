"""Operators on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from skywatts.functions.timegrid import bucket_label, local_hour
from skywatts.operators import align, cohorts, grid, quality, readings, stats
from skywatts.operators.weather import latest_weather, stamp_arrivals
from skywatts.sources.relational import time_range_predicates

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def naive_utc(v: dt.datetime) -> dt.datetime:
    return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(UTC).replace(tzinfo=None)


# ---------------------------------------------------------------- time grid


def test_bucket_drops_seconds_then_rounds_minutes(spark):
    times = ["2024-01-01 10:02:59", "2024-01-01 10:03:00", "2024-01-01 10:57:59", "2024-01-01 10:58:00", "2024-01-01 23:58:00"]
    want = ["2024-01-01 10:00:00", "2024-01-01 10:05:00", "2024-01-01 10:55:00", "2024-01-01 11:00:00", "2024-01-02 00:00:00"]
    df = spark.createDataFrame([(ts(t),) for t in times], "t timestamp")
    got = [naive_utc(r[0]) for r in df.select(bucket_label("t")).collect()]
    assert got == [dt.datetime.fromisoformat(w) for w in want]


def test_bucket_is_idempotent_and_covers_minus_two_to_plus_three(spark):
    base = 1704103200  # a multiple of five minutes
    df = spark.range(-200, 400).select((F.col("id") + base).alias("s")).select(F.timestamp_seconds("s").alias("t"))
    rows = df.select(F.unix_seconds("t").alias("s"), F.unix_seconds(bucket_label("t")).alias("b"),
                     F.unix_seconds(bucket_label(bucket_label("t"))).alias("bb")).collect()
    for r in rows:
        assert r.b == r.bb
        assert r.b - 120 <= r.s < r.b + 180


def test_local_midnight_uses_each_sites_zone_and_daylight_saving(spark):
    # Brisbane is UTC+10 all year; Sydney is UTC+11 in January (daylight saving).
    rows = []
    for zone, offset in (("Australia/Brisbane", 10), ("Australia/Sydney", 11)):
        for wall in ("22:59", "23:00", "00:59", "01:00"):
            h, m = map(int, wall.split(":"))
            local = dt.datetime(2024, 1, 15, h, m, tzinfo=dt.timezone(dt.timedelta(hours=offset)))
            rows.append((zone, wall, local.astimezone(UTC)))
    df = spark.createDataFrame(rows, "zone string, wall string, t timestamp")
    got = {(r.zone, r.wall): r.h for r in df.select("zone", "wall", local_hour("t", "zone").alias("h")).collect()}
    for zone in ("Australia/Brisbane", "Australia/Sydney"):
        assert [got[(zone, w)] for w in ("22:59", "23:00", "00:59", "01:00")] == [22, 23, 0, 1]


# ---------------------------------------------------------------- telemetry documents


def test_document_fields_follow_the_json_rules(spark):
    # Documents below are made up for the test.
    docs = [
        (1, '{"production":[{"readingTime":0,"wNow":-1},{"readingTime":1704067207,"wNow":12.5}],'
            '"consumption":[{"readingTime":1704067207,"wNow":340}]}'),
        (2, '{"production":[{"readingTime":1704067207,"wNow":3}],"consumption":[]}'),
        (3, '{"consumption":[{"wNow":"1.5","readingTime":"1704067300"}],'
            '"production":[{},{"readingTime":1704067300.5,"wNow":null}]}'),
        (4, '{x'),
        (5, ''),
        (6, '[1, 2]'),
        (7, '{\n  "production" : [ {"readingTime": 1}, {"readingTime": 1704067400, "wNow": "abc"} ]\n}'),
    ]
    raw = spark.createDataFrame([(s, ts("2024-01-01 00:00:00"), b) for s, b in docs], "site_id long, received_at timestamp, blob string")
    parsed = {r.site_id: r for r in readings.telemetry_readings(raw).collect()}
    bad = sorted(r.site_id for r in readings.malformed_blobs(raw).collect())
    assert bad == [4, 5, 6]
    assert sorted(parsed) == [1, 2, 3, 7]
    assert parsed[1].production_watts == 12.5 and parsed[1].consumption_watts == 340.0
    assert naive_utc(parsed[1].production_time) == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert parsed[2].production_time is None and parsed[2].consumption_time is None
    assert parsed[3].consumption_watts == 1.5 and parsed[3].consumption_time is not None
    assert parsed[3].production_time is None and parsed[3].production_watts is None
    assert parsed[7].production_time is not None and parsed[7].production_watts is None
    counts = readings.ingest_counts(raw).collect()
    assert sum(r.n_parsed + r.n_quarantined for r in counts) == len(docs)


def test_latest_ignores_null_times_and_breaks_ties_by_watts(spark):
    t = ts("2024-01-01 12:00:00")
    df = spark.createDataFrame([(1, t, 1.0), (1, t, 2.0), (1, None, 9.0), (1, t, None)], "site_id long, when_recorded timestamp, watts double")
    (row,) = readings.latest_reading(df).collect()
    assert row.watts == 2.0
    empty = spark.createDataFrame([], "site_id long, when_recorded timestamp, watts double")
    assert readings.latest_reading(empty).count() == 0


def test_latest_weather_prefers_higher_temperature_on_ties(spark):
    from skywatts.sources.tables import WEATHER_COLUMNS

    t = ts("2024-02-01 00:30:00")
    base = dict(weather_main="Clear", description=" clear sky ", feels_like=1.0, pressure=1000.0, humidity=50.0,
                visibility=1e4, wind_speed=1.0, wind_gusts=None, clouds=0.0, sunrise=1706729000, sunset=None)
    rows = [dict(site_id=1, when_recorded=t, temperature=None, **base), dict(site_id=1, when_recorded=t, temperature=20.0, **base),
            dict(site_id=1, when_recorded=ts("2024-01-31 00:00:00"), temperature=40.0, **base)]
    schema = ("site_id long, when_recorded timestamp, weather_main string, description string, temperature double, "
              "feels_like double, pressure double, humidity double, visibility double, wind_speed double, wind_gusts double, "
              "clouds double, sunrise long, sunset long")
    df = spark.createDataFrame([tuple(r[c] for c in WEATHER_COLUMNS) for r in rows], schema)
    (row,) = latest_weather(df).collect()
    assert row.temperature == 20.0 and row.description == " clear sky "
    assert row.sunrise_tstamp is not None and row.sunset_tstamp is None


# ---------------------------------------------------------------- alignment


def test_missing_moon_ignores_null_times(spark):
    a, b = ts("2024-01-01 10:00:00"), ts("2024-01-01 10:05:00")
    g = spark.createDataFrame([(1, a, 1.0), (1, b, 2.0)], "site_id long, when_recorded_rounded timestamp, watts double")
    moon = spark.createDataFrame([(1, a), (1, None)], "site_id long, when_recorded timestamp")
    got = [naive_utc(r.when_recorded_rounded) for r in align.missing_buckets(g, moon).collect()]
    assert got == [naive_utc(b)]


def test_exact_time_export_against_bucket_gap_detection(spark):
    a, b = ts("2024-01-01 10:00:00"), ts("2024-01-01 10:05:00")
    g = spark.createDataFrame([(1, a, 1.0), (1, b, 2.0)], "site_id long, when_recorded_rounded timestamp, watts double")
    sun = spark.createDataFrame([(1, a, 10.0, 5.0), (1, b, 11.0, 6.0)], "site_id long, when_recorded timestamp, azimuth double, elevation double")
    late = a + dt.timedelta(seconds=60)
    moon = spark.createDataFrame(
        [(1, late, None, None, 0.1, 1.0, 50.0), (1, b, None, None, 0.2, 2.0, 60.0), (1, b, None, None, 0.2, 2.0, 60.0)],
        "site_id long, when_recorded timestamp, right_ascension double, declination double, altitude double, azimuth double, phase double",
    )
    out = align.astronomy(g, sun, moon).collect()
    assert [naive_utc(r.when_recorded_rounded) for r in out] == [naive_utc(b)] * 2
    assert align.missing_buckets(g, moon).count() == 0


def test_sun_grid_averages_angles_as_numbers(spark):
    t = ts("2024-01-01 10:00:00")
    sun = spark.createDataFrame([(1, t, 359.0, 1.0), (1, t + dt.timedelta(seconds=30), 1.0, 3.0)],
                                "site_id long, when_recorded timestamp, azimuth double, elevation double")
    (row,) = grid.sun_grid(sun).collect()
    assert row.azimuth == 180.0 and row.elevation == 2.0


def test_backlog_numbers_by_label_then_site(spark):
    rows = [(s, ts("2024-01-01 00:00:00") + dt.timedelta(minutes=5 * k)) for k in range(6) for s in (3, 1, 2) if (k + s) % 2]
    missing = spark.createDataFrame(rows, "site_id long, when_recorded_rounded timestamp")
    got = [(r.position, r.site_id, r.when_recorded_rounded) for r in align.numbered_backlog(missing).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(p, s, naive_utc(t)) for p, s, t in got] == [(i + 1, s, naive_utc(t)) for i, (s, t) in enumerate(want)]
    assert align.numbered_backlog(missing, 4).count() == 4


# ---------------------------------------------------------------- cohorts and statistics


def test_horizon_and_phase_cuts_handle_zero_null_and_nan(spark):
    df = spark.createDataFrame([(-0.01, 10.0), (0.0, 90.0), (None, float("nan"))], "moon_altitude double, moon_phase double")
    assert [r.c for r in df.select(cohorts.cohort("moon_altitude").alias("c")).collect()] == ["down", "up", "up"]
    assert cohorts.bright_moon(df).count() == 0
    assert cohorts.dark_moon(df).count() == 0


def _samples(spark):
    down, up = [1, 2, 2, 3, 4], [2, 3, 5, 6, 9]
    rows = [(7, "down", float(v)) for v in down] + [(7, "up", float(v)) for v in up]
    return spark.createDataFrame(rows, "site_id long, cohort string, watts double")


def test_cohort_centres_impact_and_tests_on_known_samples(spark):
    c = _samples(spark)
    centres = {r.cohort: r for r in stats.cohort_centres(c).collect()}
    assert centres["down"].mean_watts == pytest.approx(2.4) and centres["down"].median_watts == 2.0
    assert centres["up"].mean_watts == pytest.approx(5.0) and centres["up"].median_watts == 5.0
    (impact,) = stats.moon_impact(c).collect()
    assert impact.moon_impact == pytest.approx(2.6)
    (t,) = stats.t_test(c).collect()
    assert (t.n1, t.n2, t.df) == (5, 5, 8)
    assert t.t == pytest.approx(-1.959824, abs=1e-6) and t.p == pytest.approx(0.085681, abs=1e-6)
    (u,) = stats.mann_whitney(c).collect()
    assert u.u == pytest.approx(4.5) and u.z == pytest.approx(1.590990, abs=1e-6)
    assert u.p == pytest.approx(0.111612, abs=1e-6)


def test_mann_whitney_u_matches_pair_counting(spark):
    rnd = random.Random(5)
    rows = [(s, rnd.choice(["down", "up"]), float(rnd.randint(0, 12))) for s in (1, 2) for _ in range(60)]
    df = spark.createDataFrame(rows, "site_id long, cohort string, watts double")
    got = {r.site_id: r for r in stats.mann_whitney(df).collect()}
    for s in (1, 2):
        x = [w for site, c, w in rows if site == s and c == "down"]
        y = [w for site, c, w in rows if site == s and c == "up"]
        pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in y)
        assert got[s].u == pytest.approx(pairs)


def test_tests_return_nulls_for_empty_or_constant_samples(spark):
    df = spark.createDataFrame([(1, "down", 3.0), (1, "down", 3.0), (1, "up", 3.0), (2, "up", 1.0), (2, "up", 2.0)],
                               "site_id long, cohort string, watts double")
    t = {r.site_id: r for r in stats.t_test(df).collect()}
    assert t[1].t is None and t[1].df == 1 and t[2].t is None and t[2].df is None
    u = {r.site_id: r for r in stats.mann_whitney(df).collect()}
    assert u[1].z is None and u[2].u is None


def test_describe_interpolates_quartiles_and_skips_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, float("nan")), (1, None)], "site_id long, x double")
    (r,) = stats.describe(df, ["x"]).collect()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    one = spark.createDataFrame([(1, 5.0)], "site_id long, x double")
    (r1,) = stats.describe(one, ["x"]).collect()
    assert r1["std"] is None


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 3.0, 10.0)] + [(2, 4.0)], "site_id long, watts double")
    h = {(r.site_id, r.bin): r for r in stats.histogram(df).collect()}
    assert len(h) == 200
    assert h[(1, 100)].n == 1 and h[(1, 1)].n == 1 and sum(r.n for k, r in h.items() if k[0] == 1) == 4
    assert h[(2, 1)].lo == 3.5 and h[(2, 100)].hi == 4.5 and h[(2, 51)].n == 1


def test_correlation_is_null_for_constant_columns(spark):
    df = spark.createDataFrame([(1, float(i), 2.0, float(2 * i)) for i in range(5)], "site_id long, watts double, c double, d double")
    r = {x.column_name: x for x in stats.correlations(df, ["watts", "c", "d"]).collect()}
    assert r["c"].r is None and r["d"].r == pytest.approx(1.0) and r["watts"].pairs == 5


def test_top_percent_keeps_ties_and_takes_k_from_the_given_cohort(spark):
    up = [(1, "up", float(v)) for v in [5, 5, 4] + [1] * 97]
    down = [(1, "down", float(v)) for v in range(300)]
    df = spark.createDataFrame(up + down, "site_id long, cohort string, watts double")
    u = df.where("cohort = 'up'")
    d = df.where("cohort = 'down'")
    assert sorted(r.watts for r in stats.top_percent(u, u, ["site_id", "watts"]).collect()) == [5.0, 5.0]
    assert sorted(r.watts for r in stats.top_percent(d, d, ["site_id", "watts"]).collect()) == [297.0, 298.0, 299.0]
    assert [r.watts for r in stats.top_percent(d, u, ["site_id", "watts"]).collect()] == [299.0]
    few = df.where("cohort = 'up' AND watts = 1")
    assert stats.top_percent(few, few, ["site_id"]).count() == 0


def test_density_integrates_to_about_one(spark):
    rnd = random.Random(1)
    rows = [(1, "up", rnd.gauss(50, 10)) for _ in range(300)] + [(1, "down", 1.0), (1, "down", 1.0)]
    out = stats.density(spark.createDataFrame(rows, "site_id long, cohort string, watts double")).collect()
    pts = sorted((r.point, r.x, r.density) for r in out if r.cohort == "up")
    assert len(pts) == 200 and not [r for r in out if r.cohort == "down"]
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(1.0, abs=0.01)


def test_sample_rows_is_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i % 7, float(i // 2)) for i in range(40)], "site_id long, watts double")
    a = stats.sample_rows(df, 5, seed=3).collect()
    b = stats.sample_rows(df.repartition(5), 5, seed=3).collect()
    assert len(a) == 5 and sorted(a) == sorted(b)
    assert stats.sample_rows(df, 100, seed=3).count() == 40


# ---------------------------------------------------------------- quality, stamping, relational reads


def test_key_violations_count_rows_and_distinct_rows(spark):
    t = ts("2024-01-01 00:00:00")
    df = spark.createDataFrame([(1, t, 1.0, 2.0), (1, t, 1.0, 2.0), (1, t + dt.timedelta(minutes=5), 1.0, None),
                                (2, t, 1.0, 2.0), (2, t, 3.0, 2.0), (3, t, None, None)],
                               "site_id long, when_recorded timestamp, azimuth double, elevation double")
    got = {r.site_id: (r.n, r.distinct_rows) for r in quality.key_violations(df).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_moon_anomalies_profile(spark):
    t = ts("2024-01-01 00:00:00")
    rows = [(1, t, 0.1), (1, t, 0.1), (1, t + dt.timedelta(seconds=60), 0.2), (1, None, 0.3), (1, None, 0.3)]
    df = spark.createDataFrame(rows, "site_id long, when_recorded timestamp, altitude double")
    (r,) = quality.moon_position_anomalies(df).collect()
    assert (r.rows, r.null_time_rows, r.off_grid_rows, r.repeated_rows, r.crowded_buckets) == (5, 2, 1, 2, 1)


def test_stamp_arrivals_fills_only_a_missing_column(spark):
    arrival = F.lit(ts("2024-03-01 00:00:00"))
    without = spark.createDataFrame([(1, 2.0)], "site_id long, clouds double")
    with_null = spark.createDataFrame([(1, None, 2.0)], "site_id long, when_recorded timestamp, clouds double")
    assert naive_utc(stamp_arrivals(without, arrival=arrival).first().when_recorded) == dt.datetime(2024, 3, 1)
    assert stamp_arrivals(with_null, arrival=arrival).first().when_recorded is None


def test_time_range_predicates_are_disjoint_and_cover_both_ends():
    preds = time_range_predicates("t", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), 4)
    assert len(preds) == 4
    assert preds[0].startswith("t >= TIMESTAMP '2024-01-01 00:00:00")
    assert "t <= TIMESTAMP '2024-01-02 00:00:00" in preds[-1]
    assert all(" < " in p for p in preds[:-1])

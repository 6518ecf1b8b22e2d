"""Daily energy, capacity factor and Moon impact per kW on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from skywatts.operators.energy import daily_capacity_factor, impact_per_kw

UTC = dt.timezone.utc

SITES = [
    (1, "Europe/Berlin", 4.0),  # daylight saving starts 2024-03-31: a 23-hour day
    (2, "Australia/Sydney", 2.0),  # daylight saving ends 2024-04-07: a 25-hour day
    (3, "Asia/Tokyo", None),
    (4, "Asia/Tokyo", 0.0),
]


def grid_rows(spark, rows):
    return spark.createDataFrame(rows, "site_id bigint, when_recorded_rounded timestamp, watts double")


def sites_df(spark):
    return spark.createDataFrame(SITES, "site_id bigint, zone string, capacity_kw double")


def at(y, m, d, h, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def test_days_follow_the_site_calendar_and_daylight_saving(spark):
    rows = [
        # Berlin is UTC+1 until 01:00 UTC on 2024-03-31: 23:00 UTC on the 30th is already the 31st locally.
        (1, at(2024, 3, 30, 23), 1200.0),
        (1, at(2024, 3, 31, 12), 2400.0),
        (1, at(2024, 3, 31, 22), 600.0),  # 00:00 on 1 April in Berlin (UTC+2)
        # Sydney is UTC+11 until 16:00 UTC on 2024-04-06, then UTC+10.
        (2, at(2024, 4, 6, 14), 500.0),  # 01:00 local on the 7th
        (2, at(2024, 4, 7, 13, 55), -3.0),  # 23:55 local on the 7th, a slightly negative night reading
    ]
    got = {(r.site_id, r.day): r for r in daily_capacity_factor(grid_rows(spark, rows), sites_df(spark)).collect()}
    berlin = got[(1, dt.date(2024, 3, 31))]
    assert berlin.day_hours == 23.0
    assert berlin.buckets == 2
    assert berlin.energy_kwh == pytest.approx((1200.0 + 2400.0) / 12 / 1000)
    assert berlin.coverage == pytest.approx(2 / (23 * 12))
    assert berlin.capacity_factor == pytest.approx(berlin.energy_kwh / (4.0 * 23))
    assert got[(1, dt.date(2024, 4, 1))].day_hours == 24.0
    sydney = got[(2, dt.date(2024, 4, 7))]
    assert sydney.day_hours == 25.0
    assert sydney.energy_kwh == pytest.approx((500.0 - 3.0) / 12 / 1000)
    assert set(got) == {(1, dt.date(2024, 3, 31)), (1, dt.date(2024, 4, 1)), (2, dt.date(2024, 4, 7))}


def test_missing_watts_capacity_and_site_give_nulls_not_rows(spark):
    rows = [
        (3, at(2024, 1, 10, 3), 800.0),
        (3, at(2024, 1, 10, 4), float("nan")),
        (4, at(2024, 1, 10, 3), 800.0),
        (4, at(2024, 1, 11, 3), None),  # a bucket whose readings all lacked watts
        (9, at(2024, 1, 10, 3), 800.0),  # no row in sites: no zone, left out
    ]
    got = {(r.site_id, r.day): r for r in daily_capacity_factor(grid_rows(spark, rows), sites_df(spark)).collect()}
    assert set(got) == {(3, dt.date(2024, 1, 10)), (4, dt.date(2024, 1, 10)), (4, dt.date(2024, 1, 11))}
    tokyo = got[(3, dt.date(2024, 1, 10))]
    assert tokyo.buckets == 1
    assert tokyo.energy_kwh == pytest.approx(800.0 / 12 / 1000)
    assert tokyo.capacity_factor is None
    assert got[(4, dt.date(2024, 1, 10))].capacity_factor is None
    empty = got[(4, dt.date(2024, 1, 11))]
    assert (empty.buckets, empty.energy_kwh, empty.capacity_factor) == (0, None, None)


def test_full_day_at_capacity_has_factor_one(spark):
    start = at(2024, 2, 1, 15)  # 00:00 on 2 February in Tokyo
    rows = [(3, start + dt.timedelta(minutes=5 * i), 1000.0) for i in range(288)]
    sites = spark.createDataFrame([(3, "Asia/Tokyo", 1.0)], "site_id bigint, zone string, capacity_kw double")
    (r,) = daily_capacity_factor(grid_rows(spark, rows), sites).collect()
    assert (r.day, r.buckets, r.coverage) == (dt.date(2024, 2, 2), 288, 1.0)
    assert r.energy_kwh == pytest.approx(24.0)
    assert r.capacity_factor == pytest.approx(1.0)


def test_impact_per_kw_keeps_every_site(spark):
    impact = spark.createDataFrame([(1, 2.0), (3, 1.0), (9, 5.0), (4, None)], "site_id bigint, moon_impact double")
    got = {r.site_id: r for r in impact_per_kw(impact, sites_df(spark)).collect()}
    assert got[1].moon_impact_per_kw == pytest.approx(0.5)
    assert got[3].moon_impact_per_kw is None
    assert got[9].capacity_kw is None and got[9].moon_impact_per_kw is None
    assert got[4].moon_impact_per_kw is None

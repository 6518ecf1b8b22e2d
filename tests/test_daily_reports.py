"""Energy balance, outages and the Moon's effect by cloud.  All readings are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skywatts.operators.energy import daily_balance
from skywatts.operators.quality import outages
from skywatts.operators.weather import clouds_at
from skywatts.plans import study, telemetry

START = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def test_daily_balance(spark):
    rows = [(1, at(0), 1200.0, at(0), 600.0), (1, at(5), 100.0, at(5), 400.0), (1, at(10), 9.0, at(20), 9.0), (1, at(30), None, at(30), 5.0), (2, at(0), 1.0, at(0), 1.0)]
    readings = spark.createDataFrame(rows, "site_id long, production_time timestamp, production_watts double, consumption_time timestamp, consumption_watts double")
    sites = spark.createDataFrame([(1, "Pacific/Auckland")], "site_id long, zone string")
    (row,) = daily_balance(readings, sites).collect()
    assert (row.site_id, row.local_day, row.buckets) == (1, date(2024, 1, 2), 2)
    assert [row.produced_kwh, row.consumed_kwh, row.exported_kwh, row.imported_kwh] == pytest.approx([1.3 / 12, 1 / 12, 0.05, 0.025])


def test_outages(spark):
    times = [0, 0, 59, 119, 180, 180.5, 400] # a gap of exactly an hour, one over it, and a long one
    rows = [(1, "weather", at(t)) for t in times] + [(1, "weather", None), (2, "weather", at(430)), (3, "weather", None)]
    found = outages(spark.createDataFrame(rows, "site_id long, source string, time timestamp"), F.lit(at(470))).select("site_id", F.unix_seconds("outage_start"), F.unix_seconds("outage_end"), "seconds")
    second = lambda m: int(at(m).timestamp())
    assert sorted(map(tuple, found.collect())) == [(1, second(119), second(180), 3660), (1, second(180.5), second(400), 13170), (1, second(400), None, 4200)]


def test_clouds_at(spark):
    seen = [(1, at(0), 10.0), (1, at(0), 30.0), (1, at(20), None), (1, at(30), float("nan")), (1, at(61), 5.0), (2, at(0), 1.0)]
    weather = spark.createDataFrame(seen, "site_id long, when_recorded timestamp, clouds double")
    labels = spark.createDataFrame([(1, at(m)) for m in (-5, 0, 60, 60, 65, 125)], "site_id long, label timestamp")
    assert sorted((r.label.timestamp(), r.clouds) for r in clouds_at(labels, weather).collect()) == [(at(m).timestamp(), c) for m, c in ((0, 30.0), (60, 30.0), (65, 5.0))]


def test_reports_on_data(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for r in telemetry.energy_balance_by_day(spark, folder).collect():
        assert r.produced_kwh - r.consumed_kwh == pytest.approx(r.exported_kwh - r.imported_kwh)
    assert telemetry.collection_outages(spark, folder).where("seconds < 3600").count() == 0
    sky = study.moon_effect_by_cloud(spark, folder).agg(F.sum("up_rows") + F.sum("down_rows")).first()[0]
    assert sky == study.horizon_cohorts(spark, folder).count()

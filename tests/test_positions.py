"""Completing the Sun table and repairing the Moon table.  All rows are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from skywatts.operators.grid import LABEL
from skywatts.operators.sun import sun_rows
from skywatts.plans import positions
from skywatts.sources import tables
from tests.test_jobs import blob

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
NAN = float("nan")


@pytest.fixture()
def raw(spark):
    """Six buckets of site 1, two of site 2 and one of a site without a place."""
    at = [(1, 5 * k) for k in range(6)] + [(2, 0), (2, 5), (3, 0)]
    return spark.createDataFrame([(s, START, blob(START + m * MINUTE, 1.0)) for s, m in at], "site_id long, received_at timestamp, blob string")


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame([(1, 10.0, 20.0), (2, -30.0, 150.0), (9, 0.0, 0.0)], "site_id long, latitude double, longitude double")


def test_sun_is_where_the_service_saw_it(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = tables.sun_positions(spark, folder).withColumnRenamed("when_recorded", LABEL)
    found = stored.join(sun_rows(stored.select("site_id", LABEL).distinct(), tables.sites(spark, folder)).toDF("site_id", LABEL, "a", "e"), ["site_id", LABEL])
    apart = []
    for r in found.select("azimuth", "elevation", "a", "e").collect():
        a, h, b, g = map(math.radians, r)
        apart.append(math.degrees(math.acos(min(1, math.sin(h) * math.sin(g) + math.cos(h) * math.cos(g) * math.cos(a - b)))))
    apart.sort()
    assert apart[len(apart) * 9 // 10] < 0.7


def test_sun_backfill(spark, raw, sites, tmp_path):
    sun, grid = str(tmp_path / "sun"), str(tmp_path / "grid")
    stored = [(1, START, 1.0, 2.0), (1, START + 6 * MINUTE, 1.0, 2.0), (1, START + 6 * MINUTE, 1.0, 2.0), (2, START + 20 * MINUTE, 1.0, 2.0)]
    positions.create_sun_table(spark.createDataFrame(stored, "site_id long, when_recorded timestamp, azimuth double, elevation double"), sun)
    added = positions.sun_backfill(raw, sites, sun, grid).collect()
    minutes = {(r.site_id, (r.when_recorded.replace(tzinfo=timezone.utc) - START) // MINUTE) for r in added}
    assert minutes == {(1, 10), (1, 15), (1, 20), (1, 25), (2, 0), (2, 5)}
    assert len(added) == 6
    assert positions.sun_backfill(raw, sites, sun, grid, refresh=False).collect() == []
    assert positions.read_sun_table(spark, sun).count() == len(stored) + 6


MOON = "site_id long, when_recorded timestamp, right_ascension double, declination double, altitude double, azimuth double, phase double"
STORED = [
    (1, START, 5.0, 6.0, 0.1, 0.2, 3.0),
    (1, START, 5.0, 6.0, 0.1, 0.2, 3.0),  # repeated
    (1, START, None, None, 0.1, 0.2, 4.0),  # another value at the same label
    (1, START + 6 * MINUTE, None, None, 0.1, 0.2, 3.0),  # off its label
    (1, START + 10 * MINUTE, None, None, NAN, 0.2, 3.0),
    (1, None, None, None, 0.1, 0.2, 3.0),
    (1, None, None, None, 0.1, 0.2, 3.0),
    (7, START + 500 * MINUTE, None, None, 0.1, 0.2, 3.0),  # no such bucket or site
]


def plain(rows, columns=7):
    """Rows with NaN as text, so that they can be counted."""
    return Counter(tuple("nan" if v != v else v for v in tuple(r)[:columns]) for r in rows)


def check_repaired(spark, before, repaired, repairs):
    assert Counter((r.site_id, r.origin) for r in repaired) == {(1, "stored"): 1, (1, "computed"): 5, (2, "computed"): 2, (7, "stored"): 1}
    assert len({(r.site_id, r.when_recorded) for r in repaired}) == len(repaired)
    assert all(r.right_ascension is None and r.phase is not None for r in repaired if r.origin == "computed")
    quarantined = positions.read_quarantine(spark, repairs).collect()
    assert plain(quarantined) + plain([r for r in repaired if r.origin == "stored"]) == before


def test_latest_sun_times_beyond_timestamps(spark):
    from skywatts.operators.weather import with_sun_times

    rows = spark.createDataFrame([(0, 10**17), (None, -(10**17))], "sunrise long, sunset long")
    found = with_sun_times(rows).select(F.unix_seconds("sunrise_tstamp"), F.unix_seconds("sunset_tstamp")).collect()
    assert [tuple(r) for r in found] == [(0, None), (None, None)]

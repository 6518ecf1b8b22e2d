"""Quartiles from stored daily summaries.  All readings but the given tables' are made up for the tests."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from skywatts.operators.readings import production
from skywatts.plans import  summaries
from skywatts.session import scratch_path
from skywatts.sources import tables

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def check(found, watts):
    """Each quartile is one of the values, within the allowed distance of its rank."""
    watts = sorted(watts)
    n = len(watts)
    assert (found.readings, found.min_watts, found.max_watts) == (n, watts[0], watts[-1])
    assert found.mean_watts == pytest.approx(sum(watts) / n)
    for share, value in ((0.25, found.q25), (0.5, found.q50), (0.75, found.q75)):
        first, last = bisect_left(watts, value) + 1, bisect_right(watts, value)
        assert first <= last
        assert first - 1 - 0.01 * n <= share * n <= last + 1 + 0.01 * n


def test_ranks_over_uneven_days(spark):
    rng = np.random.default_rng(4)
    sizes = [1, 2, 3, 5000, 199, 201, 1, 1, 1, 700]
    rows = [(1, START + timedelta(days=d, seconds=k), float(w)) for d, n in enumerate(sizes) for k, w in enumerate(rng.normal(50 * d, 30, n).round(1))]
    rows += [(2, START, 5.0)] * 3 + [(2, START, None), (2, None, 1.0), (3, START, None), (3, START, float("nan"))]
    path = scratch_path(spark, "test-summaries")
    summaries.store_summaries(spark.createDataFrame(rows, "site_id long, when_recorded timestamp, watts double"), path)
    stored = summaries.read_summaries(spark, path)
    for first, last in ((None, None), (0, 2), (3, 3), (4, None), (None, 6), (6, 8)):
        bounds = [None if k is None else date(2024, 1, 1 + k) for k in (first, last)]
        found = {r.site_id: r for r in summaries.watts_quartiles(stored, *bounds).collect()}
        days = range(first or 0, 10 if last is None else last + 1)
        check(found[1], [w for site, t, w in rows if site == 1 and (t - START).days in days])
        assert set(found) == ({1, 2} if 0 in days else {1})
        if 0 in days:
            assert tuple(found[2]) == (2, 3, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0)

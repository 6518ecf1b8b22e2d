"""Drifting clocks.  All readings are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from skywatts.operators.clocks import clock_drift

START = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
SCHEMA = "site_id long, received_at timestamp, when_recorded timestamp, watts double"


def median(values):
    """The smallest of (value, weight) that reaches half of the weight."""
    total, below = sum(w for _, w in values), 0
    for value, weight in sorted(values):
        below += weight
        if 2 * below >= total:
            return value


def test_drift_is_found_despite_late_rows(spark):
    """A clock that gains two seconds a day, with a fifth of the documents hours late."""
    rng, rows = random.Random(2), []
    for day in range(30):
        for _ in range(rng.randint(3, 20)):
            read = START + timedelta(days=day, minutes=rng.randint(-300, 300))
            late = rng.uniform(3600, 90000) if rng.random() < 0.2 else rng.uniform(1, 3)
            rows.append((1, read - timedelta(seconds=2 * day - late), read, None))
    rows += [(1, START, None, 1.0), (2, START, START + timedelta(seconds=5), 1.0), (3, START, None, 1.0)]
    found = {r.site_id: r for r in clock_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {1, 2}
    assert tuple(found[2]) == (2, 1, 1, 5.0, None, 5.0)
    assert found[1].drift_seconds_per_day == pytest.approx(2, abs=0.05)
    assert found[1].ahead_seconds == pytest.approx(56, abs=1.5)

    days = defaultdict(list)
    for site, landed, read, _ in rows:
        if site == 1 and read:
            days[(read - START + timedelta(hours=12)).days].append(((read - landed) / timedelta(microseconds=1) / 1e6, 1))
    values = [(day, median(own), len(own)) for day, own in sorted(days.items())]
    drift = median([((b - a) / (j - i), n * m) for i, a, n in values for j, b, m in values if i < j])
    ahead = median([(a + drift * (values[-1][0] - day), n) for day, a, n in values])
    most = max(a for own in days.values() for a, _ in own)
    assert tuple(found[1]) == (1, sum(n for *_, n in values), 30, pytest.approx(ahead), pytest.approx(drift), pytest.approx(most))

"""Jobs that write tables, run twice, on nothing, and at their bounds.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from skywatts.sources.relational import time_range_predicates

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def blob(time: datetime, watts: float) -> str:
    return '{"production": [{}, {"readingTime": %d, "wNow": %s}], "consumption": []}' % (time.timestamp(), watts)


@pytest.fixture()
def raw(spark):
    """Two sites over three days; one document of day 1 lands on day 3."""
    rows = [(site, START + DAY * d + timedelta(minutes=5 * k), d * 10 + k) for site in (1, 2) for d in range(3) for k in range(4)]
    documents = [(site, t, blob(t, w)) for site, t, w in rows] + [(1, START + DAY * 2.9, blob(START + DAY, 100)), (2, START, "{broken")]
    return spark.createDataFrame(documents, "site_id long, received_at timestamp, blob string")


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame([(1, 10.0, 20.0, "UTC"), (2, -30.0, 150.0, "Australia/Sydney")], "site_id long, latitude double, longitude double, zone string")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_range_predicates_at_single_and_reversed_bounds():
    assert time_range_predicates("t", START, START, 4) == ["t >= TIMESTAMP '2024-01-01 00:00:00.000000' AND t <= TIMESTAMP '2024-01-01 00:00:00.000000'"]
    assert time_range_predicates("t", START + DAY, START, 4) == ["t >= TIMESTAMP '2024-01-02 00:00:00.000000' AND t <= TIMESTAMP '2024-01-01 00:00:00.000000'"]

"""Sketch-based reports stay within their rank tolerance of the exact answers."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from skywatts.operators import cohorts as co
from skywatts.plans import study


def _rank_ok(sorted_vals, value, target_rank, tol):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    if lo == hi:
        return False
    return lo - tol <= target_rank <= hi + tol


def test_describe_sketch_quartiles_are_values_near_the_exact_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = co.with_moon_degrees(study.astronomy_rows(spark, folder)).collect()
    approx = study.describe_astronomy_approx(spark, folder).collect()
    exact = {(r.site_id, r.column_name): r for r in study.describe_astronomy(spark, folder).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        vals = sorted(v for v in (getattr(x, r.column_name) for x in rows if x.site_id == r.site_id)
                      if v is not None and not math.isnan(v))
        e = exact[(r.site_id, r.column_name)]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        n = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            if n == 0:
                assert q is None
            else:
                assert _rank_ok(vals, q, p * n, 0.01 * n + 1)


def test_sketch_median_and_top_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    c = study.midnight_cohorts(spark, folder).collect()
    for r in study.cohort_medians_approx(spark, folder).collect():
        vals = sorted(x.watts for x in c if x.site_id == r.site_id and x.cohort == r.cohort and x.watts is not None)
        if vals:
            assert _rank_ok(vals, r.median_watts, len(vals) / 2, 0.01 * len(vals) + 1)
    approx = study.top_percent_up_approx(spark, folder).collect()
    exact = study.top_percent_up(spark, folder).collect()
    for site in {x.site_id for x in c}:
        up = sorted((x.watts for x in c if x.site_id == site and x.cohort == "up" and x.watts is not None), reverse=True)
        n = len(up)
        got = [x for x in approx if x.site_id == site]
        if not got:
            continue
        v = min(x.watts for x in got)
        rank_from_top = up.index(v) + 1
        assert abs(rank_from_top - n // 100) <= 0.001 * n + 1
        ties = sum(1 for w in up if w == v)
        assert abs(len(got) - len([x for x in exact if x.site_id == site])) <= 0.001 * n + 1 + ties

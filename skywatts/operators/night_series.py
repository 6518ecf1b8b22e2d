"""Each site's midnight production as a series of nights: waves in it, and shifts of its level.

A night is a site's local time from 23:00 to 00:59, named by the date of its 23:00, and counts with its mean watts.
A site's series has one value a night, so one task can hold it whatever the site sends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.functions.timegrid import local_hour
from skywatts.operators.cohorts import MIDNIGHT_HOURS, clean
from skywatts.operators.grid import LABEL
from skywatts.operators.nights import night

#: Periods that are searched, in days.
PERIODS = np.arange(3, 60.5, 0.5)
#: A wave can't be told from fewer nights.
WAVE_NIGHTS = 4
#: The shortest time between two shifts, in nights.
STEADY_NIGHTS = 7
#: What a further shift must explain, in variances of a night times the logarithm of the number of nights.
SHIFT_PENALTY = 3
#: The median distance of two values with a normal distribution, in standard deviations.
MEDIAN_DISTANCE = 0.954


def nightly_watts(grid: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean midnight ``watts`` per site and ``night``, which is a number of days since 1970."""
    rows = grid.join(sites.select("site_id", "zone"), "site_id").withColumn("watts", clean("watts"))
    rows = rows.where(F.col("watts").isNotNull() & local_hour(LABEL, "zone").isin(*MIDNIGHT_HOURS))
    return rows.groupBy("site_id", (F.unix_date(night(LABEL, "zone")) - 1).alias("night")).agg(F.avg("watts").alias("watts"))


def _waves(nights: pd.DataFrame) -> pd.DataFrame:
    """For each period, how well a constant and a wave of this period fit the nights."""
    days, watts = nights["night"].to_numpy(), nights["watts"].to_numpy()
    if len(days) < WAVE_NIGHTS or np.ptp(watts) <= 1e-12 * np.abs(watts).max():
        return pd.DataFrame()
    periods = PERIODS[PERIODS <= np.ptp(days)]
    angles = 2 * np.pi * (days - days.min()) / periods[:, None]
    waves = np.stack([np.cos(angles), np.sin(angles)], axis=2)
    waves -= waves.mean(axis=1, keepdims=True)
    watts = watts - watts.mean()
    axes, sizes, turn = np.linalg.svd(waves, full_matrices=False)
    along = watts @ axes
    # Nights that only see the wave at places on one line don't determine it.
    known = sizes[:, 1] > 1e-9 * np.sqrt(len(days))
    power = np.minimum((along**2).sum(axis=1) / (watts @ watts), 1)
    parts = np.einsum("pk,pkc->pc", along / np.where(known[:, None], sizes, 1), turn)
    found = {"power": power, "amplitude_watts": np.hypot(*parts.T), "p": (1 - power) ** ((len(days) - 3) / 2)}
    found = {name: np.where(known, values, np.nan) for name, values in found.items()}
    return pd.DataFrame({"site_id": nights["site_id"].iloc[0], "period_days": periods, "nights": len(days), **found})


def periodogram(nights: DataFrame) -> DataFrame:
    """Per site and period, the share ``power`` of the nights' variance that a wave of this period explains.

    The wave and a constant are fitted by least squares, so missing nights needn't be filled.  ``p`` is the chance that noise
    does as well at this one period.  Periods longer than the series are left out, and so are sites with fewer than 4 nights or equal
    ones.  ``power``, ``amplitude_watts`` and ``p`` are NULL where the nights don't determine the wave.
    """
    schema = "site_id long, period_days double, nights long, power double, amplitude_watts double, p double"
    found = nights.groupBy("site_id").applyInPandas(_waves, schema)
    return found.withColumns({name: clean(name) for name in ("power", "amplitude_watts", "p")})


def _steady_periods(watts: np.ndarray) -> tuple[int, ...]:
    """Where each period of one level begins, by the cheapest cuts of the series.

    The best cuts up to each night follow from those up to earlier ones.  Fewer cuts and then earlier ones
    win between equal costs.
    """
    n = len(watts)
    if n < 2 * STEADY_NIGHTS:
        return (0,)
    penalty = SHIFT_PENALTY * (np.median(np.abs(np.diff(watts))) / MEDIAN_DISTANCE) ** 2 * np.log(n)
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    begins: list[tuple[int, ...]] = [()] * (n + 1)
    mean, squares = np.zeros(n), np.zeros(n)
    for end in range(1, n + 1):
        # Means and summed squares of all periods that end here, from those that ended a night before.
        size = np.arange(end, 0, -1)
        step = watts[end - 1] - mean[:end]
        mean[:end] += step / size
        squares[:end] += step * (watts[end - 1] - mean[:end])
        if end < STEADY_NIGHTS:
            continue
        last = end - STEADY_NIGHTS + 1
        total = cost[:last] + penalty + squares[:last]
        best = np.flatnonzero(total <= total.min() + 1e-9)
        first = min(best.tolist(), key=lambda k: (len(begins[k]), (*begins[k], k)))
        cost[end], begins[end] = total[first], (*begins[first], first)
    return begins[n]


def _levels(nights: pd.DataFrame) -> pd.DataFrame:
    nights = nights.sort_values("night")
    days, watts = nights["night"].to_numpy(), nights["watts"].to_numpy()
    begins = np.array(_steady_periods(watts))
    sizes = np.diff([*begins, len(days)])
    means = np.add.reduceat(watts, begins) / sizes
    return pd.DataFrame(
        {
            "site_id": nights["site_id"].iloc[0],
            "first": days[begins],
            "last": days[begins + sizes - 1],
            "nights": sizes,
            "mean_watts": means,
            "shift_watts": np.diff(means, prepend=np.nan),
        }
    )


def baselines(nights: DataFrame) -> DataFrame:
    """Per site, the periods in which midnight production keeps one level, and by how much it shifts between them.

    The cuts are those with the lowest sum of squared distances from each period's mean and of a penalty for each cut, which
    grows with the usual change from night to night.  A period has at least 7 nights; sites with fewer than 14 have one.
    """
    nights = nights.withColumn("watts", F.round("watts", 9))
    schema = "site_id long, first int, last int, nights long, mean_watts double, shift_watts double"
    found = nights.groupBy("site_id").applyInPandas(_levels, schema)
    dates = [F.date_from_unix_date(name).alias(f"{name}_night") for name in ("first", "last")]
    return found.select("site_id", *dates, "nights", "mean_watts", clean("shift_watts").alias("shift_watts"))

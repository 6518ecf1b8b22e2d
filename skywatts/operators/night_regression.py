"""Least squares on midnight readings, with errors that allow for readings of one night being alike.

Each night is first reduced to its means and products of all pairs of columns, on the executors that hold its rows.
The fit and its errors follow from these alone, so a site's rows never come together.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.operators.cohorts import clean
from skywatts.operators.grid import LABEL
from skywatts.operators.nights import night

#: Terms count as collinear below this eigenvalue of their correlations.
COLLINEAR = 1e-12


def _night_products(nights: pd.DataFrame, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The site's means, and each night's summed products of (1, terms, watts) about these means."""
    n, means = nights["n"].to_numpy(float), np.stack(nights["means"])
    spreads = np.zeros((len(n), terms + 1, terms + 1))
    for k, (i, j) in enumerate(combinations_with_replacement(range(terms + 1), 2)):
        spreads[:, i, j] = spreads[:, j, i] = np.stack(nights["spreads"])[:, k]
    centre = n @ means / n.sum()
    off = means - centre
    products = np.empty((len(n), terms + 2, terms + 2))
    products[:, 0, 0] = n
    products[:, 0, 1:] = products[:, 1:, 0] = n[:, None] * off
    products[:, 1:, 1:] = n[:, None, None] * (spreads + off[:, :, None] * off[:, None, :])
    return centre, products


def _site_fit(terms: list[str]):
    def fit(nights: pd.DataFrame) -> pd.DataFrame:
        centre, products = _night_products(nights, len(terms))
        varies = np.stack(nights["lows"]).min(axis=0) < np.stack(nights["highs"]).max(axis=0)
        used = np.array([0, *(np.flatnonzero(varies) + 1)])
        total = products.sum(axis=0)
        size = np.sqrt(total.diagonal()[used])
        scaled = total[np.ix_(used, used)] / np.outer(size, size)
        coefficients, errors = np.full((2, len(terms) + 1), np.nan)
        if len(nights) > len(used) and np.linalg.eigvalsh(scaled).min() > COLLINEAR:
            inverse = np.linalg.inv(scaled) / np.outer(size, size)
            slopes = inverse @ total[used, -1]
            residual = products[:, used, -1] - products[:, used][:, :, used] @ slopes
            # The intercept is that of the columns themselves, not of their distances from the means.
            shift = np.eye(len(used))
            shift[0, 1:] = -centre[used[1:] - 1]
            spread = residual @ (shift @ inverse).T
            coefficients[used], errors[used] = shift @ slopes, np.sqrt((spread**2).sum(axis=0))
            coefficients[0] += centre[-1]
        return pd.DataFrame(
            {
                "site_id": nights["site_id"].iloc[0],
                "term": ["intercept", *terms],
                "rows": nights["n"].sum(),
                "nights": len(nights),
                "coefficient": coefficients,
                "std_error": errors,
            }
        )

    return fit


def regression(rows: DataFrame, sites: DataFrame, terms: list[str]) -> DataFrame:
    """Per site, the least-squares fit of ``watts`` on an intercept and all ``terms`` together, one row for each.

    Rows with a missing or infinite value are left out.  ``std_error`` takes nights as independent, not their rows.
    A term that is constant at a site is left out there and has NULLs.  All have NULLs if
    the others are collinear or there are no more nights than coefficients.
    """
    columns = [*terms, "watts"]
    for name in columns:
        rows = rows.where(F.abs(name) < float("inf"))
    rows = rows.join(sites.select("site_id", "zone"), "site_id")
    nights = rows.groupBy("site_id", night(LABEL, "zone").alias("night")).agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))).alias("spreads"),
        F.array(*(F.min(c) for c in terms)).alias("lows"),
        F.array(*(F.max(c) for c in terms)).alias("highs"),
    )
    schema = "site_id long, term string, rows long, nights long, coefficient double, std_error double"
    fitted = nights.groupBy("site_id").applyInPandas(_site_fit(terms), schema)
    return fitted.withColumns({name: clean(name) for name in ("coefficient", "std_error")})

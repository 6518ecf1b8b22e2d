"""Reading position tables from a relational database over JDBC.

The read is split on ``when_recorded`` into equal time ranges, one Spark
partition (and one database query) each, so a long history loads in
parallel.  Each row falls in exactly one range: all ranges are half-open
except the last, which includes ``hi``.  Rows with a NULL time match no range.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def time_range_predicates(column: str, lo: datetime, hi: datetime, ranges: int) -> list[str]:
    """WHERE clauses covering [lo, hi] in ``ranges`` disjoint time slices (UTC literals)."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if lo >= hi:  # no time or a single one; no row is in a range that ends before it begins
        ranges = 1
    lo_u, hi_u = lo.astimezone(timezone.utc), hi.astimezone(timezone.utc)
    step = (hi_u - lo_u) / ranges
    edges = [lo_u + step * i for i in range(ranges)] + [hi_u]

    def lit(t: datetime) -> str:
        return "TIMESTAMP '" + t.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"

    out = []
    for i in range(ranges):
        upper = "<=" if i == ranges - 1 else "<"
        out.append(f"{column} >= {lit(edges[i])} AND {column} {upper} {lit(edges[i + 1])}")
    return out


def read_positions_by_range(
    spark: SparkSession,
    url: str,
    table: str,
    lo: datetime,
    hi: datetime,
    ranges: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Every row of ``table`` with lo <= when_recorded <= hi, read in ``ranges`` parallel slices."""
    preds = time_range_predicates("when_recorded", lo, hi, ranges)
    return spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))

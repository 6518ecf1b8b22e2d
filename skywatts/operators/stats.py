"""Statistics of the midnight study, per site (and per cohort or subset).

Everything is an aggregate keyed by site.  After gridding, a site holds at
most one row per five-minute bucket (times the few repeated position rows),
so a site's group is bounded by the length of the time span, not by how many
readings it sends; per-site windows and exact percentiles stay small even
for the busiest site.  Only the p-values of the two tests leave the JVM, in a
pandas UDF over one row per site.

Values are cleaned first: NaN becomes NULL, and NULLs are skipped.  Where
ranks, ties or bin edges depend on equality, watts are rounded to 9 decimals
so that means differing only in the last bit compare equal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatts.functions.distributions import normal_p, student_t_p
from skywatts.operators.cohorts import clean

ROUND_DIGITS = 9
APPROX_ACCURACY = 10000
DESCRIBE_STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def rounded(c: Column | str) -> Column:
    return F.round(clean(c), ROUND_DIGITS)


def describe(
    df: DataFrame, columns: list[str], keys: list[str] | None = None, approx: bool = False
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per key and column.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 10
    give 1.75, 2.5 and 4.75); with ``approx`` they come from a quantile
    sketch whose rank error is at most n / 10000.  All columns are summarized
    in one aggregation and only then unpivoted, so the input is read and
    shuffled once.
    """
    keys = keys or ["site_id"]
    aggs = []
    for i, c in enumerate(columns):
        v = clean(c)
        q = (
            F.percentile_approx(v, [0.25, 0.5, 0.75], APPROX_ACCURACY)
            if approx
            else F.percentile(v, [0.25, 0.5, 0.75])
        )
        aggs += [
            F.count(v).alias(f"_{i}_count"),
            F.avg(v).alias(f"_{i}_mean"),
            F.stddev_samp(v).alias(f"_{i}_std"),
            F.min(v).alias(f"_{i}_min"),
            q.alias(f"_{i}_q"),
            F.max(v).alias(f"_{i}_max"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_{i}_count").alias("count"),
                F.col(f"_{i}_mean").alias("mean"),
                F.col(f"_{i}_std").alias("std"),
                F.col(f"_{i}_min").alias("min"),
                F.col(f"_{i}_q")[0].cast("double").alias("q25"),
                F.col(f"_{i}_q")[1].cast("double").alias("q50"),
                F.col(f"_{i}_q")[2].cast("double").alias("q75"),
                F.col(f"_{i}_max").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*keys, F.inline(rows))


def cohort_centres(cohorts: DataFrame, approx: bool = False) -> DataFrame:
    """Rows, mean and median of watts per site and cohort.

    The median is exact (mean of the middle two for an even count) or, with
    ``approx``, a sketch value whose rank is within n / 10000 of the middle.
    """
    w = clean("watts")
    med = F.percentile_approx(w, 0.5, APPROX_ACCURACY) if approx else F.median(w)
    return cohorts.groupBy("site_id", "cohort").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(w).alias("mean_watts"),
        med.cast("double").alias("median_watts"),
    )


def mean_by_horizon(flagged: DataFrame) -> DataFrame:
    """Mean watts per site with the Moon below versus not below the horizon."""
    return flagged.groupBy("site_id", "moon_below_horizon").agg(F.avg(clean("watts")).alias("watts"))


def moon_impact(cohorts: DataFrame) -> DataFrame:
    """Mean watts with the Moon up minus mean watts with the Moon down, per site."""
    w = clean("watts")
    up = F.avg(F.when(F.col("cohort") == "up", w))
    down = F.avg(F.when(F.col("cohort") == "down", w))
    return cohorts.groupBy("site_id").agg((up - down).alias("moon_impact"))


def correlations(
    df: DataFrame, columns: list[str], subset_col: str | None = None, target: str = "watts"
) -> DataFrame:
    """Pearson r of ``target`` with each column over pairwise non-NULL rows.

    One row per site (and subset) and column, with ``pairs``.  r is NULL
    with fewer than two pairs or when either side is constant; constancy is
    tested with min and max, which are exact, rather than with a variance
    that can come out a rounding error above zero.
    """
    keys = ["site_id"] + ([subset_col] if subset_col else [])
    y = clean(target)
    aggs = []
    for i, c in enumerate(columns):
        x = clean(c)
        both = x.isNotNull() & y.isNotNull()
        xb, yb = F.when(both, x), F.when(both, y)
        aggs += [
            F.count(F.when(both, 1)).alias(f"_{i}_n"),
            F.regr_sxy(yb, xb).alias(f"_{i}_sxy"),
            F.regr_sxx(yb, xb).alias(f"_{i}_sxx"),
            F.regr_syy(yb, xb).alias(f"_{i}_syy"),
            (F.min(xb) < F.max(xb)).alias(f"_{i}_xv"),
            (F.min(yb) < F.max(yb)).alias(f"_{i}_yv"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)

    def r(i: int) -> Column:
        ok = (F.col(f"_{i}_n") >= 2) & F.col(f"_{i}_xv") & F.col(f"_{i}_yv")
        raw = F.try_divide(F.col(f"_{i}_sxy"), F.sqrt(F.col(f"_{i}_sxx") * F.col(f"_{i}_syy")))
        return F.when(ok, F.greatest(F.least(raw, F.lit(1.0)), F.lit(-1.0)))

    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}_n").alias("pairs"), r(i).alias("r"))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*keys, F.inline(rows))


def _cohort_moments(cohorts: DataFrame) -> DataFrame:
    w = clean("watts")
    down = F.col("cohort") == "down"
    up = ~down
    return cohorts.groupBy("site_id").agg(
        F.count(F.when(down, w)).alias("n1"),
        F.count(F.when(up, w)).alias("n2"),
        F.avg(F.when(down, w)).alias("m1"),
        F.avg(F.when(up, w)).alias("m2"),
        F.var_samp(F.when(down, w)).alias("v1"),
        F.var_samp(F.when(up, w)).alias("v2"),
        (F.min(F.when(down, w)) == F.max(F.when(down, w))).alias("c1"),
        (F.min(F.when(up, w)) == F.max(F.when(up, w))).alias("c2"),
    )


def t_test(cohorts: DataFrame) -> DataFrame:
    """Two-sample t-test with pooled variance, sample 1 Moon down, sample 2 Moon up.

    t, df and p are NULL if a sample is empty or df < 1; t and p are NULL if
    the pooled variance is zero.  p is two-sided from Student's t.
    """
    m = _cohort_moments(cohorts)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    dof = F.col("n1") + F.col("n2") - 2
    valid = (F.col("n1") > 0) & (F.col("n2") > 0) & (dof >= 1)
    ss = (n1 - 1) * F.coalesce(F.col("v1"), F.lit(0.0)) + (n2 - 1) * F.coalesce(F.col("v2"), F.lit(0.0))
    zero_var = F.coalesce(F.col("c1"), F.lit(True)) & F.coalesce(F.col("c2"), F.lit(True))
    sp2 = F.try_divide(ss, dof.cast("double"))
    t = F.when(valid & ~zero_var, (F.col("m1") - F.col("m2")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    out = m.select(
        "site_id", "n1", "n2", t.alias("t"), F.when(valid, dof).cast("bigint").alias("df")
    )
    return out.withColumn("p", F.when(F.col("t").isNotNull(), student_t_p(F.col("t"), F.col("df").cast("double"))))


def mann_whitney(cohorts: DataFrame) -> DataFrame:
    """Mann-Whitney rank-sum test, sample 1 Moon down, two-sided, tie and continuity corrected.

    Values are counted per site and distinct rounded watts; a running sum
    over each site's distinct values gives mid-ranks, so only distinct values
    are ever sorted.  u is the statistic of sample 1.
    """
    v = rounded("watts")
    down = F.col("cohort") == "down"
    counts = (
        cohorts.where(v.isNotNull())
        .groupBy("site_id", v.alias("v"))
        .agg(F.count(F.when(down, 1)).alias("c1"), F.count(F.when(~down, 1)).alias("c2"))
        .withColumn("t", (F.col("c1") + F.col("c2")).cast("double"))
    )
    running = Window.partitionBy("site_id").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("mid_rank", F.sum("t").over(running) - (F.col("t") - 1.0) / 2.0)
    sums = ranked.groupBy("site_id").agg(
        F.sum(F.col("c1") * F.col("mid_rank")).alias("r1"),
        F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")).alias("ties"),
    )
    sizes = cohorts.groupBy("site_id").agg(
        F.count(F.when(down, clean("watts"))).alias("n1"), F.count(F.when(~down, clean("watts"))).alias("n2")
    )
    j = sizes.join(sums, "site_id", "left")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    valid = (F.col("n1") > 0) & (F.col("n2") > 0)
    u = F.when(valid, F.col("r1") - n1 * (n1 + 1.0) / 2.0)
    sigma2 = n1 * n2 / 12.0 * (n + 1.0 - F.try_divide(F.col("ties"), n * (n - 1.0)))
    z = F.when(valid & (sigma2 > 0), (F.abs(u - n1 * n2 / 2.0) - 0.5) / F.sqrt(sigma2))
    out = j.select("site_id", "n1", "n2", u.alias("u"), z.alias("z"))
    return out.withColumn("p", F.when(F.col("z").isNotNull(), normal_p(F.col("z"))))


def histogram(df: DataFrame, column: str = "watts", bins: int = 100) -> DataFrame:
    """Equal-width histogram per site from the minimum to the maximum of the rounded values.

    If min equals max the range is widened by 0.5 on each side.  Bin i covers
    [lo + (i-1) w, lo + i w) and the last bin also holds the maximum.  Empty
    bins are listed with n = 0, so counts sum to the number of values.
    """
    vals = df.select("site_id", rounded(column).alias("v")).where(F.col("v").isNotNull())
    rng = (
        vals.groupBy("site_id")
        .agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
        .select(
            "site_id",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
            F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        )
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    )

    def edge(i: Column) -> Column:
        return F.col("_lo") + (i - 1) * F.col("_w")

    guess = F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    binned = vals.join(rng, "site_id").withColumn("_g", F.greatest(guess, F.lit(1)))
    fixed = (
        F.when((F.col("_g") > 1) & (F.col("v") < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins) & (F.col("v") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = binned.groupBy("site_id", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    every = rng.select("site_id", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return every.join(counts, ["site_id", "bin"], "left").select(
        "site_id",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def density(cohorts: DataFrame, column: str = "watts", points: int = 200) -> DataFrame:
    """Gaussian kernel density per site and cohort at ``points`` evenly spaced x.

    Bandwidth h = sample deviation * n^(-1/5); x runs from min - 3h to
    max + 3h.  Equal values are grouped first, and each distinct value then
    contributes to every point: a fixed fan-out of ``points`` rows per
    distinct value, summed per point with partial aggregation.  Cohorts with
    fewer than two values or no spread give no rows.
    """
    keys = ["site_id", "cohort"]
    v = clean(column)
    base = cohorts.where(v.isNotNull()).select(*keys, v.alias("v"))
    stats = (
        base.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("v").alias("_s"),
            F.min("v").alias("_min"),
            F.max("v").alias("_max"),
        )
        .where((F.col("_n") >= 2) & (F.col("_min") < F.col("_max")))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
        .withColumn("_x0", F.col("_min") - 3 * F.col("_h"))
        .withColumn("_dx", (F.col("_max") - F.col("_min") + 6 * F.col("_h")) / (points - 1))
    )
    distinct_vals = base.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    spread = distinct_vals.join(stats, keys, "inner").select(
        *keys, "v", "_c", "_n", "_h", "_x0", "_dx", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    )
    x = F.col("_x0") + (F.col("point") - 1) * F.col("_dx")
    kernel = F.col("_c") * F.exp(-0.5 * F.pow((x - F.col("v")) / F.col("_h"), 2))
    summed = spread.groupBy(*keys, "point").agg(
        F.sum(kernel).alias("_k"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first("_x0").alias("_x0"), F.first("_dx").alias("_dx"),
    )
    return summed.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        (F.col("_x0") + (F.col("point") - 1) * F.col("_dx")).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def subset_tags(subsets: dict[str, Column]) -> Column:
    """Array of the names of the subsets a row belongs to, for a one-pass explode."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in subsets.items()]), lambda s: s.isNotNull())


def cells(
    df: DataFrame,
    x: Column,
    dx: float,
    y: Column,
    dy: float,
    subsets: dict[str, Column] | None = None,
    value: Column | None = None,
    value_name: str = "mean_watts",
) -> DataFrame:
    """Counts (and optionally a mean) per site, subset and (x, y) cell.

    Cells start at floor(x / dx) * dx and floor(y / dy) * dy; rows with NULL
    or NaN x or y are skipped.  A row in several subsets is counted in each,
    from a single pass over the input.
    """
    xs, ys = clean(x), clean(y)
    cols = ["site_id"]
    work = df.select(
        "site_id",
        (F.floor(xs / dx) * dx).cast("double").alias("x_lo"),
        (F.floor(ys / dy) * dy).cast("double").alias("y_lo"),
        *([clean(value).alias("_val")] if value is not None else []),
        *([F.explode(subset_tags(subsets)).alias("subset")] if subsets else []),
    ).where(F.col("x_lo").isNotNull() & F.col("y_lo").isNotNull())
    if subsets:
        cols.append("subset")
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.avg("_val").alias(value_name))
    return work.groupBy(*cols, "x_lo", "y_lo").agg(*aggs)


def top_percent(target: DataFrame, k_source: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``target`` whose rounded watts are among its k largest, k = floor(n / 100) of ``k_source``.

    The k largest values form a list with repeats; every row whose rounded
    watts equal a value in the list is returned, so ties at the k-th value
    are all kept.  That is every row at or above the k-th largest value,
    which a running count over each site's distinct values finds without
    sorting rows.  k = 0 gives no rows.
    """
    ks = k_source.groupBy("site_id").agg(F.floor(F.count(F.lit(1)) / 100).cast("bigint").alias("_k"))
    vals = target.select("site_id", rounded("watts").alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("site_id", "v").agg(F.count(F.lit(1)).alias("_c"))
    from_top = Window.partitionBy("site_id").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum("_c").over(from_top)).join(ks, "site_id", "inner").where(F.col("_k") >= 1)
    thresholds = ranked.groupBy("site_id").agg(
        F.coalesce(F.max(F.when(F.col("_cum") >= F.col("_k"), F.col("v"))), F.min("v")).alias("_threshold")
    )
    return (
        target.join(thresholds, "site_id", "inner")
        .where(rounded("watts") >= F.col("_threshold"))
        .select(*columns)
    )


def top_percent_approx(target: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``target`` at or above a sketch estimate of its 99th percentile of watts.

    The 0.99 quantile of n values sits at rank floor(n / 100) + 1 from the
    top; the sketch adds at most n / 10000 ranks of error.
    """
    w = clean("watts")
    thresholds = target.groupBy("site_id").agg(F.percentile_approx(w, 0.99, APPROX_ACCURACY).alias("_threshold"))
    return (
        target.join(thresholds.where(F.col("_threshold").isNotNull()), "site_id", "inner")
        .where(w >= F.col("_threshold"))
        .select(*columns)
    )


def sample_rows(df: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, reproducible for a seed.

    Each row's key is a seeded hash of its content, so every row is equally
    likely and the draw does not depend on partitioning or shuffle order.
    ``limit`` after ``orderBy`` keeps only n rows per partition before the
    final merge.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *df.columns).limit(n)

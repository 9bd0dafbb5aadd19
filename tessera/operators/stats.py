"""Descriptive statistics as single-pass aggregates.

Wide tables are turned long (``column``, ``value``) so one grouped
aggregate profiles every column; partial aggregation runs map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column, value) with one row per input row and column; value as double."""
    return df.select(
        *keep,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("_kv"),
    ).select(*keep, "_kv.column", "_kv.value")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample SD, min, linear-interpolated quartiles and max per column.

    Quartiles are exact, interpolated at (n-1)p of the sorted non-null
    values, from the bucketed selection of ``exact_quantiles`` (no column's
    values are held in one task); SD is NULL below two values.
    """
    from tessera.operators.quantiles import exact_quantiles

    long = to_long(df, cols).where(F.col("value").isNotNull())
    agg = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    full = names.join(agg, "column", "left").join(q, "column", "left")
    # A global sort would compute the quartiles twice, first to sample its ranges.
    return full.repartition(1).sortWithinPartitions("_i").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL or NaN values per column, in one aggregate pass."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    wide = df.agg(*[missing(c).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("missing")) for c in cols
    ])).alias("_m")).select("_m.column", "_m.missing")


def grouped_moments(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Mean and sample SD per column, overall (grp 'all') and per value of ``by``.

    One rollup aggregate gives both levels.
    """
    long = to_long(df, cols, keep=[by])
    agg = long.rollup("column", by).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("_n"),
        F.grouping(by).alias("_g"),
    ).where(F.col("column").isNotNull())
    return agg.select(
        "column",
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(by).cast("string")).alias("grp"),
        "mean",
        F.when(F.col("_n") >= 2, F.col("std")).alias("std"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair of ``cols``.

    Each partition sums, for every pair, the count and the co-moments over
    rows where both values are present (one matrix product per Arrow
    batch); the per-pair partials are then summed by a grouped aggregate.
    Values are shifted by approximate means first to keep the sums well
    conditioned. The correlation is NULL when either side is constant over
    the shared rows or fewer than two rows are shared.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = np.array([float(means[c]) if means[c] is not None else 0.0 for c in cols])
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
    ii, jj = ii.ravel(), jj.ravel()

    def partials(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift
            m = ~np.isnan(x)
            mf = m.astype("float64")
            x0 = np.where(m, x, 0.0)
            n += mf.T @ mf
            sa += x0.T @ mf
            saa += (x0 * x0).T @ mf
            sab += x0.T @ x0
        yield pd.DataFrame({
            "i": ii, "j": jj, "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(), "sab": sab.ravel(),
        })

    schema = "i long, j long, n double, sa double, saa double, sab double"
    sums = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(partials, schema)
    pair = sums.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "saa", "sab")])
    mirror = pair.select(F.col("j").alias("i"), F.col("i").alias("j"),
                         F.col("sa").alias("sb"), F.col("saa").alias("sbb"))
    both = pair.join(mirror, ["i", "j"])
    n, sa, sb, saa, sbb, sab = (F.col(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab"))
    vxx = n * saa - sa * sa
    vyy = n * sbb - sb * sb
    cxy = n * sab - sa * sb
    # A constant column has a variance of rounding errors only.
    ok = (n >= 2) & (vxx > 1e-12 * n * saa) & (vyy > 1e-12 * n * sbb)
    r = F.when(F.col("i") == F.col("j"), F.when(ok, F.lit(1.0))).otherwise(
        F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(vxx * vyy))))
    )
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(
        F.element_at(names, (F.col("i") + 1).cast("int")).alias("col_a"),
        F.element_at(names, (F.col("j") + 1).cast("int")).alias("col_b"),
        r.alias("corr"),
    )


def top_correlated(matrix: DataFrame, target: str, k: int = 10, absolute: bool = False) -> DataFrame:
    """The target and the ``k`` columns most correlated with it, with their sub-matrix.

    Ranking is by signed correlation unless ``absolute``; the target comes
    first, NULL correlations last, ties by name.
    """
    with_target = matrix.where(F.col("col_b") == target).select(
        F.col("col_a").alias("name"), F.col("corr").alias("_c")
    )
    score = F.abs("_c") if absolute else F.col("_c")
    # One row per column of the matrix: the ordering window sees the column list only.
    ranked = with_target.withColumn(
        "rank_a",
        F.row_number().over(Window.orderBy(
            (F.col("name") != target).cast("int"), score.desc_nulls_last(), F.col("name")
        )).cast("int"),
    ).where(F.col("rank_a") <= k + 1)
    keep_a = ranked.select(F.col("name").alias("col_a"), "rank_a")
    keep_b = ranked.select(F.col("name").alias("col_b"))
    return matrix.join(F.broadcast(keep_a), "col_a").join(F.broadcast(keep_b), "col_b").select(
        "col_a", "col_b", "rank_a", "corr"
    )


def fixed_histogram(df: DataFrame, col: str, lower: float, upper: float, bins: int) -> DataFrame:
    """Counts in ``bins`` equal right-closed bins over [lower, upper]; the first holds ``lower``.

    Values outside the range are not counted; empty bins give 0.
    """
    width = (upper - lower) / bins
    x = F.col(col)
    inside = x.isNotNull() & (x >= lower) & (x <= upper)
    idx = F.greatest(F.ceil((x - F.lit(lower)) / F.lit(width)), F.lit(1)).cast("int")
    counts = df.where(inside).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("films"))
    spark = df.sparkSession
    edges = spark.createDataFrame(
        [(b, lower + (b - 1) * width, lower + b * width) for b in range(1, bins + 1)],
        "bin int, lower double, upper double",
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("films", F.lit(0)).cast("bigint").alias("films")
    )


def pretty_width(lo: float, hi: float, hint: int) -> float:
    """Smallest 1, 2 or 5 times a power of ten giving at most ``hint`` bins over [lo, hi]."""
    if lo == hi:
        span = abs(lo) if lo != 0 else 1.0
        return 10.0 ** math.floor(math.log10(span))
    e = math.floor(math.log10((hi - lo) / hint)) - 1
    while True:
        for m in (1, 2, 5):
            w = m * 10.0 ** e
            n = math.ceil(round(hi / w, 9)) - math.floor(round(lo / w, 9))
            if n <= hint:
                return w
        e += 1


def density_histogram(df: DataFrame, col: str, hint: int = 6) -> DataFrame:
    """Density histogram with round-number edges from a bin-count hint.

    The range is one small aggregate; bins are right-closed and the first
    also holds its left edge; density = count / (n * width).
    """
    x = F.col(col)
    stats = df.where(x.isNotNull()).agg(F.min(x), F.max(x), F.count(x)).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], "lower double, upper double, films bigint, density double")
    w = pretty_width(float(lo), float(hi), hint)
    start = math.floor(round(lo / w, 9))
    stop = max(math.ceil(round(hi / w, 9)), start + 1)
    edges = [(round((start + i) * w, 10), round((start + i + 1) * w, 10)) for i in range(stop - start)]
    first_lower = edges[0][0]
    idx = F.greatest(F.ceil(F.round((x - F.lit(first_lower)) / F.lit(w), 9)), F.lit(1)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("_b")).agg(F.count(F.lit(1)).alias("films"))
    bins = spark.createDataFrame(
        [(i + 1, a, b) for i, (a, b) in enumerate(edges)], "_b int, lower double, upper double"
    )
    return bins.join(counts, "_b", "left").select(
        "lower", "upper", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
        (F.coalesce("films", F.lit(0)) / F.lit(n * w)).alias("density"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles read at 1-based position np + 0.5 (clamped, interpolated), whiskers, outliers.

    Quartiles come from the exact bucketed selection (no group is ranked in
    one window); whiskers are the least and greatest values within 1.5 IQR
    of the quartiles and outliers counts the values outside, as one
    conditional aggregate over the rows joined to their group's fences.
    """
    from tessera.operators.quantiles import box_plot_position, exact_quantiles

    x = F.col(value)
    rows = df.where(x.isNotNull()).select(by, x.alias("x"))
    q = exact_quantiles(rows, [by], "x", [0.25, 0.5, 0.75], position=box_plot_position).groupBy(by).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    joined = rows.join(fences, by)
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    return joined.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    ).select(by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")

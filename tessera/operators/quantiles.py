"""Exact quantiles without holding a group's values in one task.

Values are selected by their bits: doubles become integers of the same order,
and counts by the highest bits that differ in a group say which of its parts
holds each wanted rank. Only those parts go on to the next bits, until one value
is left or they are small enough to sort. The parts follow from the bits alone,
so every run finds the same values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.functions.hashing import row_key
from tessera.session import shared_root


@F.pandas_udf(LongType())
def ordered_bits(x: pd.Series) -> pd.Series:
    """Integers in the order of the doubles; 0.0 and -0.0 are one value, and NaN comes last."""
    values = x.to_numpy(np.float64) + 0.0
    values[np.isnan(values)] = np.nan
    bits = values.view(np.int64)
    return pd.Series(bits ^ ((bits >> 63) & np.int64(2**63 - 1)))


def _select_ranks(x: DataFrame, ranks: DataFrame, max_sort: int, bits: int) -> DataFrame:
    """The values at 0-based ranks ``_r`` of each group: (_g, _r, _v).

    ``x`` has ``_g``, ``_x`` and the ordered bits ``_k``. A part of a group are
    its rows with the same ``_p``, the bits above some place.
    """
    part, found = ["_g", "_p"], []
    parts = x.withColumn("_p", F.lit(0).cast("bigint"))
    wanted = ranks.select("_g", F.lit(0).cast("bigint").alias("_p"), F.col("_r").alias("_in"), "_r")
    while True:
        stats = parts.groupBy(*part).agg(F.count("*").alias("_n"), F.min("_k").alias("_lo"), F.max("_k").alias("_hi"), F.min("_x").alias("_v"))
        # One row for each rank: written, so that the next step starts from here.
        located = wanted.join(stats, part).checkpoint()
        found.append(located.where("_lo = _hi").select("_g", "_r", "_v"))
        left = located.where("_lo != _hi")
        largest, differing = left.agg(F.max("_n"), F.bit_or(F.col("_lo").bitwiseXOR(F.col("_hi")))).first()
        if largest is None:
            break
        inside = parts.join(left.select(*part).distinct(), part, "left_semi")
        if largest <= max_sort:
            place = F.row_number().over(Window.partitionBy(*part).orderBy("_k")) - 1
            ranked = inside.select(*part, place.cast("bigint").alias("_in"), F.col("_x").alias("_v"))
            found.append(left.drop("_v").join(ranked, [*part, "_in"]).select("_g", "_r", "_v"))
            break
        shift = max((differing & (2**64 - 1)).bit_length() - bits, 0)
        counts = inside.groupBy(*part, F.shiftright("_k", shift).alias("_next")).agg(F.count("*").alias("_c"))
        before = F.sum("_c").over(Window.partitionBy(*part).orderBy("_next")) - F.col("_c")
        wanted = left.join(counts.withColumn("_before", before), part).where("_before <= _in and _in < _before + _c").select(
            "_g", F.col("_next").alias("_p"), (F.col("_in") - F.col("_before")).alias("_in"), "_r")
        parts = x.withColumn("_p", F.shiftright("_k", shift)).join(wanted.select("_g", F.col("_p")).distinct(), part, "left_semi")
    return reduce(DataFrame.unionByName, found)


def linear_position(n, p):
    """0-based position (n-1)p: linear interpolation between order statistics."""
    return (n - 1) * p


def box_plot_position(n, p):
    """0-based position of the 1-based rule np + 0.5, clamped to the sample."""
    return F.least(F.greatest(n * p - 0.5, F.lit(0.0)), (n - 1).cast("double"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    max_sort: int = 2_000_000, buckets: int = 1 << 16, position=linear_position) -> DataFrame:
    """Quantiles interpolated at position (n-1)p of each group's sorted non-null values.

    Returns (keys..., p, quantile), one row per group with values and p.
    ``position(n, p)`` gives the 0-based position read (linear
    interpolation between its neighbours). When every group has at most ``max_sort`` values, Spark's exact
    ``percentile`` aggregate does the work (its memory is bounded by that
    size); otherwise groups are narrowed by their values' bits, which cut a
    group into at most ``buckets`` parts a step, so no task ever holds more
    than ``max_sort`` values of a group.
    """
    from pyspark import StorageLevel

    keys = list(keys)
    v = F.col(value).cast("double")
    sizes_by_key = df.where(v.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    biggest = sizes_by_key.agg(F.max("_n")).first()[0] or 0
    if biggest <= max_sort and position is linear_position:
        # Every group fits the sort bound: the exact aggregate holds at most max_sort values.
        q = df.where(v.isNotNull()).groupBy(*keys).agg(
            F.percentile(v, F.array(*[F.lit(float(p)) for p in probs])).alias("_q")
        )
        return q.select(*keys, F.posexplode("_q").alias("_i", "quantile")).select(
            *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
            "quantile",
        )
    shared_root(df.sparkSession)  # checkpoints below go to the shared folder
    gkey = row_key(*keys) if keys else F.lit("")
    tagged = df.where(v.isNotNull()).select(gkey.alias("_g"), *keys, v.alias("_x"), ordered_bits(v).alias("_k"))
    # The narrow (group, value) input is read several times below; keep it once.
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    names = tagged.select("_g", *keys).distinct() if keys else None
    x = tagged.select("_g", "_x", "_k")
    sizes = x.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select("_g", "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = position(F.col("_n"), F.col("p"))
    targets = targets.select(
        "_g", "p", F.floor(pos).cast("bigint").alias("_rlo"), F.ceil(pos).cast("bigint").alias("_rhi"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    ranks = targets.select("_g", F.col("_rlo").alias("_r")).unionByName(
        targets.select("_g", F.col("_rhi").alias("_r"))
    ).distinct()
    vals = _select_ranks(x, ranks, max_sort, max(buckets.bit_length() - 1, 1))
    lo = vals.select("_g", F.col("_r").alias("_rlo"), F.col("_v").alias("_vlo"))
    hi = vals.select("_g", F.col("_r").alias("_rhi"), F.col("_v").alias("_vhi"))
    out = targets.join(lo, ["_g", "_rlo"]).join(hi, ["_g", "_rhi"]).select(
        "_g", "p", F.when(F.col("_rlo") == F.col("_rhi"), F.col("_vlo"))
        .otherwise(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile")
    )
    if names is not None:
        out = out.join(names, "_g").select(*keys, "p", "quantile")
    else:
        out = out.select("p", "quantile")
    # The result is one row per group and p: computed now, then the input is released.
    out = out.checkpoint()
    tagged.unpersist()
    return out

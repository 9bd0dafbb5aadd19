"""Keyed and ordered building blocks.

* ``first_per_key`` keeps one whole row per key (SQL's ``DISTINCT ON``) with
  an aggregate, so a hot key is folded map-side instead of landing in one
  window task.
* ``assign_ids`` gives dense, unique ``bigint`` keys that depend only on the
  data (never on partitioning), from per-bucket counts and a bucket-local
  ordinal; no single-partition window.
* ``running_total`` and ``rank_ascending`` are global prefix sums and ranks
  computed per range bucket plus broadcast bucket offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderItem = str | Column


def _as_col(c: OrderItem) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nulls_last_key(order: Sequence[OrderItem]) -> list[Column]:
    """Struct fields that sort ascending with NULLs last, field by field."""
    fields: list[Column] = []
    for i, item in enumerate(order):
        c = _as_col(item)
        fields.append(c.isNull().alias(f"_k{i}n"))
        fields.append(c.alias(f"_k{i}v"))
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """One row per ``keys``: the row first in ``order`` (ascending, NULLs last).

    Remaining ties are broken by the other columns in their order, so the
    choice is a function of the data alone. Runs as ``groupBy().agg(min)``,
    which pre-aggregates before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    # A column that the order names is in the struct already.
    fields = {c: f"_k{i}v" for i, c in reversed([*enumerate(order)]) if isinstance(c, str)}
    tie = []
    for i, c in enumerate(others):
        if c not in fields:
            fields[c] = f"_p{i}v"
            tie += [F.col(c).isNull().alias(f"_p{i}n"), F.col(c).alias(f"_p{i}v")]
    best = F.min(F.struct(*nulls_last_key(order), *tie)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col("_best")[fields[c]].alias(c) for c in others]).select(*df.columns)


def unseen_rows(rows: DataFrame, known: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row for each key of ``rows`` that ``known`` lacks: the first in ``order``. NULL equals NULL.

    Both sides are grouped together, which moves each of them once.
    """
    marked = rows.withColumn("_new", F.lit(True)).unionByName(
        known.select(*keys, F.lit(False).alias("_new")), allowMissingColumns=True)
    return first_per_key(marked, keys, ["_new", *order]).where("_new").drop("_new")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool = True) -> DataFrame:
    """Join on columns of both sides; NULL equals NULL if ``null_safe``. The keys are the left side's."""
    if not null_safe:
        return left.join(right, list(keys), how)
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(n, 1)


def assign_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[OrderItem],
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add unique dense ids ``start, start+1, ...`` to the rows of ``df``.

    Rows are spread over hash buckets of ``order``; each bucket's offset is
    the count of rows in the buckets before it (a table of at most
    ``buckets`` rows, broadcast), and rows are numbered inside their bucket
    by ``order``. Equal rows are interchangeable, so the id multiset per row
    value is reproducible on any partitioning.
    """
    b = _bucket_count(df, buckets)
    cols = [_as_col(c) for c in order]
    with_b = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(b)))
    sizes = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    sort_cols = [c.asc_nulls_last() for c in cols]
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*sort_cols))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = with_b.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (start_col + F.col("_offset") + rn - 1).cast("bigint")
    )
    return out.drop("_bucket", "_offset")


def _range_bounds(df: DataFrame, key: Column, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(key.cast("double").alias("_rk")).approxQuantile("_rk", probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def running_total(
    df: DataFrame,
    order: Sequence[OrderItem],
    value: OrderItem,
    out_col: str,
    range_key: Column | None = None,
    inclusive: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Global running sum of ``value`` in ``order`` (which must be a total order).

    Rows are cut into range buckets on ``range_key`` (numeric, monotone in
    ``order``; default the first order column): approximate quantiles give
    the cut points, each bucket's total is summed, the offsets of the (few)
    buckets are broadcast, and a window runs only inside a bucket.
    """
    b = _bucket_count(df, buckets)
    rk = range_key if range_key is not None else _as_col(order[0])
    bounds = _range_bounds(df, rk, b)
    bound_arr = F.array(*[F.lit(float(x)) for x in bounds]) if bounds else None
    if bound_arr is None:
        bucket = F.lit(0)
    else:
        rkd = rk.cast("double")
        bucket = F.size(F.filter(bound_arr, lambda x: x < rkd))
    with_b = df.withColumn("_rb", bucket)
    totals = with_b.groupBy("_rb").agg(F.sum(_as_col(value)).alias("_t"))
    offsets = totals.select(
        "_rb",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    w = Window.partitionBy("_rb").orderBy(*[_as_col(c).asc_nulls_last() for c in order])
    frame_end = Window.currentRow if inclusive else -1
    local = F.coalesce(
        F.sum(_as_col(value)).over(w.rowsBetween(Window.unboundedPreceding, frame_end)),
        F.lit(0),
    )
    out = with_b.join(F.broadcast(offsets), "_rb").withColumn(out_col, F.col("_off") + local)
    return out.drop("_rb", "_off")


def rank_ascending(
    df: DataFrame, value: str, out_col: str, descending: bool = False, buckets: int | None = None
) -> DataFrame:
    """``1 +`` the number of rows with a smaller (or, descending, greater) value.

    Values are counted first (a hot value folds into one row), ranks are a
    running total over the distinct values, and the result joins back.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c")).where(F.col(value).isNotNull())
    key = -F.col(value) if descending else F.col(value)
    ranked = running_total(
        counts, [key], "_c", "_before", range_key=key, inclusive=False, buckets=buckets
    ).select(value, (F.col("_before") + 1).cast("int").alias(out_col))
    return df.join(ranked, value, "left")


def unregistered_keys(register: DataFrame | None, rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """What a register of keys and ids lacks: each new key of ``rows`` once, with ids above all registered ones.

    NULL equals NULL. A register only grows: append the result to it.
    """
    if register is None:
        return assign_ids(rows.select(*keys).distinct(), id_col, keys)
    return assign_ids(unseen_rows(rows.select(*keys), register, keys), id_col, keys, start=next_id(register, id_col))


def next_id(register: DataFrame | None, id_col: str) -> int:
    """The first id above all in a register."""
    return 1 if register is None else register.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]

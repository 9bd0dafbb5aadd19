"""Versioned (type-2) history of a dimension over a series of export batches.

Batch b is the staged snapshot of everything exported before cut-off c_b.
A record's export (record, exported_at) is the current one for the batches
after it and up to its next export, so each staged row contributes +1 when
its export becomes current and -1 when the next export replaces it. Deltas
are summed per (key, batch), turned into a fixed-length array of per-batch
counts per key, and walked in batch order to open and close versions.
Nothing is exploded per batch, and a hot key folds map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import ntz_literal


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def batch_index(ts: Column, cutoffs: Sequence[dt.date]) -> Column:
    """Index of the first cut-off after ``ts`` (= number of cut-offs at or before it)."""
    arr = F.array(*[ntz_literal(dt.datetime(c.year, c.month, c.day)) for c in cutoffs])
    return F.size(F.filter(arr, lambda c: c <= ts))


def export_spans(raw: DataFrame, record_key: str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Raw rows with the batch span [b_start, b_end) in which their export is current."""
    exports = raw.select(record_key, "exported_at").distinct()
    w = Window.partitionBy(record_key).orderBy("exported_at")
    spans = exports.withColumn("_next", F.lead("exported_at").over(w)).select(
        record_key, "exported_at",
        batch_index(F.col("exported_at"), cutoffs).alias("b_start"),
        F.when(F.col("_next").isNull(), F.lit(len(cutoffs))).otherwise(
            batch_index(F.col("_next"), cutoffs)
        ).alias("b_end"),
    )
    return raw.join(spans, [record_key, "exported_at"]).where(F.col("b_start") < F.col("b_end"))


def span_deltas(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., b, delta): +1 where a row's span starts, -1 where it ends."""
    starts = rows.select(*group_cols, F.col("b_start").alias("b"), F.lit(1).alias("delta"))
    ends = rows.select(*group_cols, F.col("b_end").alias("b"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends).groupBy(*group_cols, "b").agg(F.sum("delta").alias("delta"))


def per_batch_counts(deltas: DataFrame, group_cols: Sequence[str], n_batches: int) -> DataFrame:
    """(group..., counts): the running count at every batch as an array of length n_batches."""
    ev = deltas.groupBy(*group_cols).agg(F.collect_list(F.struct("b", "delta")).alias("_ev"))
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(n_batches - 1)),
        lambda i: F.aggregate(F.filter("_ev", lambda e: e["b"] <= i), F.lit(0).cast("bigint"),
                              lambda acc, e: acc + e["delta"]),
    )
    return ev.select(*group_cols, counts.alias("counts"))


def versions(states: DataFrame, key_cols: Sequence[str], value: str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Versions from per-batch states (key..., b, present, value).

    A present batch opens a version when the key is new or its value
    differs (NULL-safe) from the open version's; absent batches change
    nothing. valid_to is the next version's start.
    """
    w = Window.partitionBy(*key_cols).orderBy("b")
    prev = F.last(F.when(F.col("present"), F.struct(F.col(value).alias("v"))), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = states.withColumn("_prev", prev).where(
        F.col("present") & (F.col("_prev").isNull() | ~F.col(value).eqNullSafe(F.col("_prev")["v"]))
    )
    cut = F.array(*[F.lit(c) for c in cutoffs])
    vw = Window.partitionBy(*key_cols).orderBy("b")
    nxt = starts.select(*key_cols, value, "b", F.lead("b").over(vw).alias("_next"))
    return nxt.select(
        *key_cols, value,
        F.element_at(cut, F.col("b") + 1).alias("valid_from"),
        F.when(F.col("_next").isNotNull(), F.element_at(cut, F.col("_next") + 1)).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )

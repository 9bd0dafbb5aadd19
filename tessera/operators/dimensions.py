"""Generic dimension maintenance on immutable tables: insert unseen keys,
and upsert listed columns, keeping existing surrogate keys.

Each returns a new snapshot; write it to a new location (never over a path
being read). Keys compare with plain equality, so a key with a NULL part
never matches and such rows are inserted every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import assign_ids, first_per_key


def _complete(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str], id_col: str,
                     order: Sequence[str]) -> DataFrame:
    """Add source rows whose key is not in the target, with new ids after the largest.

    Among source rows sharing a complete key the first in ``order`` wins;
    rows with a NULL key part are all inserted.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c != id_col]
    src = source.select(*cols)
    full = first_per_key(src.where(_complete(keys)), keys, [c for c in order if c not in keys])
    new = full.join(target.where(_complete(keys)).select(*keys), keys, "left_anti").unionByName(
        src.where(~_complete(keys))
    )
    start = target.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]
    keyed = assign_ids(new, id_col, [*keys, *[c for c in order if c not in keys]], start=start)
    return target.unionByName(keyed.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           id_col: str, order: Sequence[str]) -> DataFrame:
    """Overwrite ``update_cols`` of target rows matching a source key; insert the rest.

    A key matched by several source rows takes the first in ``order``.
    """
    keys = list(keys)
    src = first_per_key(source.where(_complete(keys)).select(*keys, *update_cols), keys,
                        [c for c in order if c not in keys])
    renamed = src.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols], F.lit(True).alias("_hit"))
    t = target.join(renamed, keys, "left")
    updated = t.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in target.columns
    ])
    return insert_if_absent(updated, source, keys, id_col, order)

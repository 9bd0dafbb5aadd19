"""Seeded uniform draws that do not depend on partitioning or row order.

``uniform_hash(seed, key)`` is the first 13 hex digits of MD5 of
``"<seed>:<key>"`` read as an integer; dividing by 2**52 gives a value in
[0, 1). The same (seed, key) always gives the same draw on any cluster,
which makes splits and samples reproducible and checkable in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hash_digits(seed: str | int | Column, key: Column) -> Column:
    """The 13 hex digits of ``hash_int``: they sort like the integers and are found faster."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.substring(F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string"))), 1, 13)


def hash_int(seed: str | int | Column, key: Column) -> Column:
    """Integer in [0, 2**52) from MD5 of ``seed:key``."""
    return F.conv(hash_digits(seed, key), 16, 10).cast("bigint")


def uniform_hash(seed: str | int | Column, key: Column) -> Column:
    """Seeded uniform value in [0, 1) for ``key``."""
    return hash_int(seed, key) / F.lit(TWO_POW_52)


def row_key(*cols: str) -> Column:
    """A text key naming a row by its values (NULL written as an escape)."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])

"""Versioned state tables for ``foreachBatch`` merges.

Micro-batch ``n`` writes version ``v<n>`` of the state, computed from the
newest complete version before ``n`` and the batch. A batch replayed after
a failure (same id) rewrites the same version from the same inputs, so a
restart neither loses nor doubles rows. A version counts only once its
writer committed it (``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids of the committed versions in ``state_dir``, ascending."""
    fs, p, jvm = _fs(spark, state_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/v{batch_id:012d}"


def previous_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    before = [v for v in committed_versions(spark, state_dir) if v < batch_id]
    if not before:
        return None
    return spark.read.parquet(version_path(state_dir, before[-1]))


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, state_dir)
    if not versions:
        return None
    return spark.read.parquet(version_path(state_dir, versions[-1]))


def write_version(df: DataFrame, state_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(state_dir, batch_id))

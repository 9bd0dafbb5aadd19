"""Where jobs keep the tables they write.

Jobs that cut lineage or keep surrogate keys fixed write their tables under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is on
shared storage, so a lost executor never takes a written table with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own (and
    the checkpoint directory is set to it); a cluster session without it is
    an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name no other run uses, below the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage."""
    df.write.mode(mode).parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)

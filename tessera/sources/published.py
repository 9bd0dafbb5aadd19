"""Tables that are replaced as a whole, at a known place.

A folder keeps a log of which files each of its tables has. New files are
written beside the old ones, and a table changes when a row about it is added
to the log. The rows of one switch are one file, so tables that belong together
change together, and a job that fails before the switch leaves all as it was.
One job at a time may publish in a folder. Old files stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number bigint, name string, path string"


def switches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All that was published in ``folder``: ``number`` of the switch from 1, ``name`` and ``path`` of each table."""
    try:
        return spark.read.schema(LOG).parquet(f"{folder.rstrip('/')}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where the table ``name`` is now; None if it was never published."""
    log = switches(spark, folder)
    return log and log.filter(F.col("name") == name).agg(F.max_by("path", "number")).first()[0]


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    path = published_path(spark, folder, name)
    return path and spark.read.parquet(path)


def published_parts(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """All that was ever published as ``name``, for tables that only grow."""
    log = switches(spark, folder)
    paths = [r.path for r in log.filter(F.col("name") == name).orderBy("number").collect()] if log else []
    return spark.read.parquet(*paths) if paths else None


def new_folder(folder: str, label: str) -> str:
    """A place in ``folder`` for files to publish."""
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, folder: str, paths: dict[str, str]) -> int:
    """Let each named table be what was written to its path, all in one switch, and return its number."""
    log = switches(spark, folder)
    number = 1 + (log and log.agg(F.max("number")).first()[0] or 0)
    rows = spark.createDataFrame([(number, name, path) for name, path in paths.items()], LOG)
    rows.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/_published")
    return number

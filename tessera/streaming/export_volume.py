"""Daily volume of the permit export stream, kept up to date as files arrive.

State is one row per (export day, permit) with its row count and first
export time, merged per micro-batch into a versioned table. A late file only
adds to its own day; nothing is dropped as late. From the state: rows and
distinct permits per day, and permits whose first export fell on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.feeds import read_feed_stream
from tessera.streaming.state import latest_state, previous_state, write_version


def fold_volume(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into the (export_date, permit_number) state."""
    add = batch.groupBy(F.to_date("exported_at").alias("export_date"), "permit_number").agg(
        F.count(F.lit(1)).alias("rows"), F.min("exported_at").alias("first_export")
    )
    rows = add if state is None else state.unionByName(add)
    return rows.groupBy("export_date", "permit_number").agg(
        F.sum("rows").alias("rows"), F.min("first_export").alias("first_export")
    )


def daily_volume(state: DataFrame) -> DataFrame:
    """Rows, distinct permits and newly seen permits per export day."""
    first = state.groupBy("permit_number").agg(F.min("first_export").alias("_first")).select(
        F.to_date("_first").alias("export_date"), "permit_number"
    )
    new = first.groupBy("export_date").agg(F.count(F.lit(1)).alias("new_permits"))
    per_day = state.groupBy("export_date").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_permits"),
    )
    return per_day.join(new, "export_date", "left").select(
        "export_date", "row_count", "distinct_permits",
        F.coalesce("new_permits", F.lit(0)).cast("bigint").alias("new_permits"),
    )


def run_export_volume(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None,
                      available_now: bool = True):
    """Start (or resume) the volume stream; ``work_dir`` holds checkpoint and state."""
    state_dir = f"{work_dir}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_version(fold_volume(previous_state(spark, state_dir, batch_id), batch), state_dir, batch_id)

    stream = read_feed_stream(spark, source_dir, "permit_applications", max_files).select(
        "permit_number", "exported_at"
    )
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def export_volume(spark: SparkSession, work_dir: str) -> DataFrame:
    state = latest_state(spark, f"{work_dir}/state")
    if state is None:
        return spark.createDataFrame([], "export_date date, row_count bigint, distinct_permits bigint, new_permits bigint")
    return daily_volume(state)


def permit_export_daily_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the permit exports and return rows, distinct and new permits per export day."""
    work_dir = work_dir or new_run_dir(spark, "export-volume")
    run_export_volume(spark, tables_dir, work_dir).awaitTermination()
    return export_volume(spark, work_dir)

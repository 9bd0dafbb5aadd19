"""Current-state tables of the export feeds, maintained from a file stream.

Each record keeps the rows of its newest export; exact repeats within an
export are kept once, and an older export arriving late never replaces a
newer one. The merge is idempotent per micro-batch, so the job can stop and
restart at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.warehouse import current_export_rows
from tessera.session import new_run_dir
from tessera.sources.feeds import FEED_SCHEMAS, read_feed_stream
from tessera.streaming.state import latest_state, previous_state, write_version

# Feed name -> record key.
RECORD_KEYS = {"permit_applications": "permit_number", "planning_applications": "application_number"}


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Newest-export rows per record over the old state and a new batch, repeats once."""
    rows = batch if state is None else state.unionByName(batch)
    return current_export_rows(rows.dropDuplicates(), key)


def run_current_state(spark: SparkSession, source_dir: str, feed: str, work_dir: str,
                      max_files: int | None = None, available_now: bool = True):
    """Start (or resume) the merge stream of ``feed``; returns the streaming query.

    ``work_dir`` holds the stream checkpoint and the state versions; the
    same folder resumes where the last run stopped.
    """
    key = RECORD_KEYS[feed]
    state_dir = f"{work_dir}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = previous_state(spark, state_dir, batch_id)
        write_version(merge_latest(prev, batch, key), state_dir, batch_id)

    stream = read_feed_stream(spark, source_dir, feed, max_files)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, work_dir: str, feed: str) -> DataFrame:
    """The newest committed current-state table (empty if none yet)."""
    state = latest_state(spark, f"{work_dir}/state")
    if state is None:
        return spark.createDataFrame([], FEED_SCHEMAS[feed])
    return state


PERMIT_STATE_COLUMNS = [
    "permit_number", "application_type", "plan_review_type", "application_status", "permit_address",
    "parcel_number", "property_owner_name", "contractor_name", "contractor_address", "processed_date",
    "issue_permit_date", "estimated_cost", "exported_at",
]

PLANNING_STATE_COLUMNS = [
    "application_number", "applicant", "address", "parcel_id", "neighborhood", "application_status",
    "application_date", "approval_date", "last_action_date", "exported_at",
]


def _merge_job(spark: SparkSession, tables_dir: str, feed: str, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, f"{feed}-current")
    q = run_current_state(spark, tables_dir, feed, work_dir)
    q.awaitTermination()
    return current_state(spark, work_dir, feed)


def permit_current_state_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the permit exports into the current-state table and return it."""
    return _merge_job(spark, tables_dir, "permit_applications", work_dir).select(*PERMIT_STATE_COLUMNS)


def planning_current_state_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the planning exports into the current-state table and return it."""
    return _merge_job(spark, tables_dir, "planning_applications", work_dir).select(*PLANNING_STATE_COLUMNS)

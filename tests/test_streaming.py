"""Stream merges: any arrival order, stop and restart, same result as one batch."""

import tempfile

from pyspark.sql import functions as F

from tessera.plans.warehouse import current_export_rows
from tessera.sources.feeds import read_feed
from tessera.streaming import current_state, export_volume


def _export_files(spark, tables_dir, feed):
    """Split one feed into monthly export files, written newest first to mimic late files."""
    folder = tempfile.mkdtemp(prefix="tessera-exports-")
    raw = read_feed(spark, tables_dir, feed)
    months = [r[0] for r in raw.select(F.date_format("exported_at", "yyyyMM")).distinct().collect()]
    for m in sorted(months, reverse=True):
        raw.where(F.date_format("exported_at", "yyyyMM") == m).coalesce(1).write.parquet(f"{folder}/part_{m}")
    return folder, raw, len(months)


def _landing(spark, folder):
    """Copy the export folders into one landing folder as <feed>_<month>.parquet files."""
    import glob
    import os
    import shutil

    landing = tempfile.mkdtemp(prefix="tessera-landing-")
    for d in glob.glob(f"{folder}/part_*"):
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{landing}/permit_applications_{os.path.basename(d)}.parquet")
    return landing


def test_current_state_survives_restart(spark, sf0001):
    folder, raw, _ = _export_files(spark, sf0001, "permit_applications")
    landing = _landing(spark, folder)
    work = tempfile.mkdtemp(prefix="tessera-work-")
    q = current_state.run_current_state(spark, landing, "permit_applications", work, max_files=3)
    q.processAllAvailable()
    q.stop()
    q = current_state.run_current_state(spark, landing, "permit_applications", work, max_files=5)
    q.awaitTermination()
    got = current_state.current_state(spark, work, "permit_applications")
    want = current_export_rows(raw.dropDuplicates(), "permit_number")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_export_volume_any_order(spark, sf0001):
    folder, raw, _ = _export_files(spark, sf0001, "permit_applications")
    landing = _landing(spark, folder)
    work = tempfile.mkdtemp(prefix="tessera-work-")
    export_volume.run_export_volume(spark, landing, work, max_files=2).awaitTermination()
    got = {r["export_date"]: (r["row_count"], r["distinct_permits"], r["new_permits"])
           for r in export_volume.export_volume(spark, work).collect()}
    batch = export_volume.daily_volume(export_volume.fold_volume(None, raw))
    want = {r["export_date"]: (r["row_count"], r["distinct_permits"], r["new_permits"]) for r in batch.collect()}
    assert got == want and sum(v[0] for v in got.values()) == raw.count()

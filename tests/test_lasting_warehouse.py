"""Loads that build on the one before, and the audit that can stop them."""

import datetime as dt

import pytest

from tessera.plans import reports
from tessera.plans.warehouse import Warehouse, location_dimension, stage_permits, stage_planning
from tessera.sources.feeds import import_csv_feeds, read_feed, read_feed_csv
from tessera.sources.published import  published_table

LOCATION = "commissioner_district string, mainstreet_district string, neighborhood string, parcel_number string, permit_address string"

APPLICANT_DDL_BY_KEY = ("applicant_id bigint, property_owner_name string, applicant_address string, parcel_number string, applicant_type string, "
                        "parcel_owner_name string, curr_permits int, curr_plan_permits bigint, is_active boolean, valid_from timestamp_ntz, "
                        "valid_to timestamp_ntz, update_timestamp timestamp_ntz")


def test_known_locations_with_null_parts_do_not_double(spark):
    # Made-up locations.
    rows = [("1", None, "NORTH", "P1", "1 MAIN ST"), ("1", None, "NORTH", None, "2 MAIN ST"), (None, None, None, None, None)]
    first = location_dimension(spark.createDataFrame(rows, LOCATION))
    again = location_dimension(spark.createDataFrame(rows + [("2", None, "SOUTH", None, "2 MAIN ST")], LOCATION), first)
    assert again.exceptAll(first).select("location_id", "neighborhood").collect() == [(4, "SOUTH")]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # A made-up export with columns in another order and one more.
    (tmp_path / "workforce_monthly.csv").write_text("month,note,total_workforce,year\nMay,x,120,2023\nJune,y,none,2024\n")
    import_csv_feeds(spark, str(tmp_path), str(tmp_path / "tables"), ["workforce_monthly"])
    assert {tuple(r) for r in read_feed(spark, str(tmp_path / "tables"), "workforce_monthly").collect()} == {(2023, "May", 120), (2024, "June", None)}
    with pytest.raises(ValueError, match="homes_for_sale"):
        read_feed_csv(spark, str(tmp_path / "workforce_monthly.csv"), "housing_monthly")


def test_tables_are_replaced_in_a_warehouse(spark, odd_dir, sf0001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    reports.stage_permit_feed(spark, odd_dir, warehouse_dir=warehouse)
    staged = reports.stage_permit_feed(spark, sf0001, warehouse_dir=warehouse)
    current = published_table(spark, warehouse, "permit_staging")
    assert current.exceptAll(staged).count() == staged.exceptAll(current).count() == 0
    assert published_table(spark, warehouse, "permit_staging_report").first().staged_rows == staged.count()

    for build, key in ((reports.build_location_dimension, "location_id"), (reports.refresh_applicant_dimension, "applicant_id")):
        first, again = build(spark, odd_dir, warehouse_dir=warehouse), build(spark, odd_dir, warehouse_dir=warehouse)
        assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
        more = build(spark, sf0001, warehouse_dir=warehouse)
        assert more.count() > first.count() and first.select(key).exceptAll(more.select(key)).count() == 0
    trades = [reports.classify_contractor_types(spark, odd_dir, warehouse_dir=warehouse).drop("curr_permits") for _ in range(2)]
    assert trades[0].exceptAll(trades[1]).count() == 0 and trades[0].count() == trades[1].count()


def test_staging_moves_every_row_once(spark, odd_dir):
    for stage, feed in ((stage_permits, "permit_applications"), (stage_planning, "planning_applications")):
        plan = stage(read_feed(spark, odd_dir, feed), dt.datetime(2024, 1, 1))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1

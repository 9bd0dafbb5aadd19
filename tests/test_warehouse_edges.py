"""Hand-made feed rows for the warehouse's edge cases."""

import datetime as dt

from tessera.plans import reports
from tessera.plans import warehouse as wh

COLS = wh.PERMIT_STAGE_COLUMNS


def _sp(spark, rows):
    # Permit rows, owners and addresses here are made up for the test.
    base = dict(application_type="Building Permit", plan_review_type="Commercial", project_name=None,
                permit_address="1 MAIN ST", parcel_number="P1", parcel_owner_name=None,
                property_owner_name="ACME", square_footage=None, neighborhood="NORTH",
                contractor_name="BUILDCO", contractor="L1", contractor_address="9 SIDE ST",
                commissioner_district="1", mainstreet_district=None, estimated_cost=10.0,
                application_status="Issued", processed_date=dt.date(2023, 5, 1), issue_permit_date=None,
                update_timestamp=dt.datetime(2024, 4, 10))
    data = [tuple({**base, **r}[c] for c in COLS) for r in rows]
    schema = ("permit_number string, application_type string, plan_review_type string, project_name string, "
              "permit_address string, parcel_number string, parcel_owner_name string, property_owner_name string, "
              "square_footage double, neighborhood string, contractor_name string, contractor string, "
              "contractor_address string, commissioner_district string, mainstreet_district string, "
              "estimated_cost double, application_status string, processed_date date, issue_permit_date date, "
              "update_timestamp timestamp_ntz")
    return spark.createDataFrame(data, schema)


def _sl(spark, rows):
    # Planning rows are made up for the test.
    schema = ("application_number string, application_name string, applicant string, address string, "
              "parcel_name string, commissioner_district string, mainstreet_district string, "
              "application_description string, neighborhood string, application_status string, "
              "application_date date, approval_date date, last_action_date date, update_timestamp timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_repeated_staged_row_counts_twice_in_ranking_once_per_location(spark):
    sp = _sp(spark, [dict(permit_number="A"), dict(permit_number="A")])
    sl = _sl(spark, [])
    loc = wh.location_dimension(sp)
    app = wh.applicant_dimension(sp, sl, dt.datetime(2024, 4, 10))
    con = wh.contractor_dimension(sp, dt.date(2024, 4, 10))
    fact = wh.permit_fact(sp, loc, app, con)
    bridge = wh.permit_date_bridge(sp, fact)
    attrs = wh.fact_report_attributes(fact, loc, con)
    rank = reports.neighborhood_ranking(bridge, attrs, ["Commercial"], dt.date(2024, 4, 10), "n").collect()
    lean = wh.permit_report_attributes(sp, con)
    assert reports.neighborhood_ranking(bridge, lean, ["Commercial"], dt.date(2024, 4, 10), "n").collect() == rank
    assert [(r["neighborhood"], r["n"], r["neighborhood_rank"]) for r in rank] == [("NORTH", 2, 1)]
    counts = wh.counts_by_location(loc, fact, fact.limit(0)).collect()
    assert [r["total_permits"] for r in counts] == [1]


def test_normalized_owner_lookup_for_permits_only(spark):
    sp = _sp(spark, [dict(permit_number="A", property_owner_name="ACME")])
    sl = _sl(spark, [("Z1", None, " acme ", "1 MAIN ST", "P1", None, None, None, None, "Submitted",
                      dt.date(2023, 1, 1), None, None, dt.datetime(2024, 4, 10))])
    loc = wh.location_dimension(sp)
    app = wh.applicant_dimension(sp, sl, dt.datetime(2024, 4, 10)).where("property_owner_name = 'ACME'")
    con = wh.contractor_dimension(sp, dt.date(2024, 4, 10))
    sp2 = _sp(spark, [dict(permit_number="B", property_owner_name=" acme ")])
    fact = wh.permit_fact(sp2, loc, app, con).first()
    assert fact["applicant_name"] == "ACME" and fact["applicant_id"] is not None
    pfact = wh.planning_fact(sl, loc, app).first()
    assert pfact["applicant_id"] is None and pfact["applicant_name"] == " acme "


def test_closed_only_contractor_has_no_row(spark):
    sp = _sp(spark, [dict(permit_number="A", application_status="Closed")])
    con = wh.contractor_dimension(sp, dt.date(2024, 4, 10))
    assert con.count() == 0
    loc = wh.location_dimension(sp)
    app = wh.applicant_dimension(sp, _sl(spark, []), dt.datetime(2024, 4, 10))
    f = wh.permit_fact(sp, loc, app, con).first()
    assert f["contractor_id"] is None and f["contractor_name"] is None


def test_null_parcel_rows_are_never_merged(spark):
    sp = _sp(spark, [dict(permit_number="A", parcel_number=None), dict(permit_number="B", parcel_number=None)])
    app = wh.applicant_dimension(sp, _sl(spark, []), dt.datetime(2024, 4, 10))
    assert app.count() == 2
    ids = [r["applicant_id"] for r in app.collect()]
    assert len(set(ids)) == 2


def test_month_names_pin_to_calendar(spark):
    df = spark.createDataFrame(
        [(2020, " march ", 5), (2020, "Sept", 6), (2018, "May", 7), (2024, "DECEMBER", 8)],
        "year int, month string, total_workforce int")
    got = sorted((r["full_date"], r["total_workforce"]) for r in wh.workforce_fact(df).collect())
    assert got == [(dt.date(2020, 3, 1), 5), (dt.date(2024, 12, 1), 8)]


def test_report_attributes_agree(spark, sf001):
    """Attributes read through the loaded fact and dimensions equal those read from staging."""
    full = wh.Warehouse(spark, sf001, materialize=True)
    lean = wh.Warehouse(spark, sf001)
    a = full.report_attributes
    b = lean.report_attributes
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_permit_facts_choose_rows_once_and_keep_one_without_a_number(spark):
    from tessera.plans.warehouse import PERMIT_STAGE_COLUMNS, permit_fact

    def staged(number, project, owner="Ann "):
        given = {"permit_number": number, "project_name": project, "property_owner_name": owner, "permit_address": "1 Elm", "contractor_name": "Co"}
        return tuple(given.get(c) for c in PERMIT_STAGE_COLUMNS)

    sp = spark.createDataFrame([staged("p1", "b"), staged("p1", "a"), staged(None, "c"), staged("p2", "d", None)],
                               ", ".join(f"{c} string" for c in PERMIT_STAGE_COLUMNS))
    locations = spark.createDataFrame([(7, 1, None, "North", "x", "1 Elm")], "location_id long, commissioner_district int, "
                                      "mainstreet_district string, neighborhood string, parcel_number string, address string")
    applicants = spark.createDataFrame([(8, "ann", "1 Elm", "x")], "applicant_id long, property_owner_name string, applicant_address string, parcel_number string")
    contractors = spark.createDataFrame([(9, "Co", None)], "contractor_id long, contractor_co string, contractor_address string")
    stored = []
    facts = permit_fact(sp, locations, applicants, contractors, keep=lambda rows: stored.append(rows) or rows).collect()
    assert len(stored) == 1 and stored[0].count() == 3
    assert sorted(r.permit_id for r in facts) == [1, 2, 3]
    assert {(r.permit_number, r.proj_name, r.location_id, r.applicant_id, r.contractor_id) for r in facts} == {
        ("p1", "a", 7, 8, 9), (None, "c", 7, 8, 9), ("p2", "d", 7, None, 9)}

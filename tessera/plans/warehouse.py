"""Star-schema warehouse of building permits and planning applications.

Raw nightly exports are staged (current export of each record, parsed dates,
a 2022 cutoff), then loaded into four dimensions (location, applicant,
contractor, calendar), two transaction facts, two date bridges, two
zero-filled count tables and two monthly snapshot facts.

The pure functions here take and return DataFrames. ``Warehouse`` wires them
to the raw feeds and writes each table once per run under the shared
checkpoint folder, which fixes surrogate keys and cuts lineage before the
reports reuse a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import (
    month_number,
    ntz_literal,
    parse_iso_date,
    parse_us_date,
    to_date_value,
    to_timestamp_value,
)
from tessera.operators.keys import assign_ids, first_per_key, join_on
from tessera.session import new_run_dir, write_and_reload
from tessera.sources.feeds import read_feed

STAGING_CUTOFF = dt.date(2022, 1, 1)
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.datetime(2024, 4, 10)

# Staged permit columns, in table order.
PERMIT_STAGE_COLUMNS = [
    "permit_number", "application_type", "plan_review_type", "project_name",
    "permit_address", "parcel_number", "parcel_owner_name", "property_owner_name",
    "square_footage", "neighborhood", "contractor_name", "contractor",
    "contractor_address", "commissioner_district", "mainstreet_district",
    "estimated_cost", "application_status", "processed_date", "issue_permit_date",
    "update_timestamp",
]

# Staged planning columns, in table order.
PLANNING_STAGE_COLUMNS = [
    "application_number", "application_name", "applicant", "address", "parcel_name",
    "commissioner_district", "mainstreet_district", "application_description",
    "neighborhood", "application_status", "application_date", "approval_date",
    "last_action_date", "update_timestamp",
]

# Application type of the most frequent filing mapped to a contractor trade;
# other types pass through unchanged.
CONTRACTOR_TRADES = {
    "Building Permit": "General",
    "Mechanical Permit": "Mechanical",
    "Fire Permit": "Fire",
    "Demolition Permit": "Demolition",
}

DEFAULT_CONTRACTOR_TYPE = "Default Type"


# ---------------------------------------------------------------- staging

def current_export_rows(raw: DataFrame, key: str) -> DataFrame:
    """Rows of each record at its latest ``exported_at`` (all of them, repeats kept).

    The latest export per key is a partial aggregate; the semi join on
    (key, exported_at) spreads even a hot key over many tasks.
    """
    latest = raw.groupBy(key).agg(F.max("exported_at").alias("exported_at"))
    return raw.join(latest, [key, "exported_at"], "left_semi")


def current_rows_since(raw: DataFrame, key: str, filed: F.Column, since: dt.date) -> DataFrame:
    """The rows of ``current_export_rows`` that were ``filed`` on or after ``since``.

    Every row moves once, to the other exports of its record, and earlier ones
    without their values. One task compares the exports of a record.
    """
    in_time = F.coalesce(filed >= F.lit(since), F.lit(False))
    values = [F.when(in_time, F.col(c)).alias(c) for c in raw.columns if c not in (key, "exported_at")]
    moved = raw.where(F.col(key).isNotNull()).select(key, "exported_at", in_time.alias("_in_time"), *values)
    latest = F.max("exported_at").over(Window.partitionBy(key))
    return moved.withColumn("_latest", latest).where(F.col("_in_time") & (F.col("exported_at") == F.col("_latest"))).select(*raw.columns)


def stage_permits(
    raw: DataFrame, load_ts: dt.datetime, since: dt.date = STAGING_CUTOFF
) -> DataFrame:
    """Permit staging: current rows, US dates parsed, processed on or after ``since``."""
    cur = current_rows_since(raw, "permit_number", parse_us_date("processed_date"), since)
    parsed = cur.withColumn("processed_date", parse_us_date("processed_date")).withColumn(
        "issue_permit_date", parse_us_date("issue_permit_date")
    )
    return parsed.withColumn("update_timestamp", ntz_literal(load_ts)).select(
        *PERMIT_STAGE_COLUMNS
    )


def stage_planning(
    raw: DataFrame, load_ts: dt.datetime, since: dt.date = STAGING_CUTOFF
) -> DataFrame:
    """Planning staging: current rows, ISO dates parsed, applied on or after ``since``."""
    cur = current_rows_since(raw, "application_number", parse_iso_date("application_date"), since)
    parsed = (
        cur.withColumn("application_date", parse_iso_date("application_date"))
        .withColumn("approval_date", parse_iso_date("approval_date"))
        .withColumn("last_action_date", parse_iso_date("last_action_date"))
        .withColumnRenamed("parcel_id", "parcel_name")
    )
    return parsed.withColumn("update_timestamp", ntz_literal(load_ts)).select(
        *PLANNING_STAGE_COLUMNS
    )


def permit_staging_report(raw: DataFrame, since: dt.date = STAGING_CUTOFF) -> DataFrame:
    """Row counts of permit staging: current rows, drops by bad date and by cutoff, staged."""
    latest = F.max("exported_at").over(Window.partitionBy("permit_number"))
    dates = raw.where(F.col("permit_number").isNotNull()).select("permit_number", "exported_at", parse_us_date("processed_date").alias("d"))
    return dates.withColumn("_latest", latest).where(F.col("exported_at") == F.col("_latest")).agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(F.col("d").isNull()).alias("dropped_unparseable_date"),
        F.count_if(F.col("d") < F.lit(since)).alias("dropped_before_cutoff"),
        F.count_if(F.col("d") >= F.lit(since)).alias("staged_rows"),
    )


def stage_monthly(housing: DataFrame, workforce: DataFrame) -> DataFrame:
    """Both monthly feeds in one frame, tagged by ``feed``, values unchanged."""
    h = housing.select(
        F.lit("housing").alias("feed"), "year", "month", "homes_for_sale",
        "median_sale_price", "num_homes_sold", F.lit(None).cast("int").alias("total_workforce"),
    )
    w = workforce.select(
        F.lit("workforce").alias("feed"), "year", "month",
        F.lit(None).cast("int").alias("homes_for_sale"),
        F.lit(None).cast("decimal(18,2)").alias("median_sale_price"),
        F.lit(None).cast("int").alias("num_homes_sold"), "total_workforce",
    )
    return h.unionByName(w)


# --------------------------------------------------------------- calendar

def calendar_date_id(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """Calendar key of a date column: days since ``start`` plus one, NULL outside."""
    inside = (d >= F.lit(start)) & (d <= F.lit(end))
    return F.when(inside, (F.datediff(d, F.lit(start)) + 1).cast("bigint"))


def calendar_year_month(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    inside = (d >= F.lit(start)) & (d <= F.lit(end))
    return F.when(inside, F.date_format(d, "yyyy-MM"))


def date_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its derived attributes.

    Month names are padded to nine characters, weekday names are not.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        calendar_date_id(d, start, end).alias("date_id"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias(
            "year_quarter"
        ),
    )


# ------------------------------------------------------------- dimensions

LOCATION_VALUES = ["commissioner_district", "mainstreet_district", "neighborhood"]


def location_tuples(sp: DataFrame) -> DataFrame:
    """The location columns of every staged permit."""
    return sp.select(
        F.nullif(F.trim("commissioner_district"), F.lit("")).try_cast("int").alias(
            "commissioner_district"
        ),
        "mainstreet_district",
        "neighborhood",
        "parcel_number",
        F.col("permit_address").alias("address"),
    )


def location_rows(sp: DataFrame) -> DataFrame:
    """Location tuples: one per (parcel, address). Tuples with a NULL part are never merged."""
    tuples = location_tuples(sp)
    complete = F.col("parcel_number").isNotNull() & F.col("address").isNotNull()
    merged = first_per_key(tuples.where(complete), ["parcel_number", "address"], LOCATION_VALUES)
    return merged.unionByName(tuples.where(~complete).distinct())


def location_dimension(sp: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The location dimension: location tuples with unique, never reused ids.

    Rows of an ``existing`` dimension stay as they are. New locations are
    numbered after them; a tuple with a NULL part is new if no row equals it.
    """
    rows = location_rows(sp)
    order = ["parcel_number", "address", "commissioner_district", "mainstreet_district", "neighborhood"]
    if existing is not None:
        start = existing.agg(F.coalesce(F.max("location_id"), F.lit(0)) + 1).first()[0]
        key = ["parcel_number", "address"]
        complete = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()
        known = existing.where(~complete).select(*[F.col(c).alias(f"_{c}") for c in order])
        new = rows.where(complete).join(existing.select(*key), key, "left_anti").unionByName(
            rows.where(~complete).join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order], "left_anti"))
        return existing.unionByName(
            assign_ids(new, "location_id", order, start=start).select(*existing.columns)
        )
    return assign_ids(rows, "location_id", order).select(
        "location_id", "commissioner_district", "mainstreet_district", "neighborhood",
        "parcel_number", "address",
    )


APPLICANT_COLUMNS = [
    "applicant_id", "property_owner_name", "applicant_type", "applicant_address",
    "parcel_number", "parcel_owner_name", "curr_permits", "curr_plan_permits",
    "is_active", "valid_from", "valid_to", "update_timestamp",
]


def planning_counts(sl: DataFrame) -> DataFrame:
    """Staged planning rows per (applicant, address), both non-null."""
    return (
        sl.where(F.col("applicant").isNotNull() & F.col("address").isNotNull())
        .groupBy(F.col("applicant").alias("property_owner_name"),
                 F.col("address").alias("applicant_address"))
        .agg(F.count(F.lit(1)).alias("curr_plan_permits"))
    )


def applicant_dimension(sp: DataFrame, sl: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First refresh of the applicant dimension from an empty start.

    Permit keys (owner, address, parcel) go in first with their smallest
    review type; planning keys not among them follow with their planning
    counts. A key with a NULL part never matches, so each such staged row is
    a row of its own.
    """
    p = sp.select(
        "property_owner_name",
        F.col("permit_address").alias("applicant_address"),
        "parcel_number",
        F.col("plan_review_type").alias("applicant_type"),
    )
    key = ["property_owner_name", "applicant_address", "parcel_number"]
    complete = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(key[2]).isNotNull()
    p_complete = p.where(complete).groupBy(*key).agg(F.min("applicant_type").alias("applicant_type"))
    permit_rows = p_complete.unionByName(p.where(~complete)).withColumn(
        "curr_plan_permits", F.lit(None).cast("bigint")
    ).withColumn("_src", F.lit(0))

    l_ = sl.select(
        F.col("applicant").alias("property_owner_name"),
        F.col("address").alias("applicant_address"),
        F.col("parcel_name").alias("parcel_number"),
    )
    l_complete = l_.where(complete).distinct().join(p_complete.select(*key), key, "left_anti")
    plan_rows = (
        l_complete.unionByName(l_.where(~complete))
        .join(planning_counts(sl), ["property_owner_name", "applicant_address"], "left")
        .withColumn("curr_plan_permits", F.coalesce("curr_plan_permits", F.lit(0)).cast("bigint"))
        .withColumn("applicant_type", F.lit(None).cast("string"))
        .withColumn("_src", F.lit(1))
    )
    rows = permit_rows.unionByName(plan_rows)
    ts = ntz_literal(as_of)
    keyed = assign_ids(rows, "applicant_id", ["_src", *key, "applicant_type", "curr_plan_permits"])
    return keyed.select(
        "applicant_id", "property_owner_name", "applicant_type", "applicant_address",
        "parcel_number", F.lit(None).cast("string").alias("parcel_owner_name"),
        F.lit(None).cast("int").alias("curr_permits"), "curr_plan_permits",
        F.lit(True).alias("is_active"), ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), ts.alias("update_timestamp"),
    )


CONTRACTOR_COLUMNS = [
    "contractor_id", "contractor_co", "contractor_type", "contractor_address",
    "curr_permits", "is_active", "valid_from", "valid_to",
]


def open_permit_counts(sp: DataFrame) -> DataFrame:
    """Staged rows not 'Closed' (status known) per (contractor name, address)."""
    status = F.col("application_status")
    return (
        sp.where(status.isNotNull() & (status != "Closed"))
        .groupBy(F.col("contractor_name").alias("contractor_co"), "contractor_address")
        .agg(F.count(F.lit(1)).alias("curr_permits"))
    )


def contractor_dimension(sp: DataFrame, as_of: dt.date) -> DataFrame:
    """First refresh of the contractor dimension: open-permit counts, active, default type."""
    rows = open_permit_counts(sp)
    keyed = assign_ids(rows, "contractor_id", ["contractor_co", "contractor_address"])
    return keyed.select(
        "contractor_id", "contractor_co",
        F.lit(DEFAULT_CONTRACTOR_TYPE).alias("contractor_type"), "contractor_address",
        "curr_permits", F.lit(True).alias("is_active"),
        F.lit(as_of).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
    )


def trade_of(application_type) -> F.Column:
    expr = F.when(F.lit(False), F.lit(None))
    for src, dst in CONTRACTOR_TRADES.items():
        expr = expr.when(application_type == src, F.lit(dst))
    return expr.otherwise(application_type)


def dominant_application_type(sp: DataFrame) -> DataFrame:
    """Most frequent application type per contractor name (ties: smallest type, NULL last)."""
    counts = (
        sp.where(F.col("contractor_name").isNotNull())
        .groupBy("contractor_name", "application_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return first_per_key(counts, ["contractor_name"], [-F.col("n"), "application_type"])


def classify_contractors(dim: DataFrame, sp: DataFrame) -> DataFrame:
    """Replace each contractor's type by the trade of its dominant application type."""
    winners = dominant_application_type(sp).select(
        F.col("contractor_name").alias("_name"), trade_of(F.col("application_type")).alias("_trade")
    )
    joined = dim.join(winners, dim["contractor_co"] == winners["_name"], "left")
    return joined.withColumn(
        "contractor_type",
        F.when(F.col("_name").isNotNull(), F.col("_trade")).otherwise(F.col("contractor_type")),
    ).select(*dim.columns)


# ------------------------------------------------------------------ facts

PERMIT_FACT_COLUMNS = [
    "permit_id", "permit_number", "plan_review_type", "app_type", "proj_name",
    "location_id", "neighborhood", "permit_address", "applicant_id", "applicant_name",
    "contractor_id", "contractor_name", "sq_footage", "est_cost", "permit_status",
]


def location_by_address(locations: DataFrame) -> DataFrame:
    """One location per address: smallest parcel (NULL last), then the other attributes.

    Returns (_loc_address, location_id, location_neighborhood); location_id
    is NULL when the input rows carry no ids.
    """
    cols = ["address", "parcel_number", "commissioner_district", "mainstreet_district", "neighborhood"]
    has_id = "location_id" in locations.columns
    rows = locations.where(F.col("address").isNotNull()).select(
        *cols, F.col("location_id") if has_id else F.lit(None).cast("bigint").alias("location_id")
    )
    return first_per_key(rows, ["address"], [*cols[1:], "location_id"]).select(
        F.col("address").alias("_loc_address"), "location_id",
        F.col("neighborhood").alias("location_neighborhood"),
    )


def normalized_name(c) -> F.Column:
    return F.upper(F.trim(c))


def permit_fact(sp: DataFrame, locations: DataFrame, applicants: DataFrame, contractors: DataFrame,
                keep: Callable[[DataFrame], DataFrame] = lambda rows: rows, chosen: DataFrame | None = None) -> DataFrame:
    """One row per staged permit number with location, applicant and contractor keys.

    Each dimension is first cut to one row per lookup key, so the joins never
    fan out: location by exact address, applicant by owner name upper-cased
    with edge spaces removed, contractor by exact name. Ids are given and keys
    looked up on narrow rows, which join the permits' other columns last; ``keep``
    may store the chosen rows, which are read for both. ``chosen`` has the first
    staged row of each number, if that is known already.
    """
    columns = ["permit_number", "application_type", "plan_review_type", "project_name", "permit_address", "property_owner_name",
               "square_footage", "neighborhood", "contractor_name", "estimated_cost", "application_status"]
    if chosen is None:
        first = keep(first_per_key(sp, ["permit_number"], PERMIT_STAGE_COLUMNS[1:]).select(*columns))
    else:
        first = chosen.select(*columns)
    loc = location_by_address(locations)
    app = first_per_key(
        applicants.where(F.col("property_owner_name").isNotNull()).select(
            normalized_name(F.col("property_owner_name")).alias("_owner_key"),
            "applicant_address", "parcel_number", "property_owner_name", "applicant_id",
        ),
        ["_owner_key"],
        ["applicant_address", "parcel_number", "property_owner_name", "applicant_id"],
    ).select("_owner_key", "applicant_id", F.col("property_owner_name").alias("applicant_name"))
    con = first_per_key(
        contractors.where(F.col("contractor_co").isNotNull()).select(
            "contractor_co", "contractor_address", "contractor_id"
        ),
        ["contractor_co"],
        ["contractor_address", "contractor_id"],
    ).select(F.col("contractor_co").alias("_con_name"), "contractor_id", F.lit(True).alias("_has_contractor"))

    loc = loc.select("_loc_address", "location_id")
    ids = assign_ids(first.select("permit_number"), "permit_id", ["permit_number"])
    # A name that was looked up moves no further, so the longest goes first.
    found = (
        first.select("permit_number", F.col("permit_address").alias("_address"),
                     normalized_name(F.col("property_owner_name")).alias("_owner"), F.col("contractor_name").alias("_contractor"))
        .join(con, F.col("_contractor") == F.col("_con_name"), "left").drop("_contractor", "_con_name")
        .join(loc, F.col("_address") == F.col("_loc_address"), "left").drop("_address", "_loc_address")
        .join(app, F.col("_owner") == F.col("_owner_key"), "left").drop("_owner", "_owner_key")
    )
    return join_on(join_on(first, ids, ["permit_number"], "inner"), found, ["permit_number"], "inner").select(
        "permit_id", "permit_number", "plan_review_type", F.col("application_type").alias("app_type"),
        F.col("project_name").alias("proj_name"),
        "location_id", "neighborhood", "permit_address", "applicant_id", "applicant_name",
        "contractor_id", F.when(F.col("_has_contractor"), F.col("contractor_name")).alias("contractor_name"),
        F.col("square_footage").alias("sq_footage"),
        F.col("estimated_cost").alias("est_cost"),
        F.col("application_status").alias("permit_status"),
    ).select(*PERMIT_FACT_COLUMNS)


PLANNING_FACT_COLUMNS = [
    "plan_app_id", "app_number", "applicant_id", "applicant_name", "plan_app_name",
    "location_id", "neighborhood", "plan_app_address", "plan_app_status", "plan_app_desc",
]


def planning_fact(sl: DataFrame, locations: DataFrame, applicants: DataFrame,
                  keep: Callable[[DataFrame], DataFrame] = lambda rows: rows, chosen: DataFrame | None = None) -> DataFrame:
    """One row per staged application number with applicant (exact name) and location keys.

    As in ``permit_fact``, keys are looked up on narrow rows.
    """
    columns = ["application_number", "application_name", "applicant", "address", "application_description", "neighborhood",
               "application_status"]
    if chosen is None:
        first = keep(first_per_key(sl, ["application_number"], PLANNING_STAGE_COLUMNS[1:]).select(*columns))
    else:
        first = chosen.select(*columns)
    loc = location_by_address(locations).select("_loc_address", "location_id")
    app = first_per_key(
        applicants.where(F.col("property_owner_name").isNotNull()).select(
            "property_owner_name", "applicant_address", "parcel_number", "applicant_id"
        ),
        ["property_owner_name"],
        ["applicant_address", "parcel_number", "applicant_id"],
    ).select(F.col("property_owner_name").alias("_owner"), "applicant_id")
    keys = assign_ids(first.select(
        "application_number", F.col("address").alias("_address"), F.col("applicant").alias("_applicant"),
    ), "plan_app_id", ["application_number"])
    found = (
        keys.join(loc, F.col("_address") == F.col("_loc_address"), "left")
        .join(app, F.col("_applicant") == F.col("_owner"), "left")
        .select("application_number", "plan_app_id", "location_id", "applicant_id")
    )
    return join_on(first, found, ["application_number"], "inner").select(
        "plan_app_id", F.col("application_number").alias("app_number"), "applicant_id",
        F.col("applicant").alias("applicant_name"),
        F.col("application_name").alias("plan_app_name"), "location_id", "neighborhood",
        F.col("address").alias("plan_app_address"),
        F.col("application_status").alias("plan_app_status"),
        F.col("application_description").alias("plan_app_desc"),
    ).select(*PLANNING_FACT_COLUMNS)


def contractor_types(contractors: DataFrame) -> DataFrame:
    """One type per contractor name, as the fact's contractor lookup resolves it."""
    return first_per_key(
        contractors.where(F.col("contractor_co").isNotNull()).select(
            "contractor_co", "contractor_address", "contractor_type"
        ),
        ["contractor_co"],
        ["contractor_address", "contractor_type"],
    ).select(F.col("contractor_co").alias("contractor_name"), "contractor_type",
             F.lit(True).alias("has_contractor"))


def permit_report_attributes(sp: DataFrame, contractors: DataFrame) -> DataFrame:
    """Per staged permit number, what the reports read from the fact and its dimensions.

    (permit_number, plan_review_type, has_location, location_neighborhood,
    contractor_type): the same row choice and lookups as ``permit_fact``, by
    natural keys, so no surrogate key is needed. ``contractors`` is the
    classified contractor dimension (ids not needed).
    """
    first = first_per_key(sp, ["permit_number"], PERMIT_STAGE_COLUMNS[1:]).select(
        "permit_number", "plan_review_type", "permit_address", "contractor_name",
        F.col("application_type").alias("app_type"), "neighborhood", F.col("estimated_cost").alias("est_cost"),
    )
    loc = location_by_address(location_rows(sp))
    types = contractor_types(contractors)
    f = first.join(loc, first["permit_address"] == loc["_loc_address"], "left").join(
        types, "contractor_name", "left"
    )
    return f.select(
        "permit_number", "plan_review_type", F.col("_loc_address").isNotNull().alias("has_location"),
        "location_neighborhood", F.coalesce("has_contractor", F.lit(False)).alias("has_contractor"),
        "contractor_type", "app_type", "neighborhood", "est_cost",
    )


def fact_report_attributes(facts: DataFrame, locations: DataFrame, contractors: DataFrame) -> DataFrame:
    """The same attributes read from a loaded fact and its dimensions by surrogate keys."""
    loc = locations.select("location_id", F.col("neighborhood").alias("location_neighborhood"))
    con = contractors.select("contractor_id", "contractor_type")
    return facts.join(loc, "location_id", "left").join(con, "contractor_id", "left").select(
        "permit_number", "plan_review_type", F.col("location_id").isNotNull().alias("has_location"),
        "location_neighborhood", F.col("contractor_id").isNotNull().alias("has_contractor"), "contractor_type",
        "app_type", "neighborhood", "est_cost",
    )


def permit_day_rows(sp: DataFrame) -> DataFrame:
    """Bridge rows without surrogate keys: permit number, dates, processed-date key, days to issue."""
    p = F.col("processed_date")
    i = F.col("issue_permit_date")
    return sp.select(
        "permit_number", p.alias("processed_date"), calendar_date_id(p).alias("processed_date_id"),
        i.alias("issue_date"), F.datediff(i, p).cast("int").alias("permit_days_to_issue"),
    )


def planning_day_rows(sl: DataFrame) -> DataFrame:
    """Planning bridge rows without surrogate keys: application date and its key."""
    d = F.col("application_date")
    return sl.select(d.alias("application_date"), calendar_date_id(d).alias("application_date_id"))


def pinned_monthly(monthly: DataFrame, value_cols) -> DataFrame:
    """Monthly rows pinned to the first day of their calendar month, without ids."""
    return _month_start(monthly).select("date_id", "full_date", *value_cols)


# ---------------------------------------------------------------- bridges

PERMIT_BRIDGE_COLUMNS = [
    "permit_id", "permit_number", "processed_date", "processed_date_id", "issue_date",
    "issue_date_id", "permit_days_to_issue", "processed_year_month", "issue_year_month",
]


def permit_date_bridge(sp: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per staged permit row: its dates, their calendar keys, days to issue."""
    ids = fact.select("permit_number", "permit_id")
    p = F.col("processed_date")
    i = F.col("issue_permit_date")
    return sp.join(ids, "permit_number", "left").select(
        "permit_id", "permit_number", p.alias("processed_date"),
        calendar_date_id(p).alias("processed_date_id"), i.alias("issue_date"),
        calendar_date_id(i).alias("issue_date_id"),
        F.datediff(i, p).cast("int").alias("permit_days_to_issue"),
        calendar_year_month(p).alias("processed_year_month"),
        calendar_year_month(i).alias("issue_year_month"),
    )


PLANNING_BRIDGE_COLUMNS = [
    "plan_app_id", "app_number", "application_date", "application_date_id",
    "application_year_month", "approval_date", "approval_date_id", "approval_year_month",
    "last_action_date", "last_action_date_id", "last_action_year_month",
]


def planning_date_bridge(sl: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per staged planning row with its three dates and calendar keys."""
    ids = fact.select(F.col("app_number").alias("application_number"), "plan_app_id")
    cols = [F.col("plan_app_id"), F.col("application_number").alias("app_number")]
    for name in ("application_date", "approval_date", "last_action_date"):
        d = F.col(name)
        base = name.removesuffix("_date")
        cols += [
            d.alias(name),
            calendar_date_id(d).alias(f"{name}_id"),
            calendar_year_month(d).alias(f"{base}_year_month"),
        ]
    return sl.join(ids, "application_number", "left").select(*cols)


# --------------------------------------------------------- count tables

def counts_by_date(calendar: DataFrame, permit_bridge: DataFrame,
                   planning_bridge: DataFrame) -> DataFrame:
    """Permit and planning bridge rows on every calendar day, zero-filled."""
    p = permit_bridge.where(F.col("processed_date_id").isNotNull()).groupBy(
        F.col("processed_date_id").alias("date_id")
    ).agg(F.count(F.lit(1)).alias("total_permits"))
    l_ = planning_bridge.where(F.col("application_date_id").isNotNull()).groupBy(
        F.col("application_date_id").alias("date_id")
    ).agg(F.count(F.lit(1)).alias("total_planning_permits"))
    return (
        calendar.select("date_id", "full_date")
        .join(p, "date_id", "left")
        .join(l_, "date_id", "left")
        .select(
            "date_id", "full_date",
            F.coalesce("total_permits", F.lit(0)).cast("bigint").alias("total_permits"),
            F.coalesce("total_planning_permits", F.lit(0)).cast("bigint").alias(
                "total_planning_permits"
            ),
        )
    )


def counts_by_location(locations: DataFrame, permit_facts: DataFrame,
                       planning_facts: DataFrame) -> DataFrame:
    """Permit and planning facts at every location, zero-filled."""
    p = permit_facts.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("total_permits")
    )
    l_ = planning_facts.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("total_planning_permits")
    )
    return (
        locations.select("location_id", "parcel_number", "address")
        .join(p, "location_id", "left")
        .join(l_, "location_id", "left")
        .select(
            "location_id", "parcel_number", "address",
            F.coalesce("total_permits", F.lit(0)).cast("bigint").alias("total_permits"),
            F.coalesce("total_planning_permits", F.lit(0)).cast("bigint").alias(
                "total_planning_permits"
            ),
        )
    )


# -------------------------------------------------------------- snapshots

def _month_start(monthly: DataFrame) -> DataFrame:
    m = month_number(F.col("month"))
    d = F.make_date(F.col("year"), m, F.lit(1))
    return monthly.withColumn("full_date", F.when(m.isNotNull(), d)).withColumn(
        "date_id", calendar_date_id(F.col("full_date"))
    ).where(F.col("date_id").isNotNull())


def housing_fact(housing: DataFrame) -> DataFrame:
    """Monthly housing figures pinned to the first day of their calendar month."""
    rows = _month_start(housing).select(
        "date_id", "full_date", "homes_for_sale", "median_sale_price", "num_homes_sold"
    )
    keyed = assign_ids(rows, "housing_id", rows.columns)
    return keyed.select("housing_id", *rows.columns)


def workforce_fact(workforce: DataFrame) -> DataFrame:
    """Monthly workforce totals pinned to the first day of their calendar month."""
    rows = _month_start(workforce).select("date_id", "full_date", "total_workforce")
    keyed = assign_ids(rows, "workforce_id", rows.columns)
    return keyed.select("workforce_id", *rows.columns)


# --------------------------------------------------------------- the load

class Warehouse:
    """The warehouse of one load, built lazily from a tables folder.

    With ``materialize=True`` (the nightly load) each table is written once
    under a fresh run folder in ``spark.checkpoint.dir`` and read back, so
    later tables and reports read the written copy. Otherwise each table is
    persisted on first use for the rest of the job (a lost executor's
    blocks are recomputed from lineage); surrogate keys are a function of
    the data, so both ways give the same keys. ``write(name)`` writes one
    table on demand.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: dt.date | dt.datetime | str = DEFAULT_AS_OF,
        load_ts: dt.datetime | str | None = None,
        run_dir: str | None = None,
        materialize: bool = False,
    ) -> None:
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of_ts = to_timestamp_value(as_of)
        self.as_of = to_date_value(as_of)
        self.load_ts = to_timestamp_value(load_ts) if load_ts is not None else self.as_of_ts
        self.materialize = materialize
        self._run_dir = run_dir
        self.written: dict[str, str] = {}
        self._persisted: list[DataFrame] = []
        self._chosen: dict[str, DataFrame] = {}

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "warehouse")
        return self._run_dir

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Keep a table for the rest of the job: written when materializing, else persisted."""
        if not self.materialize:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(kept)
            return kept
        return self.save(name, df)

    def store_once(self, table: str, rows: DataFrame) -> DataFrame:
        """Store rows that a table is made from, beside the written tables, if these are written."""
        return write_and_reload(rows, f"{self.run_dir}/parts/{table}", compression="zstd") if self.materialize else rows

    def keep_staged(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep a staging table, whose first column is the record's number.

        Staged rows come grouped by that number. So, if tables are written, the
        row that the fact of each record takes is chosen here and not looked for later.
        """
        if not self.materialize:
            return self.keep(name, rows)
        number, *order = rows.columns
        place = F.row_number().over(Window.partitionBy(number).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
        stored = self.store_once(name, rows.withColumn("_chosen", place == 1))
        self._chosen[name] = stored.where("_chosen").drop("_chosen")
        return self.keep(name, stored.drop("_chosen"))

    def release(self) -> None:
        """Drop the tables this warehouse persisted."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def finish(self, name: str, result: DataFrame) -> DataFrame:
        """Write a job's result, release persisted tables, and return the written result."""
        out = self.save(f"result_{name}", result)
        self.release()
        return out

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table under the run folder and return the written copy."""
        path = f"{self.run_dir}/{name}"
        self.written[name] = path
        return write_and_reload(df, path, compression="zstd")

    def write(self, attribute: str, table_name: str | None = None) -> DataFrame:
        """Write one table (by attribute name), release persisted tables, return the written copy."""
        name = table_name or attribute
        if name in self.written:
            return self.spark.read.parquet(self.written[name])
        out = self.save(name, getattr(self, attribute))
        self.release()
        return out

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, name)

    @cached_property
    def permit_staging(self) -> DataFrame:
        return self.keep_staged(
            "permit_staging", stage_permits(self.raw("permit_applications"), self.load_ts)
        )

    @cached_property
    def planning_staging(self) -> DataFrame:
        return self.keep_staged(
            "planning_staging", stage_planning(self.raw("planning_applications"), self.load_ts)
        )

    @cached_property
    def housing_staging(self) -> DataFrame:
        return self.keep("housing_staging", self.raw("housing_monthly"))

    @cached_property
    def workforce_staging(self) -> DataFrame:
        return self.keep("workforce_staging", self.raw("workforce_monthly"))

    @cached_property
    def calendar(self) -> DataFrame:
        return self.keep("date_dim", date_dimension(self.spark))

    @cached_property
    def locations(self) -> DataFrame:
        return self.keep("location_dim", location_dimension(self.permit_staging))

    @cached_property
    def applicants(self) -> DataFrame:
        return self.keep("applicant_dim", applicant_dimension(self.permit_staging, self.planning_staging, self.as_of_ts))

    @cached_property
    def contractors_unclassified(self) -> DataFrame:
        return self.keep("contractor_dim_refreshed", contractor_dimension(self.permit_staging, self.as_of))

    @cached_property
    def contractors(self) -> DataFrame:
        return self.keep(
            "contractor_dim",
            classify_contractors(self.contractors_unclassified, self.permit_staging),
        )

    @cached_property
    def permit_facts(self) -> DataFrame:
        return self.keep(
            "permit_fact",
            permit_fact(self.permit_staging, self.locations, self.applicants,
                        self.contractors_unclassified, chosen=self._chosen.get("permit_staging")),
        )

    @cached_property
    def planning_facts(self) -> DataFrame:
        return self.keep(
            "planning_fact",
            planning_fact(self.planning_staging, self.locations, self.applicants,
                          chosen=self._chosen.get("planning_staging")),
        )

    @cached_property
    def permit_bridge(self) -> DataFrame:
        return self.keep(
            "permit_date_bridge", permit_date_bridge(self.permit_staging, self.permit_facts)
        )

    @cached_property
    def planning_bridge(self) -> DataFrame:
        return self.keep(
            "planning_date_bridge",
            planning_date_bridge(self.planning_staging, self.planning_facts),
        )

    @cached_property
    def daily_counts(self) -> DataFrame:
        return self.keep(
            "counts_by_date",
            counts_by_date(self.calendar, self.permit_bridge, self.planning_bridge),
        )

    @cached_property
    def location_counts(self) -> DataFrame:
        return self.keep(
            "counts_by_location",
            counts_by_location(self.locations, self.permit_facts, self.planning_facts),
        )

    @cached_property
    def contractors_for_reports(self) -> DataFrame:
        """Classified contractors; without ids when the warehouse is not written."""
        if self.materialize:
            return self.contractors
        rows = open_permit_counts(self.permit_staging).select(
            "contractor_co", F.lit(DEFAULT_CONTRACTOR_TYPE).alias("contractor_type"), "contractor_address"
        )
        return classify_contractors(rows, self.permit_staging)

    @cached_property
    def report_attributes(self) -> DataFrame:
        """Per-permit attributes the reports read (see ``permit_report_attributes``)."""
        if self.materialize:
            return fact_report_attributes(self.permit_facts, self.locations, self.contractors)
        return permit_report_attributes(self.permit_staging, self.contractors_for_reports)

    @property
    def permit_days(self) -> DataFrame:
        return self.permit_bridge if self.materialize else permit_day_rows(self.permit_staging)

    @property
    def planning_days(self) -> DataFrame:
        return self.planning_bridge if self.materialize else planning_day_rows(self.planning_staging)

    @cached_property
    def report_daily_counts(self) -> DataFrame:
        if self.materialize:
            return self.daily_counts
        return counts_by_date(self.calendar, self.permit_days, self.planning_days)

    @property
    def housing_rows(self) -> DataFrame:
        if self.materialize:
            return self.housing_facts
        return pinned_monthly(self.housing_staging, ["homes_for_sale", "median_sale_price", "num_homes_sold"])

    @property
    def workforce_rows(self) -> DataFrame:
        if self.materialize:
            return self.workforce_facts
        return pinned_monthly(self.workforce_staging, ["total_workforce"])

    @cached_property
    def housing_facts(self) -> DataFrame:
        return self.keep("housing_fact", housing_fact(self.housing_staging))

    @cached_property
    def workforce_facts(self) -> DataFrame:
        return self.keep("workforce_fact", workforce_fact(self.workforce_staging))
